"""Queries that create, load and compact the warehouse's two base tables."""

from pyspark.sql import DataFrame, SparkSession

from voicetally import schemas
from voicetally.operators import recipients
from voicetally.plans import loads, monthly
from voicetally.sources.exports import JsonLines
from voicetally.sources.inputs import Inputs
from voicetally.sources.tables import describe_columns
from voicetally.sources.warehouse import Warehouse


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load the two base tables, then describe their stored schemas."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs)
    warehouse.create_tables()
    for table in (warehouse.responses, warehouse.recipients):
        table.append(inputs[table.name])
    # Every later run also starts with this call; it is a no-op for populated tables.
    warehouse.create_tables()
    return describe_columns(warehouse.recipients).union(
        describe_columns(warehouse.responses)
    )


def recipients_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the recipients table with the latest row per recipient and return it."""
    warehouse = Warehouse.trial(Inputs(spark, folder), "recipients")
    monthly.compact_recipients(warehouse)
    return warehouse.recipients.read()


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate payloads against their target schema, quarantine invalid ones and report status."""
    inputs = Inputs(spark, folder)
    load_log = loads.record(Warehouse.trial(inputs), inputs["load_payloads"])
    return load_log.read().select("payload_id", "batch_id", "target", "status", "field")


def recipient_payload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid recipient payloads and return the full table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients")
    loads.load(warehouse, inputs["load_payloads"], "recipients")
    return warehouse.recipients.read()


def response_payload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage response payloads as JSON files, load them into an empty table and return it."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs)
    landing = JsonLines(spark, warehouse.folder("landing"), schemas.LOAD_PAYLOADS)
    landing.append(loads.filter_by_target(inputs["load_payloads"], "responses"))
    loads.load(warehouse, landing.read(), "responses")
    return warehouse.responses.read()


def ordered_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each batch atomically per table, responses first, and return a per-batch report."""
    inputs = Inputs(spark, folder)
    return loads.load_batches(Warehouse.trial(inputs), inputs["load_payloads"])


def recipients_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert queued snapshots into the compacted recipients and report each row's outcome."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients")
    monthly.compact_recipients(warehouse)
    before_upsert = warehouse.recipients.read()
    loads.upsert_recipients(warehouse, inputs["load_payloads"])
    return recipients.describe_merge(before_upsert, warehouse.recipients.read())


def responses_merge_new_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the queued surveys that are not yet stored and report on each incoming survey."""
    inputs = Inputs(spark, folder)
    return loads.merge_new_surveys(
        Warehouse.trial(inputs, "responses"), inputs["load_payloads"]
    )
