"""Load queued JSON records into the warehouse.

Each payload is validated once and appended to a log. Each table then consumes the log
incrementally, so a load can be interrupted and retried at any point without duplicating rows.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from voicetally.operators import payloads
from voicetally.operators.joins import deduplicate_new_rows
from voicetally.operators.recipients import current_rows
from voicetally.scratch import materialize
from voicetally.sources.tables import WriteId, Table
from voicetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def payload_log(warehouse: Warehouse) -> Table:
    """Return the log table of all received payloads and their statuses."""
    return warehouse.table("payload_log", payloads.VALIDATED_PAYLOADS_SCHEMA)


def record(
    warehouse: Warehouse, queued: DataFrame, all_or_nothing: bool = False
) -> Table:
    """Validate and log new payloads, quarantine invalid ones, and return the log.

    With `all_or_nothing`, an invalid payload blocks its batch's other rows for the same table, and
    a batch's details load only if its answers do. This also applies to late-arriving payloads: an
    invalid one rolls back the rows its batch has loaded, and late answers unblock its details.
    """
    log = payload_log(warehouse)
    validated = payloads.validate_payloads(
        deduplicate_new_rows(queued, log.read(), ["payload_id"])
    )
    if all_or_nothing:
        validated = payloads.validate_batches(materialize(validated), log.read())
    log.append(validated)
    quarantine_rejected(warehouse, log)
    return log


def quarantine_rejected(warehouse: Warehouse, log: Table) -> int:
    """Quarantine rejected payloads from the log and return their count."""
    entries, write_id = log.read_new(warehouse.quarantine)
    revised = entries.filter("revision > 0")
    stale_keys = revised.selectExpr("'payload' AS source", "payload_id AS record_id")
    rejected_rows = payloads.rejected_rows(payloads.get_latest_revisions(entries))
    rejected_count = warehouse.quarantine.amend(stale_keys, rejected_rows, write_id)
    logger.info("payloads rejected: %d", rejected_count)
    return rejected_count


def _prepare_pending_rows(table: Table, log: Table) -> tuple[DataFrame, WriteId]:
    """Delete retracted rows from `table`, then return its pending rows and their write id."""
    entries, write_id = log.read_new(table)
    retracted = filter_by_target(entries, table.name).filter(
        "revision > 0 AND status = 'held_back'"
    )
    if not retracted.isEmpty():
        table.amend(retracted.select("payload_id"), table.read().limit(0))
    return (
        payloads.valid_rows(payloads.get_latest_revisions(entries), table.name),
        write_id,
    )


def append_valid_payloads(
    warehouse: Warehouse, log: Table, targets: Collection[str] = payloads.TARGET_SCHEMAS
) -> dict[str, int]:
    """Append valid logged payloads, answers first, and return the appended row count per table."""
    row_counts = {}
    for table in (warehouse.responses, warehouse.recipients):
        if table.name in targets:
            row_counts[table.name] = table.append(*_prepare_pending_rows(table, log))
    logger.info("payloads loaded: %s", row_counts)
    return row_counts


def filter_by_target(df: DataFrame, target: str) -> DataFrame:
    """Return the payloads for the given target table."""
    return df.filter(col("target") == target)


def load(warehouse: Warehouse, queued: DataFrame, target: str) -> dict[str, int]:
    """Append the valid payloads for one table. Invalid records do not block valid ones."""
    return append_valid_payloads(
        warehouse, record(warehouse, filter_by_target(queued, target)), [target]
    )


def load_batches(warehouse: Warehouse, queued: DataFrame) -> DataFrame:
    """Load each batch atomically per table and report its submitted and stored row counts."""
    log = record(warehouse, queued, all_or_nothing=True)
    append_valid_payloads(warehouse, log)
    report = payloads.batch_outcomes(log.read().filter("revision = 0"))
    for table in (warehouse.responses, warehouse.recipients):
        count_expr = count("*").alias(f"{table.name}_stored")
        stored_counts = table.read_with_provenance().groupBy("batch_id").agg(count_expr)
        report = report.join(stored_counts, "batch_id", "left")
    return report.fillna(0)


def upsert_recipients(warehouse: Warehouse, queued: DataFrame) -> None:
    """Upsert queued snapshots into the recipients table, keeping the latest per recipient."""
    table = warehouse.recipients
    incoming, write_id = _prepare_pending_rows(
        table, record(warehouse, filter_by_target(queued, table.name))
    )
    table.replace(
        current_rows(table.read().union(incoming.select(*table.schema.names))), write_id
    )


def merge_new_surveys(warehouse: Warehouse, queued: DataFrame) -> DataFrame:
    """Insert queued surveys that are not yet stored and report on every incoming survey."""
    table = warehouse.responses
    incoming, write_id = _prepare_pending_rows(
        table, record(warehouse, filter_by_target(queued, table.name))
    )
    existing = table.read()
    table.append(payloads.deduplicate_new_surveys(incoming, existing), write_id)
    return payloads.describe_survey_merge(incoming, existing, table.read())


def describe_destinations(warehouse: Warehouse) -> DataFrame:
    """Report each payload's destination by reading both target tables and the quarantine."""
    rejected = warehouse.quarantine.read().filter("source = 'payload'")
    report = rejected.selectExpr(
        "record_id AS payload_id",
        "'quarantine' AS destination",
        "reason AS status",
        "CAST(NULL AS bigint) AS recipient_id",
    )
    for table in (warehouse.responses, warehouse.recipients):
        loaded = table.read_with_provenance().filter("payload_id IS NOT NULL")
        outcome_cols = {"destination": lit(table.name), "status": lit("ok")}
        report = report.union(loaded.withColumns(outcome_cols).select(*report.columns))
    return report
