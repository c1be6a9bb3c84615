"""Queries that ingest pages into the warehouse and run the monthly updates."""

from pyspark.sql import DataFrame, SparkSession

from voicetally.functions.times import in_month, collect_distinct_months
from voicetally.operators.genders import make_replay_service
from voicetally.operators.warehouse_audits import quarantine_summary
from voicetally.plans import genders, ingest, loads, monthly, repair
from voicetally.plans.ingest import IngestRun, Settings
from voicetally.queries import common
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse

DETAIL_COLUMNS = ("recipient_id", "name", "campaign", "completed", "last_updated")


def _read_crawl_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs["crawl_ranges"], inputs["raw_pages"]


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Append new surveys and updated details for non-completed profiles; report per recipient."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses")
    return ingest.describe_load(
        warehouse, ingest.ingest(warehouse, *_read_crawl_inputs(inputs))
    )


def ingest_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load every frontier page into an empty warehouse, and return the stored answers."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs)
    ingest.ingest(warehouse, *_read_crawl_inputs(inputs), Settings(only_update=False))
    return warehouse.responses.read()


def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the details and answers an incremental ingest would load, without writing them."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses")
    return ingest.ingest(
        warehouse, *_read_crawl_inputs(inputs), Settings(dry_run=True)
    ).payloads()


def ingest_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest fetched pages one month at a time and return each run's outcome for every ID."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses")
    crawl_ranges, raw_pages = _read_crawl_inputs(inputs)
    for month in collect_distinct_months(raw_pages, "fetched_at"):
        monthly_pages = raw_pages.filter(in_month("fetched_at", month))
        ingest.ingest(warehouse, crawl_ranges, monthly_pages, Settings(run_id=month))
    return ingest.describe_runs(warehouse).withColumnRenamed("run_id", "run_month")


def warehouse_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair stored answers from the latest pages and return each with its repair action."""
    inputs = Inputs(spark, folder)
    return repair.repair_answers(
        Warehouse.trial(inputs, "responses"), inputs["raw_pages"]
    )


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all pages, payloads and lookup replies, then count quarantined records by reason."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses")
    ingest.ingest(warehouse, *_read_crawl_inputs(inputs))
    loads.record(warehouse, inputs["load_payloads"])
    genders.quarantine_replies(warehouse, inputs["gender_replies"])
    return quarantine_summary(warehouse.quarantine.read())


def archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a lost warehouse by replaying the monthly archives and list the restored surveys."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs)
    warehouse.page_archive.store(inputs["raw_pages"])
    ingest.replay(warehouse, warehouse.page_archive)
    return ingest.describe_history(warehouse)


def monthly_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full monthly update and return the new aggregate."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses")
    service = make_replay_service(inputs["gender_replies"])
    monthly.update(
        warehouse, *_read_crawl_inputs(inputs), common.stop_words(inputs), service
    )
    return warehouse.aggregate.read_groups()


def monthly_update_keep_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly update without gender lookups and return the new aggregate."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses", "name_genders")
    settings = Settings(refresh_genders=False)
    monthly.update(
        warehouse,
        *_read_crawl_inputs(inputs),
        common.stop_words(inputs),
        settings=settings
    )
    return warehouse.aggregate.read_groups()


def monthly_update_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an ingest after its answers are loaded, then resume from warehouse state alone."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses")
    run = IngestRun(warehouse, "monthly")
    run.prepare(*_read_crawl_inputs(inputs), Settings())
    run.load_answers()

    reopened_warehouse = Warehouse(spark, warehouse.path)
    ingest.resume_interrupted_runs(reopened_warehouse)
    monthly.compact_recipients(reopened_warehouse)
    return monthly.describe_recipients(reopened_warehouse).select(
        *DETAIL_COLUMNS, "surveys", "answers"
    )


def scheduled_monthly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the month-end pipeline from raw pages to aggregate and list the resulting recipients."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "responses")
    service = make_replay_service(inputs["gender_replies"])
    monthly.month_end(
        warehouse, *_read_crawl_inputs(inputs), common.stop_words(inputs), service
    )
    recipients = monthly.describe_recipients(warehouse).filter("name IS NOT NULL")
    return recipients.select(*DETAIL_COLUMNS, "gender", "answers", "last_year")
