"""The monthly update and the month-end pipeline that runs it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from voicetally.functions.times import scheduled_time
from voicetally.operators.genders import NameService, gender_pairs
from voicetally.operators.joins import join_lookup
from voicetally.operators.recipients import current_rows
from voicetally.operators.stop_words import StopWords
from voicetally.plans import aggregates, genders
from voicetally.plans.ingest import IngestResult, Settings, ingest
from voicetally.scratch import new_scratch_path
from voicetally.sources.page_folder import read_page_files, write_page_files
from voicetally.sources.tables import WriteId
from voicetally.sources.warehouse import Warehouse


def compact_recipients(warehouse: Warehouse) -> None:
    """Deduplicate the recipients table, keeping the latest row per recipient."""
    warehouse.recipients.replace(current_rows(warehouse.recipients.read()))


def update(
    warehouse: Warehouse,
    ranges: DataFrame,
    raw_pages: DataFrame,
    stop_words: StopWords,
    name_service: NameService | None = None,
    settings: Settings | None = None,
) -> IngestResult:
    """Ingest the pages, deduplicate recipients, look up genders and rebuild the aggregate.

    `raw_pages` may come from any source: a table, an archive bundle or a folder of files. To
    resume an interrupted run, call this again with the same `settings.run_id`.
    """
    settings = settings or Settings()
    if settings.refresh_genders and not settings.dry_run and name_service is None:
        raise ValueError("refreshing genders needs a name service")
    result = ingest(warehouse, ranges, raw_pages, settings)
    if settings.dry_run:
        return result
    compact_recipients(warehouse)
    # Lookups cost credits, so a restarted run does not repeat them.
    write_id = WriteId(f"update {settings.run_id}")
    if settings.refresh_genders and not warehouse.name_genders.has(write_id):
        genders.rebuild(warehouse, name_service, write_id)
    aggregates.rebuild(warehouse, stop_words)
    return result


def unpack(bundle: DataFrame) -> DataFrame:
    """Write one month's pages to files in shared storage and read them back as (rid, html)."""
    folder = new_scratch_path(bundle.sparkSession, "pages")
    write_page_files(bundle, folder)
    return read_page_files(bundle.sparkSession, folder)


def month_end(
    warehouse: Warehouse,
    ranges: DataFrame,
    downloads: DataFrame,
    stop_words: StopWords,
    name_service: NameService | None = None,
    settings: Settings | None = None,
) -> IngestResult:
    """Archive the downloads, unpack the latest month and update the warehouse from its files.

    The files have no fetch timestamp, so `fetched_at` is set to that month's scheduled run time.
    """
    if settings and settings.dry_run:
        raise ValueError("the month-end chain writes the archive, so it has no dry run")
    archive = warehouse.page_archive
    archive.store(downloads)
    month = archive.latest_month()
    scheduled_at = scheduled_time(lit(month).cast("string"))
    raw_pages = unpack(archive.read_month(month)).withColumn("fetched_at", scheduled_at)
    return update(warehouse, ranges, raw_pages, stop_words, name_service, settings)


def describe_recipients(warehouse: Warehouse) -> DataFrame:
    """Report details, gender and answer counts per id in either table of a compacted warehouse."""
    response_stats = (
        warehouse.responses.read()
        .groupBy("recipient_id")
        .agg(
            count_distinct("payment").alias("surveys"),
            count("*").alias("answers"),
            F.max("year").alias("last_year"),
        )
    )
    gender_lookup = gender_pairs(warehouse.name_genders.read())
    details = join_lookup(warehouse.recipients.read(), gender_lookup, ["name"], "left")
    return details.join(response_stats, "recipient_id", "full").fillna(
        0, ["surveys", "answers"]
    )
