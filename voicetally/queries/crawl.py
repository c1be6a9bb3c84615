"""Queries for crawl planning, page archiving and outcome reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import md5, octet_length, substring_index

from voicetally.operators import frontier, pages, routing
from voicetally.plans import downloads
from voicetally.plans.monthly import unpack
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse


def frontier_batch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Split each id range into batches and count the profiles each will read or skip."""
    inputs = Inputs(spark, folder)
    return frontier.batch_plan(inputs["crawl_ranges"], inputs["recipients"])


def frontier_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous ranges of uncompleted ids that have no page and need to be refetched."""
    inputs = Inputs(spark, folder)
    return frontier.find_missing_ranges(
        inputs["crawl_ranges"], inputs["raw_pages"], inputs["recipients"]
    )


def fetch_list_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the URLs to fetch, one per line, and read the list back."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients")
    urls = downloads.export_fetch_list(warehouse, inputs["crawl_ranges"]).read()
    return urls.select(
        substring_index("url", "/", -1).cast("bigint").alias("rid"), "url"
    )


def completed_ids_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ids of completed recipients as CSV and read them back."""
    warehouse = Warehouse.trial(Inputs(spark, folder), "recipients")
    return downloads.export_completed_ids(warehouse).read()


def _size_and_checksum() -> list[Column]:
    size = octet_length("html").cast("bigint")
    return [size.alias("html_bytes"), md5("html").alias("html_md5")]


def page_archive_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the downloads by month and list the pages read back from the archive."""
    inputs = Inputs(spark, folder)
    archive = Warehouse.trial(inputs).page_archive
    archive.store(inputs["raw_pages"])
    return archive.read().select("month", "rid", "fetched_at", *_size_and_checksum())


def page_folder_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the latest month's pages as one file per id and list the files as read back."""
    restored = unpack(pages.latest_month(Inputs(spark, folder)["raw_pages"]))
    return restored.select(
        "rid", *_size_and_checksum(), pages.is_not_found().alias("not_found")
    )


def _route_inputs(inputs: Inputs) -> DataFrame:
    ids = frontier.frontier_ids(inputs["crawl_ranges"])
    return routing.route_frontier(
        ids, inputs["raw_pages"], inputs["recipients"], inputs["responses"]
    )


def _classify_profiles(inputs: Inputs) -> DataFrame:
    return routing.classify_latest_profiles(inputs["raw_pages"], inputs["responses"])


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome that an incremental ingest assigns to each frontier id."""
    return _route_inputs(Inputs(spark, folder)).select("rid", "fetched_at", "outcome")


def section_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each section of the latest pages as skipped, parsed or unusable, with the reason."""
    return routing.section_outcomes(_classify_profiles(Inputs(spark, folder)))


def page_survey_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the found, parsed, skipped and failed surveys on each id's latest page."""
    return routing.survey_metrics(_classify_profiles(Inputs(spark, folder)))


def batch_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids and survey totals per ingest batch and outcome."""
    inputs = Inputs(spark, folder)
    return routing.batch_report(
        _route_inputs(inputs), frontier.batch_ids(inputs["crawl_ranges"])
    )
