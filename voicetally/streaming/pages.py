"""Streaming jobs for downloaded pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, octet_length

from voicetally import schemas
from voicetally.functions.times import is_month_end, utc_hour
from voicetally.operators import pages
from voicetally.operators.joins import join_lookup, deduplicate_new_rows, sum_by
from voicetally.operators.recipients import current_rows
from voicetally.plans.monthly import compact_recipients
from voicetally.schemas import BIGINT, STRING, SURVEY_KEY, TIMESTAMP, table_schema
from voicetally.scratch import interim_tables
from voicetally.sources.tables import WriteId, Table
from voicetally.sources.warehouse import Warehouse
from voicetally.streaming.runner import StreamJob

FETCH_LOG = table_schema(
    rid=BIGINT, fetched_at=TIMESTAMP, kind=STRING, html_bytes=BIGINT
)
# Maps each page kind to the metric column that counts it.
HEALTH_METRIC_COLUMNS = {
    "request_error": "request_errors",
    "no_profile": "not_found",
    "profile": "profiles",
    "unknown_error": "unknown_errors",
}
FETCH_HEALTH = table_schema(
    hour_start=TIMESTAMP,
    fetches=BIGINT,
    **dict.fromkeys(HEALTH_METRIC_COLUMNS.values(), BIGINT),
    html_bytes=BIGINT,
)


def _upsert_earliest_surveys(
    responses: Table, answers: DataFrame, write_id: WriteId
) -> None:
    """Upsert each survey's rows from its earliest fetch, replacing rows from a later fetch.

    Existing surveys that did not come from a fetch, such as queued records, are left unchanged.
    """
    with interim_tables(answers.sparkSession) as materialize:
        incoming = materialize(
            answers.groupBy(*SURVEY_KEY).agg(F.min("fetched_at").alias("fetched_at"))
        )
        min_id, max_id = (
            incoming.agg(agg_fn("recipient_id")).scalar() for agg_fn in (F.min, F.max)
        )
        existing = (
            responses.read_with_provenance()
            .filter(col("recipient_id").between(min_id, max_id))
            .groupBy(*SURVEY_KEY)
            .agg(
                F.min("fetched_at").alias("stored_at"), count("*").alias("stored_rows")
            )
        )
        joined = incoming.join(existing, SURVEY_KEY, "left")
        upsert_keys = materialize(
            joined.filter("stored_rows IS NULL OR fetched_at < stored_at")
        )
        upsert_rows = join_lookup(
            answers, upsert_keys, [*SURVEY_KEY, "fetched_at"], "semi"
        )
        responses.amend(
            upsert_keys.filter("stored_rows > 0").select(*SURVEY_KEY),
            upsert_rows,
            write_id,
        )


def build_page_ingest_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that ingests incoming pages into the responses and recipients tables.

    Keeps the earliest fetch of each survey and the latest loadable details of each recipient, so
    out-of-order and duplicate pages do not affect the result.
    """

    def write_batch(parsed_pages: DataFrame, write_id: WriteId) -> None:
        profiles = pages.filter_profiles(parsed_pages)
        answers = pages.answers(
            pages.sections(pages.deduplicate_profiles(parsed_pages))
        )
        _upsert_earliest_surveys(warehouse.responses, answers, write_id)
        warehouse.recipients.append(
            current_rows(pages.details(profiles).filter("loadable")), write_id
        )
        rejected = pages.find_non_profile_pages(parsed_pages).union(
            pages.find_invalid_details(profiles)
        )
        warehouse.live_quarantine.merge(rejected, write_id)

    def read_result() -> DataFrame:
        responses = warehouse.responses.read_with_provenance()
        return responses.select("recipient_id", "fetched_at", *pages.ANSWER_COLUMNS)

    return StreamJob(
        schemas.RAW_PAGES,
        write_batch,
        read_result,
        pages.read_pages,
        lambda: compact_recipients(warehouse),
    )


def _build_fetch_log(fetches: DataFrame) -> DataFrame:
    fetches_with_size = fetches.withColumn(
        "html_bytes", coalesce(octet_length("html"), lit(0))
    )
    return pages.read_details(fetches_with_size).select(*FETCH_LOG.names)


def fetch_health(warehouse: Warehouse) -> StreamJob:
    """Build a job that counts fetches by hour and page kind.

    Duplicates can arrive arbitrarily late, which rules out a watermark. Fetches are deduplicated
    against a persisted log to avoid unbounded streaming state.
    """
    fetch_log = warehouse.table("live/fetch_log", FETCH_LOG)
    metrics_table = warehouse.keyed_table(
        "live/fetch_health", FETCH_HEALTH, fold=lambda df: sum_by(df, "hour_start")
    )

    def write_batch(fetches: DataFrame, write_id: WriteId) -> None:
        fetch_log.append(
            deduplicate_new_rows(fetches, fetch_log.read(), ["fetched_at", "rid"]),
            write_id,
        )
        new_fetches, metrics_write_id = fetch_log.read_new(metrics_table)
        count_columns = {
            name: expr(f"int(kind = '{kind}')")
            for kind, name in HEALTH_METRIC_COLUMNS.items()
        }
        hourly_columns = {"hour_start": utc_hour("fetched_at"), "fetches": lit(1)}
        metrics_table.merge(
            new_fetches.withColumns(hourly_columns | count_columns), metrics_write_id
        )

    def read_result() -> DataFrame:
        return metrics_table.read().withColumn(
            "on_schedule", is_month_end("hour_start")
        )

    return StreamJob(
        schemas.RAW_PAGES, write_batch, read_result, prepare=_build_fetch_log
    )
