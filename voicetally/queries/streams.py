"""Queries that backfill each streaming job from a full input table, with mid-run restarts."""

from pyspark.sql import DataFrame, SparkSession

from voicetally.queries import common
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse
from voicetally.streaming import answers, pages, records


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the page stream and return the earliest fetched version of each survey."""
    inputs = Inputs(spark, folder)
    return pages.build_page_ingest_job(Warehouse.trial(inputs)).backfill(
        inputs.spread("raw_pages")
    )


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly fetch metrics from the stream: profiles, failures and schedule adherence."""
    inputs = Inputs(spark, folder)
    return pages.fetch_health(Warehouse.trial(inputs)).backfill(
        inputs.spread("raw_pages")
    )


def stream_payload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Route incoming JSON payloads to their table or to quarantine and report each destination."""
    inputs = Inputs(spark, folder)
    return records.build_payload_load_job(Warehouse.trial(inputs)).backfill(
        inputs["load_payloads"]
    )


def stream_recipient_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert out-of-order snapshots to maintain one current row per recipient."""
    inputs = Inputs(spark, folder)
    return records.build_recipient_upsert_job(Warehouse.trial(inputs)).backfill(
        inputs["recipients"]
    )


def stream_aggregate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the aggregate as answers arrive and return its final state."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients", "name_genders")
    job = answers.build_aggregate_refresh_job(warehouse, common.stop_words(inputs))
    return job.backfill(inputs.spread("responses"))


def stream_word_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running noun, verb and adjective counts per survey year as answers arrive."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs)
    job = answers.word_class_counts(
        warehouse, common.stop_words(inputs), common.build_tagger(inputs)
    )
    return job.backfill(inputs.spread("responses"))


def stream_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Classify incoming answers with a pretrained sentiment model."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs)
    job = answers.build_sentiment_scoring_job(
        warehouse, common.load_or_train_sentiment_model(inputs, warehouse)
    )
    return job.backfill(inputs.spread("responses"))
