"""Check that streaming jobs process each row exactly once across failures and restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.by_hand import basics, pages, records
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    create_input_df,
    collect_rows,
    stopped_at,
)
from voicetally.cli import STREAMS
from voicetally.models import sentiment
from voicetally.operators.word_counts import count_word_classes
from voicetally.plans import aggregates, ingest
from voicetally.queries import common
from voicetally.streaming.runner import StreamJob


@pytest.fixture
def run_with_stops(spark, tables, tmp_path):
    """Run a job over a table in two micro-batches, injecting one failure into each.

    The first fails while writing to `last_table`. The second fails after all writes finish
    but before Spark commits the batch to the checkpoint.
    """

    def run(job: StreamJob, source_table: str, last_table: str):
        def run_stream(stream_job):
            checkpoint = str(tmp_path / "checkpoint")
            stream_job.start(
                spark, str(tmp_path / "inbox"), checkpoint
            ).awaitTermination()

        def store_then_fail(batch_df, write_id):
            job.store(batch_df, write_id)
            raise OSError("stopped by the test")

        create_input_df(spark, source_table, tables[source_table][1::2]).write.parquet(
            str(tmp_path / "inbox" / "first")
        )
        with stopped_at(last_table):
            run_stream(job)
        run_stream(job)
        assert not job.result().isEmpty()

        create_input_df(spark, source_table, tables[source_table][::2]).write.parquet(
            str(tmp_path / "inbox" / "second")
        )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream(replace(job, store=store_then_fail))
        run_stream(job)
        return job.result()

    return run


def test_page_ingest_is_exactly_once_after_full_replay(
    run_with_stops, spark, warehouse, inputs, tables, tmp_path
):
    job = STREAMS["pages"](warehouse, inputs)
    expected = list(pages.stream_page_ingest(tables))
    assert_same_rows(run_with_stops(job, "raw_pages", "recipients"), expected)

    job.start(spark, str(tmp_path / "inbox"), str(tmp_path / "anew")).awaitTermination()
    assert_same_rows(job.finish(), expected)
    loadable = [row for row in pages.page_details_extract(tables) if row["loadable"]]
    assert_same_rows(
        warehouse.recipients.read(), basics.current_rows(loadable).values()
    )
    expected_reasons = [
        kind
        for row in pages.fetches(tables)
        if (kind := pages.kind(row["html"])) != "profile"
    ]
    quarantined_df = warehouse.live_quarantine.read().filter("target = 'responses'")
    assert collect_sorted_column(quarantined_df, "reason") == sorted(expected_reasons)


def test_streamed_pages_update_aggregate_and_skip_list(warehouse, inputs, stop_words):
    warehouse.name_genders.create(inputs.path("name_genders"))
    job = STREAMS["pages"](warehouse, inputs)
    raw_pages_df = inputs["raw_pages"]
    job.backfill(
        raw_pages_df.withColumn("fetched_at", expr("fetched_at + INTERVAL 1 DAY")), 1
    )
    aggregates.refresh_incrementally(warehouse, stop_words)
    # These earlier downloads replace stored answers that have already been aggregated.
    streamed_df = job.backfill(raw_pages_df, deliveries=1)
    aggregates.refresh_incrementally(warehouse, stop_words)
    assert_same_rows(warehouse.responses.read(), streamed_df)

    stored = {
        name: collect_rows(getattr(warehouse, name).read())
        for name in common.BASE_TABLES
    }
    expected = list(
        basics.aggregate_rebuild(
            stored | {"stop_words": collect_rows(stop_words.table)}
        )
    )
    assert expected
    assert_same_rows(warehouse.aggregate.read_groups(), expected)
    dry_run = ingest.Settings(dry_run=True)
    rerun = ingest.ingest(warehouse, inputs["crawl_ranges"], raw_pages_df, dry_run)
    assert rerun.answers().isEmpty()


def test_fetch_health_is_exactly_once_after_full_replay(
    run_with_stops, spark, warehouse, inputs, tables, tmp_path
):
    job = STREAMS["fetch-health"](warehouse, inputs)
    expected = list(pages.stream_fetch_health(tables))
    assert_same_rows(run_with_stops(job, "raw_pages", "fetch_health"), expected)

    job.start(spark, str(tmp_path / "inbox"), str(tmp_path / "anew")).awaitTermination()
    assert_same_rows(job.result(), expected)


def test_payloads_are_loaded_exactly_once(run_with_stops, warehouse, inputs, tables):
    job = STREAMS["payloads"](warehouse, inputs)
    destinations_df = run_with_stops(job, "load_payloads", "recipients")
    assert_same_rows(destinations_df, records.stream_payload_load(tables))


def test_recipient_upsert_keeps_latest_snapshot(
    run_with_stops, warehouse, inputs, tables
):
    job = STREAMS["recipients"](warehouse, inputs)
    current_df = run_with_stops(job, "recipients", "recipients")
    assert_same_rows(current_df, basics.current_rows(tables["recipients"]).values())


def test_answers_are_aggregated_exactly_once(run_with_stops, warehouse, inputs, tables):
    for table in (warehouse.recipients, warehouse.name_genders):
        table.create(inputs.path(table.name))
    groups_df = run_with_stops(
        STREAMS["aggregate"](warehouse, inputs), "responses", "aggregate"
    )
    assert_same_rows(groups_df, basics.aggregate_rebuild(tables))
    assert_same_rows(warehouse.responses.read(), tables["responses"])


def test_words_are_counted_exactly_once(
    run_with_stops, warehouse, inputs, stop_words, tagger
):
    job = STREAMS["word-classes"](warehouse, inputs)
    counts_df = run_with_stops(job, "responses", "word_class_counts")
    assert_same_rows(
        counts_df, count_word_classes(inputs["responses"], stop_words, tagger, ["year"])
    )


def test_sentiment_scoring_is_exactly_once_and_matches_batch(
    run_with_stops, warehouse, inputs
):
    scored_df = run_with_stops(
        STREAMS["sentiment"](warehouse, inputs), "responses", "scored_answers"
    )
    expected_df = sentiment.score(
        inputs["responses"], common.load_or_train_sentiment_model(inputs, warehouse)
    )
    assert_same_rows(scored_df, expected_df.withColumnRenamed("predicted", "sentiment"))
