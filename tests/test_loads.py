"""Queued records are loaded exactly once, even when a load is interrupted or rerun."""

import pytest

from tests.by_hand import records
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    create_input_df,
    stopped_at,
)
from voicetally.operators import payloads
from voicetally.plans import aggregates, loads


@pytest.fixture
def queued(inputs):
    return inputs["load_payloads"]


def test_invalid_records_are_quarantined_once_and_unchanged(warehouse, queued, tables):
    with stopped_at("quarantine"):
        loads.record(warehouse, queued)
    for _ in range(2):
        loads.record(warehouse, queued)
    quarantine_df = warehouse.quarantine.read()
    assert_same_rows(
        quarantine_df.selectExpr(
            "record_id AS payload_id", "reason AS status", "field", "body"
        ),
        [
            payload
            for payload in records.payload_validation(tables)
            if payload["status"] != "ok"
        ],
    )


def test_reloading_growing_queue_appends_no_duplicates(filled, queued, tables):
    loads.load(filled, queued.filter("batch_id = 0"), "recipients")
    with stopped_at("recipients"):
        loads.load(filled, queued, "recipients")
    loads.load(filled, queued, "recipients")
    assert loads.load(filled, queued, "recipients") == {"recipients": 0}
    assert_same_rows(filled.recipients.read(), records.recipient_payload_load(tables))


def test_batch_load_commits_responses_before_recipients(warehouse, queued, tables):
    with stopped_at("responses"):
        loads.load_batches(warehouse, queued)
    assert warehouse.recipients.read().isEmpty()
    loads.load_batches(warehouse, queued)
    assert_same_rows(
        loads.load_batches(warehouse, queued), records.ordered_batch_load(tables)
    )


@pytest.mark.parametrize("comes_first", [("status", "ok"), ("target", "recipients")])
def test_batches_split_across_two_loads_match_single_load(
    spark, warehouse, queued, tables, comes_first
):
    validated_payloads = records.payload_validation(tables)
    early_payloads = [
        payload for payload in validated_payloads if comes_first in payload.items()
    ]
    loads.load_batches(
        warehouse, create_input_df(spark, "load_payloads", early_payloads)
    )
    with stopped_at("recipients"):
        loads.load_batches(warehouse, queued)
    assert_same_rows(
        loads.load_batches(warehouse, queued), records.ordered_batch_load(tables)
    )
    routed_ids = collect_sorted_column(
        loads.describe_destinations(warehouse), "payload_id"
    )
    assert routed_ids == sorted(payload["payload_id"] for payload in validated_payloads)


def test_valid_records_from_rejected_batch_can_be_requeued(warehouse, queued):
    loads.record(warehouse, queued, all_or_nothing=True)
    held_back_df = warehouse.quarantine.read().filter("reason = 'held_back'")
    requeued_df = held_back_df.selectExpr(
        "record_id AS payload_id",
        "0L AS batch_id",
        "target",
        "received_at AS queued_at",
        "body",
    )
    assert (
        collect_sorted_column(
            payloads.validate_payloads(requeued_df).select("status"), "status"
        )
        == ["ok"] * 5
    )


def test_recipient_upsert_is_idempotent(filled, queued, tables):
    with stopped_at("recipients"):
        loads.upsert_recipients(filled, queued)
    assert_same_rows(filled.recipients.read(), tables["recipients"])
    for _ in range(2):
        loads.upsert_recipients(filled, queued)
    assert_same_rows(filled.recipients.read(), records.recipients_upsert(tables))


def test_requeued_survey_is_not_reinserted(filled, queued):
    loads.merge_new_surveys(filled, queued)
    requeued_df = queued.withColumn("payload_id", queued["payload_id"] + 1_000)
    report_df = loads.merge_new_surveys(filled, queued.union(requeued_df))
    assert set(collect_sorted_column(report_df, "inserted")) == {0}


def test_aggregate_merges_each_queued_answer_exactly_once(
    filled, queued, tables, stop_words
):
    aggregates.rebuild(filled, stop_words)
    with stopped_at("aggregate"):
        aggregates.merge_queued(filled, queued, stop_words)
    for _ in range(2):
        aggregates.merge_queued(filled, queued, stop_words)
    assert_same_rows(
        filled.aggregate.read_groups(), records.aggregate_incremental_merge(tables)
    )
