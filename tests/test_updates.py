"""Tests for failure recovery, idempotency and dry runs of ingests and monthly updates."""

import pytest

from tests.awkward import (
    ENROLLMENT_SECTION,
    FIRST,
    utc_datetime,
    page,
    make_recipient_snapshot,
)
from tests.by_hand import basics
from tests.by_hand import updates as by_hand
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    get_file_mtimes,
    create_input_df,
    stopped_at,
)
from voicetally.operators.frontier import single_range
from voicetally.operators.genders import make_replay_service
from voicetally.plans import ingest, monthly, repair
from voicetally.plans.ingest import Settings
from voicetally.schemas import SURVEY_KEY
from voicetally.sources.warehouse import Warehouse


@pytest.fixture
def crawl(inputs):
    return inputs["crawl_ranges"], inputs["raw_pages"]


def test_dry_run_writes_no_files(warehouse, crawl, stop_words):
    ingested = monthly.update(
        warehouse, *crawl, stop_words, settings=Settings(dry_run=True)
    )
    assert set(collect_sorted_column(ingested.payloads(), "target")) == {
        "recipients",
        "responses",
    }
    assert not get_file_mtimes(warehouse.path)


@pytest.mark.parametrize(
    ("table", "second_run"),
    [
        ("details", "first"),
        ("responses", "first"),
        ("recipients", "first"),
        ("recipients", "another"),
        ("quarantine", "first"),
    ],
)
def test_retried_ingest_matches_uninterrupted_run(
    filled, crawl, tables, table, second_run
):
    with stopped_at(table):
        ingest.ingest(filled, *crawl, Settings(run_id="first"))
    if table != "quarantine":
        assert filled.recipients.read().count() == len(tables["recipients"])

    reopened = Warehouse(filled.spark, filled.path)
    ingest.ingest(reopened, *crawl, Settings(run_id=second_run))
    expected = by_hand.simulate_ingest(tables)
    assert_same_rows(reopened.responses.read(), expected["responses"])
    assert_same_rows(reopened.recipients.read(), expected["recipients"])
    quarantined_df = reopened.quarantine.read().select("record_id", "field")
    assert sorted(quarantined_df.collect()) == [
        (10, "country"),
        (11, "age"),
        (12, "age"),
    ]


def test_details_without_new_answers_load_only_on_request(filled, crawl):
    def get_detail_ids(**settings):
        ingested = ingest.ingest(filled, *crawl, Settings(dry_run=True, **settings))
        return set(collect_sorted_column(ingested.details, "rid"))

    assert get_detail_ids(details_need_answers=False) - get_detail_ids() == {40}


def test_update_is_idempotent_and_calls_name_service_once(
    filled, crawl, inputs, tables, stop_words
):
    service_calls = []

    def spy_service(requests_df):
        service_calls.append(requests_df)
        return make_replay_service(inputs["gender_replies"])(requests_df)

    with stopped_at("aggregate"):
        monthly.update(
            filled, *crawl, stop_words, spy_service, Settings(run_id="march")
        )
    monthly.update(filled, *crawl, stop_words, spy_service, Settings(run_id="march"))
    assert len(service_calls) == 1

    rerun = monthly.update(
        filled, *crawl, stop_words, settings=Settings(refresh_genders=False)
    )
    assert "parsed" not in collect_sorted_column(rerun.outcome_counts(), "outcome")
    assert_same_rows(filled.aggregate.read_groups(), by_hand.monthly_update(tables))


def test_skipped_page_stays_skipped_until_it_changes(spark, warehouse):
    reopened_snapshots = [
        make_recipient_snapshot(5, completed=True, last_updated=utc_datetime(1, 1)),
        make_recipient_snapshot(5),
    ]
    warehouse.recipients.append(
        create_input_df(spark, "recipients", reopened_snapshots)
    )

    def ingest_and_count_answers(day: int, first_id: int, html: str) -> int:
        page_df = create_input_df(
            spark,
            "raw_pages",
            [{"rid": 5, "fetched_at": utc_datetime(2, day), "html": html}],
        )
        ingest.ingest(warehouse, single_range(spark, first_id, first_id + 1), page_df)
        monthly.compact_recipients(warehouse)
        return warehouse.responses.read().count()

    for day, first_id in enumerate((5, 9, 5), 1):
        assert ingest_and_count_answers(day, first_id, page(ENROLLMENT_SECTION)) == 0
    assert ingest_and_count_answers(4, 5, page(ENROLLMENT_SECTION, FIRST)) == 4


def test_stored_run_report_is_unaffected_by_later_runs(filled, crawl, tables):
    for run_id in ("first", "second"):
        ingest.ingest(filled, *crawl, Settings(run_id=run_id))
    run = ingest.IngestRun(Warehouse(filled.spark, filled.path), "first")
    assert_same_rows(run.batch_report(), by_hand.batch_run_report(tables))


def test_repair_is_atomic_and_idempotent_and_backs_up_replaced_rows(
    filled, inputs, tables
):
    with stopped_at("responses"):
        repair.repair_answers(filled, inputs["raw_pages"])
    assert_same_rows(filled.responses.read(), tables["responses"])

    expected = list(by_hand.warehouse_repair(tables))
    assert_same_rows(repair.repair_answers(filled, inputs["raw_pages"]), expected)
    unverified_df = filled.responses.read_with_provenance().filter(
        "repair = 'unverified'"
    )
    backup_df = repair.replaced_answers(filled).read()
    assert_same_rows(
        backup_df.union(unverified_df.select(*backup_df.columns)), tables["responses"]
    )
    rerun_df = repair.repair_answers(filled, inputs["raw_pages"])
    assert_same_rows(
        rerun_df.select("response_id", *SURVEY_KEY, "question", "response"), expected
    )


def test_update_without_name_service_fails_before_writing(warehouse, crawl, stop_words):
    with pytest.raises(ValueError, match="name service"):
        monthly.update(warehouse, *crawl, stop_words)
    assert not get_file_mtimes(warehouse.path)


def test_month_end_loads_nothing_if_archive_write_fails(warehouse, crawl, stop_words):
    with stopped_at("page_archive"):
        monthly.month_end(
            warehouse, *crawl, stop_words, settings=Settings(refresh_genders=False)
        )
    assert not warehouse.responses.exists()


def test_compaction_is_atomic_and_idempotent(filled, tables):
    with stopped_at("recipients"):
        monthly.compact_recipients(filled)
    assert_same_rows(filled.recipients.read(), tables["recipients"])
    for _ in range(2):
        monthly.compact_recipients(filled)
    assert_same_rows(
        filled.recipients.read(), basics.current_rows(tables["recipients"]).values()
    )


def test_retried_replay_matches_uninterrupted_run(warehouse, inputs, tables):
    warehouse.page_archive.store(inputs["raw_pages"])
    with stopped_at("recipients"):
        ingest.replay(warehouse, warehouse.page_archive)
    ingest.replay(warehouse, warehouse.page_archive)
    assert_same_rows(ingest.describe_history(warehouse), by_hand.archive_replay(tables))


def test_replay_rejects_non_empty_warehouse(filled):
    with pytest.raises(ValueError, match="empty warehouse"):
        ingest.replay(filled, filled.page_archive)
