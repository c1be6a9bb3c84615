"""The dashboard computes each result once a month and serves it from storage after that."""

import re
from functools import partial

import pytest

from tests.awkward import answer, utc_datetime, make_dashboard_request
from tests.by_hand import basics, texts
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    get_file_mtimes,
    create_input_df,
    get_physical_plan,
    read_tables,
    collect_rows,
    stopped_at,
)
from voicetally.operators.audiences import Audiences
from voicetally.operators.stop_words import StopWords
from voicetally.plans import aggregates, editions
from voicetally.plans.dashboard import Dashboard, single_request
from voicetally.queries.dashboard import result_cache_keys
from voicetally.sources.tables import Table
from voicetally.sources.warehouse import Warehouse


@pytest.fixture
def dashboard(filled, stop_words) -> Dashboard:
    return Dashboard(filled, stop_words)


def restart_dashboard(dashboard: Dashboard) -> Dashboard:
    warehouse = dashboard.warehouse
    return Dashboard(Warehouse(warehouse.spark, warehouse.path), dashboard.stop_words)


def test_monthly_snapshot_is_created_once(spark, filled, dashboard, tables, stop_words):
    aggregates.rebuild(filled, stop_words)
    dashboard.dataset("202403")
    late_answers = [answer(0, "a late goat")]
    filled.responses.append(create_input_df(spark, "responses", late_answers))
    aggregates.refresh_incrementally(filled, stop_words)

    assert_same_rows(
        restart_dashboard(dashboard).dataset("202403"), texts.dashboard_dataset(tables)
    )
    updated_tables = tables | {"responses": tables["responses"] + late_answers}
    assert_same_rows(
        dashboard.dataset("202404"), texts.dashboard_dataset(updated_tables)
    )


def test_published_month_is_complete_and_served_without_scanning_responses(
    spark, filled, dashboard, tables, tagger, monkeypatch
):
    with stopped_at("pairs"):
        dashboard.publish(tagger, "202401")
    late_answers = [answer(0, "a late goat")]
    filled.responses.append(create_input_df(spark, "responses", late_answers))
    dashboard.publish(tagger, "202401")
    filled.responses.append(create_input_df(spark, "responses", late_answers))

    scanned_tables, original_scan = set(), Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, *args: scanned_tables.add(table.name)
        or original_scan(table, *args),
    )
    requests = [
        make_dashboard_request(1, genders=["female"]),
        make_dashboard_request(2, "cloud"),
        make_dashboard_request(3, campaigns=["nowhere"]),
    ]
    served_df = restart_dashboard(dashboard).serve(
        create_input_df(spark, "dashboard_requests", requests), tagger
    )
    overrides = dict(
        responses=tables["responses"] + late_answers,
        dashboard_requests=requests,
        load_payloads=[],
    )
    assert_same_rows(served_df, texts.dashboard_monthly_serve(tables | overrides))
    assert scanned_tables == {
        "cells",
        "words",
        "word_classes",
        "stems",
        "pairs",
        "entries",
        "results",
    }


def test_later_month_counts_only_appended_answers(
    spark, filled, dashboard, tables, tagger
):
    dashboard.publish(tagger, "202312")
    late_answers = [
        answer(0, "late goat"),
        answer(0, "goat goat", question="A new question?", usdollar=7),
    ]
    filled.responses.append(create_input_df(spark, "responses", late_answers))
    edition = restart_dashboard(dashboard).publish(tagger, "202401")
    incremental_words_df = filled.table(
        f"{edition.folder}/words", editions.EDITION_SCHEMAS["words"]
    ).read()
    assert {*collect_sorted_column(incremental_words_df, "word")} == {"late", "goat"}

    requests = [
        make_dashboard_request(1),
        make_dashboard_request(2, "cloud"),
        make_dashboard_request(3, questions=["A new question?"]),
    ]
    overrides = dict(
        responses=tables["responses"] + late_answers,
        dashboard_requests=requests,
        load_payloads=[],
    )
    served_df = restart_dashboard(dashboard).serve(
        create_input_df(spark, "dashboard_requests", requests), tagger
    )
    assert_same_rows(served_df, texts.dashboard_monthly_serve(tables | overrides))
    assert_same_rows(
        dashboard.dataset("202401"), texts.dashboard_dataset(tables | overrides)
    )
    assert_same_rows(dashboard.dataset("202312"), texts.dashboard_dataset(tables))


def test_non_append_changes_force_full_recount(filled, dashboard, tagger, monkeypatch):
    first_edition = dashboard.publish(tagger, "202312")
    assert dashboard._next_edition().base == first_edition
    fewer_stop_words = StopWords(dashboard.stop_words.table.limit(1))
    assert Dashboard(filled, fewer_stop_words)._next_edition().base is None
    with monkeypatch.context() as patch:
        patch.setattr(editions, "MOST_LAYERS", 1)
        assert dashboard._next_edition().base is None
    for table in (filled.responses, filled.recipients, filled.name_genders):
        previous_edition = dashboard._new_edition()
        table.replace(table.read().limit(1))
        assert not dashboard._new_edition().can_build_on(previous_edition)


def test_selective_cell_filter_is_pushed_down_to_counter_scan(dashboard):
    edition = dashboard.edition()
    single_cell_df = (
        edition.cells().selectExpr("0 AS edition", "cell", "1 AS request_id").limit(1)
    )
    words_df = Audiences.of(single_cell_df).add_up(
        edition.words().selectExpr("*", "0 AS edition"), "word"
    )
    assert "EqualTo(cell," in get_physical_plan(
        words_df
    ) and "response" not in get_physical_plan(words_df)


def test_export_can_split_large_group_across_rows(
    spark, filled, dashboard, monkeypatch
):
    aggregate_small_parts = partial(editions.aggregate_parts, part_bytes=100)
    monkeypatch.setattr(editions, "aggregate_parts", aggregate_small_parts)
    answer_texts = [f"goat{number}" for number in range(200)]
    filled.responses.replace(
        create_input_df(spark, "responses", [answer(0, text) for text in answer_texts])
    )
    lines = collect_sorted_column(
        dashboard.export(in_parts=True).read(), "agg_response"
    )
    assert max(map(len, lines)) < 250 and sorted(",".join(lines).split(",")) == sorted(
        answer_texts
    )


def test_cached_counts_survive_restart_and_expire_monthly(
    spark, filled, dashboard, tagger
):
    def collect_totals(instance, **overrides):
        requests = [
            make_dashboard_request(1, **overrides),
            make_dashboard_request(2, campaigns=["nowhere"], **overrides),
        ]
        totals_df = instance.word_totals(
            create_input_df(spark, "dashboard_requests", requests), tagger
        )
        return collect_rows(totals_df.orderBy("request_id"))

    with stopped_at("entries"):
        collect_totals(dashboard)
    cache_misses = collect_totals(dashboard)
    assert [(row["hit"], row["nouns"] > 0) for row in cache_misses] == [
        (False, True),
        (False, False),
    ]

    filled.responses.append(create_input_df(spark, "responses", [answer(0, "goat")]))
    mtimes_before = get_file_mtimes(filled.path)
    assert collect_totals(restart_dashboard(dashboard)) == [
        row | {"hit": True} for row in cache_misses
    ]
    assert get_file_mtimes(filled.path) == mtimes_before

    next_month = collect_totals(dashboard, requested_at=utc_datetime(2, 1))[0]
    assert (next_month["hit"], next_month["nouns"]) == (
        False,
        cache_misses[0]["nouns"] + 1,
    )


def test_word_clouds_of_any_size_are_cached(spark, filled, dashboard, tables):
    requests = [
        make_dashboard_request(1, "cloud", max_words=5_000),
        make_dashboard_request(2, "cloud", max_words=3),
    ]
    expected = list(
        texts.dashboard_word_cloud(tables | {"dashboard_requests": requests})
    )
    requests_df = create_input_df(spark, "dashboard_requests", requests)
    assert_same_rows(dashboard.clouds(requests_df), expected)
    mtimes_before = get_file_mtimes(filled.path)
    assert_same_rows(restart_dashboard(dashboard).clouds(requests_df), expected)
    assert get_file_mtimes(filled.path) == mtimes_before


def test_keep_enrollment_includes_enrollment_answers_unless_filtered_by_amount(
    spark, filled, stop_words, tagger
):
    answers = [answer(0, "hope", payment=0, usdollar=None), answer(0, "goat")]
    filled.responses.replace(create_input_df(spark, "responses", answers))
    dashboard = Dashboard(filled, stop_words, keep_enrollment=True)

    def collect_words(**filters):
        request_df = single_request(spark, "count", **filters)
        return collect_sorted_column(dashboard.word_tables(request_df, tagger), "word")

    assert collect_words() == ["goat", "hope"]
    assert collect_words(dollars=(5, 50)) == ["goat"]


def test_cache_keys_match_iff_requests_are_equivalent(spark, folder):
    def get_request_signature(request):
        cloud_settings = [
            request[name] for name in ("max_words", "max_font", "random_state")
        ]
        common_fields = (
            request["kind"],
            basics.month(request["requested_at"]),
            texts.selection(request),
        )
        return *common_fields, *(cloud_settings if request["kind"] == "cloud" else [])

    rows_by_request_id = {
        row["request_id"]: row for row in collect_rows(result_cache_keys(spark, folder))
    }
    requests = read_tables(folder)["dashboard_requests"]
    first_by_signature = {}
    for request in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        row = rows_by_request_id[request["request_id"]]
        first_row = first_by_signature.setdefault(get_request_signature(request), row)
        assert row["month"] == basics.month(request["requested_at"])
        assert re.fullmatch(
            f"{request['kind']}_{row['month']}_[0-9a-f]{{32}}", row["cache_key"]
        )
        assert (row["cache_key"], row["served_by"]) == (
            first_row["cache_key"],
            first_row["request_id"],
        )
        assert row["hit"] == (row is not first_row)
    assert len({row["cache_key"] for row in rows_by_request_id.values()}) == len(
        first_by_signature
    )
