"""Queries prune columns, push down filters, scan each page once, and process text in the JVM."""

import re

import pytest

from tests.helpers import get_physical_plan
from voicetally.operators.joins import deduplicate_new_rows
from voicetally.queries import audits, crawl, dashboard, pages, updates, words


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_loaded_survey_ids_reads_two_columns_and_shuffles_once(spark, awkward_folder):
    plan = get_physical_plan(audits.loaded_survey_ids(spark, awkward_folder))
    assert get_scanned_columns(plan) == {"recipient_id", "payment"}
    assert get_plan_operators(plan).count("Exchange") == 1


def test_amount_filter_is_pushed_down_and_response_column_is_pruned(
    spark, awkward_folder
):
    plan = get_physical_plan(dashboard.filter_facet_counts(spark, awkward_folder))
    assert "LessThan(usdollar,1000)" in plan
    assert "response" not in get_scanned_columns(plan)


@pytest.mark.parametrize(
    "query",
    [
        pages.page_answers_extract,
        pages.missing_detail_report,
        crawl.batch_run_report,
        updates.ingest_dry_run,
    ],
)
def test_each_page_is_scanned_once(spark, awkward_folder, query):
    python_operators = [
        op
        for op in get_plan_operators(get_physical_plan(query(spark, awkward_folder)))
        if "Python" in op
    ]
    assert python_operators == ["ArrowEvalPython"]


def test_deduplication_pushes_min_key_filter_down_to_log_scan(inputs):
    log_df = inputs["load_payloads"]
    new_rows_df = deduplicate_new_rows(
        inputs["load_payloads"].filter("batch_id = 3"), log_df, ["payload_id"]
    )
    assert "GreaterThanOrEqual(payload_id," in get_physical_plan(new_rows_df)


def test_older_downloads_are_dropped_before_shuffle(spark, awkward_folder):
    assert "row_number(), 1, Partial" in get_physical_plan(
        crawl.page_outcomes(spark, awkward_folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        words.answers_without_stop_words,
        words.top_nouns_by_age_and_amount,
        words.word_trends_by_year,
        dashboard.dashboard_selection,
        crawl.frontier_gaps,
    ],
)
def test_plan_has_no_python_udfs_and_only_equi_joins(spark, awkward_folder, query):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_physical_plan(query(spark, awkward_folder))
    )
