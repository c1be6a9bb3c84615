"""Tests for recovering fields from damaged pages or from other downloads of the same id.

All pages here are synthetic and deliberately damaged.
"""

import pytest

from tests.awkward import NOT_FOUND, utc_datetime, page, section
from tests.by_hand import basics, pages
from tests.helpers import create_input_df, read_tables, collect_rows
from voicetally.operators.salvage import salvage
from voicetally.queries.pages import damaged_page_salvage

SURVEY = section(
    "payment_1", prompts=["Bought?", "Why?"], answers=["a tin roof", "the rain"]
)
COMPLETE_PAGE = page(SURVEY)
TRUNCATED_PAGE = COMPLETE_PAGE[: COMPLETE_PAGE.index(" roof")]
DOWNLOADS = {
    "whole": [COMPLETE_PAGE],
    "not a profile": [None, "", NOT_FOUND],
    "cut with a copy": [COMPLETE_PAGE, TRUNCATED_PAGE],
    "cut without a copy": [TRUNCATED_PAGE],
    "cut and edited": [COMPLETE_PAGE.replace("a tin roof", "a goat"), TRUNCATED_PAGE],
    "restyled": [
        COMPLETE_PAGE.replace("survey-answer", "Survey_Answer--wide").replace(
            "fact-age", "fact-age big"
        )
    ],
    "nameless": [COMPLETE_PAGE, page(SURVEY, name=None)],
    "undated": [COMPLETE_PAGE.replace("2 months ago", "lately")],
}


@pytest.fixture(scope="module")
def recovered(spark) -> dict[str, dict]:
    """Map each case and field to (damage, value, complete, month of the source download)."""
    cases = list(DOWNLOADS)
    rows = [
        {"rid": rid, "fetched_at": utc_datetime(month, 1), "html": html}
        for rid, case in enumerate(cases)
        for month, html in enumerate(DOWNLOADS[case], 1)
    ]
    fields_by_case = {case: {} for case in cases}
    for row in collect_rows(salvage(create_input_df(spark, "raw_pages", rows * 2))):
        fields = fields_by_case[cases[row["rid"]]]
        assert row["field"] not in fields
        fields[row["field"]] = (
            row["damage"],
            row["value"],
            row["complete"],
            row["taken_from"].month,
        )
    return fields_by_case


def test_intact_and_empty_pages_yield_no_rows(recovered):
    assert recovered["whole"] == recovered["not a profile"] == {}


def test_truncated_page_is_completed_from_another_download(recovered):
    assert recovered["cut with a copy"] == {
        "Bought?": ("cut_off", "a tin roof", True, 1),
        "Why?": ("cut_off", "the rain", True, 1),
    }


def test_truncated_answer_is_flagged_and_not_replaced_by_different_text(recovered):
    assert recovered["cut without a copy"] == {
        "Bought?": ("cut_off", "a tin", False, 1)
    }
    assert recovered["cut and edited"]["Bought?"] == ("cut_off", "a tin", False, 2)


def test_recognizes_restyled_css_classes(recovered):
    assert recovered["restyled"] == {
        "age": ("restyled", "34", True, 1),
        "Bought?": ("restyled", "a tin roof", True, 1),
        "Why?": ("restyled", "the rain", True, 1),
    }


def test_page_without_name_keeps_answers_and_fills_name_from_another_download(
    recovered,
):
    assert recovered["nameless"]["name"] == ("missing_details", "Amara", True, 1)
    assert recovered["nameless"]["Why?"] == ("missing_details", "the rain", True, 2)


def test_keeps_answers_with_unparseable_timestamp(recovered):
    assert recovered["undated"]["Why?"] == ("undated", "the rain", True, 1)


def test_salvage_does_not_duplicate_complete_extracted_answers(spark, folder):
    key_cols = ("rid", "fetched_at", "section", "item_no")
    extracted = basics.group(
        pages.page_answers_extract(read_tables(folder)), *key_cols, "response"
    )
    salvaged = collect_rows(damaged_page_salvage(spark, folder).filter("complete"))
    assert 0 < len(salvaged) == len(basics.group(salvaged, *key_cols))
    assert not extracted.keys() & basics.group(salvaged, *key_cols, "value").keys()
