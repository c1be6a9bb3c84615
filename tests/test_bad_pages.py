"""Test that a malformed page never fails a job, using deliberately broken synthetic pages."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import ENROLLMENT_SECTION, FIRST, utc_datetime, page, section
from tests.helpers import create_input_df, collect_rows, write_tables
from voicetally.functions import markup
from voicetally.operators.pages import read_pages, find_non_profile_pages
from voicetally.queries import crawl, pages, streams, updates

GOOD, CUT_IN_A_LETTER, NEVER_CLOSED = range(3)
# Each unclosed answer extends to the end of the page, so their combined content is 3 GB.
UNCLOSED_ANSWER_DIVS = f'<div class="survey-answer">{"goat " * 25}' * 7_000
SOURCES = {
    GOOD: page(ENROLLMENT_SECTION, FIRST).encode(),
    CUT_IN_A_LETTER: page(section("payment_1", answers=["café"]))
    .encode()
    .partition(b"\xa9")[0],
    NEVER_CLOSED: page(section("payment_1", answers=[UNCLOSED_ANSWER_DIVS])).encode(),
}
QUERIES = (
    pages.page_details_extract,
    pages.page_answers_extract,
    crawl.page_outcomes,
    updates.ingest_incremental,
    updates.warehouse_repair,
    streams.stream_page_ingest,
    streams.stream_fetch_health,
)


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory) -> dict:
    """Run each query on the test pages and return the result rows, keyed by query."""
    tables = {
        "raw_pages": [
            {"rid": rid, "fetched_at": utc_datetime(3, 31)} for rid in SOURCES
        ],
        "crawl_ranges": [
            dict(range_id=0, start_rid=0, final_rid=3, step=1, batch_size=9)
        ],
    }
    input_dir = write_tables(tmp_path_factory.mktemp("bad_pages"), tables)
    path = f"{input_dir}/raw_pages.parquet"
    html = pa.array(SOURCES.values()).view(pa.string())
    pq.write_table(pq.read_table(path).set_column(2, "html", html), path)
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: collect_rows(query(spark, input_dir)), QUERIES),
            )
        )


def test_all_pages_are_parsed_and_ingested(found):
    assert [row["outcome"] for row in found[crawl.page_outcomes]] == ["parsed"] * 3
    assert [row["name"] for row in found[pages.page_details_extract]] == ["Amara"] * 3
    assert [row["profiles"] for row in found[streams.stream_fetch_health]] == [3]
    new_answer_counts = {
        row["recipient_id"]: row["new_answers"]
        for row in found[updates.ingest_incremental]
    }
    assert new_answer_counts == {GOOD: 4, CUT_IN_A_LETTER: 1, NEVER_CLOSED: 2}


@pytest.mark.parametrize(
    "job",
    [pages.page_answers_extract, updates.warehouse_repair, streams.stream_page_ingest],
)
def test_response_text_is_not_truncated(found, job):
    full_text = ("goat " * 25 * 7_000).strip()
    expected = (
        [(GOOD, "a goat")] * 4
        + [(CUT_IN_A_LETTER, "caf�")]
        + [(NEVER_CLOSED, full_text)] * 2
    )
    assert (
        sorted((row["recipient_id"], row["response"]) for row in found[job]) == expected
    )


def test_scanner_error_quarantines_page_with_reason(spark, monkeypatch):
    # Simulate an unexpected error by making decoding fail on any non-numeric text.
    monkeypatch.setattr(markup, "_decode", int)
    raw_pages_df = create_input_df(
        spark, "raw_pages", [{"rid": 1, "fetched_at": utc_datetime(1, 1), "html": "&"}]
    )
    (row,) = collect_rows(find_non_profile_pages(read_pages(raw_pages_df)))
    assert row["reason"] == "unknown_error" and row["body"].startswith("ValueError")
