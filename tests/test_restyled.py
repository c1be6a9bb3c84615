"""Check that restyled pages parse the same as the originals. Pages built here are synthetic."""

from tests.awkward import ENROLLMENT_SECTION, FIRST, utc_datetime, page
from tests.by_hand import basics
from tests.by_hand import pages as by_hand
from tests.helpers import assert_same_rows, read_tables, collect_rows, write_tables
from voicetally.queries.pages import page_answers_extract, restored_page_answers

ORIGINAL_PAGE = page(FIRST, ENROLLMENT_SECTION)
RESTYLED_PAGE = (
    page(
        f"<ARTICLE{FIRST.removeprefix('<div').removesuffix('div>')}article>",
        ENROLLMENT_SECTION,
    )
    .replace("payment_1", "Tab-Payment-1")
    .replace("card-name card-name-profile", "big title")
    .replace("fact fact-project", "fact-project wide fact")
    .replace("survey-answer", "reply", 3)
)
ALIASES = [
    ("title", "card-name"),
    ("title", "card-name-profile"),
    ("reply", "survey-answer"),
    ("reply", "survey-answer"),
    ("said", "reply"),
]


def downloads(*html_pages: str) -> list[dict]:
    return [
        {"rid": rid, "fetched_at": utc_datetime(4, 30), "html": html}
        for rid, html in enumerate(html_pages)
    ]


def test_restored_page_yields_complete_answers_of_original(spark, tmp_path):
    truncated_in_second_answer = RESTYLED_PAGE[
        : RESTYLED_PAGE.index("goat", RESTYLED_PAGE.index("goat") + 1)
    ]
    chained_alias_page = RESTYLED_PAGE.replace("reply", "said")
    tables = {
        "restyled_pages": downloads(
            ORIGINAL_PAGE, RESTYLED_PAGE, truncated_in_second_answer, chained_alias_page
        ),
        "class_aliases": [
            {"alias": alias, "standard": standard} for alias, standard in ALIASES
        ],
    }
    first_answer_only = ORIGINAL_PAGE[
        : ORIGINAL_PAGE.index("a goat</div>") + len("a goat</div>")
    ]
    baseline_pages = downloads(
        ORIGINAL_PAGE,
        ORIGINAL_PAGE,
        first_answer_only,
        ORIGINAL_PAGE.replace("survey-answer", "other", 3),
    )
    restored_df = restored_page_answers(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        restored_df, by_hand.page_answers_extract({"raw_pages": baseline_pages})
    )


def test_restoration_recovers_answers_from_trial_crawl(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    baseline = by_hand.page_answers_extract(
        {"raw_pages": read_tables(input_dir)["restyled_pages"]}
    )
    restored = collect_rows(restored_page_answers(spark, input_dir))
    keys = basics.group(restored, "recipient_id", "fetched_at", "section", "item_no")
    assert len(keys) == len(restored) > 1.2 * len(list(baseline))


def test_drops_incomplete_markup_from_truncated_pages(spark, tmp_path):
    prefix = ORIGINAL_PAGE[: ORIGINAL_PAGE.index("a goat") + len("a goat")]
    suffixes = ["<", "</", "</di", "<!-- a", "&", "&am", "&#23", "&#xe"]
    tables = {"raw_pages": downloads(*(prefix + suffix for suffix in suffixes))}
    answers = collect_rows(page_answers_extract(spark, write_tables(tmp_path, tables)))
    assert [row["response"] for row in answers] == ["a goat"] * len(suffixes)
