"""The div scanner matches a full HTML parser and tolerates malformed pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.by_hand.pages import tree
from voicetally.functions.markup import WHITE_SPACE, DivScanner, by_class

CLASSES = ("a", "b", "a b")
# Synthetic HTML fragments that can be concatenated in any order.
HTML_FRAGMENTS = [
    *(
        '<div class="a">',
        "<div class='a b'>",
        "<DIV CLASS=b>",
        '<div title=">" class="b a">',
    ),
    *("<div>", '<div class="ab">', '<span class="a">', "</span>", "<br>", "<p>"),
    *("</div>", "</div>", "</DIV >"),
    *(
        '<!-- <div class="a"> -->',
        '<script>"</div>"</script>',
        "<style>p > b {}</style>",
    ),
    *("goat", " ", "\n", "\xa0", "&amp;", "&nbsp;", "&#233;", "1 < 2", "​"),
]


def scan(page: str) -> dict:
    return DivScanner(
        {class_name: by_class(class_name) for class_name in CLASSES}
    ).scan(page)


def extract_div_texts(scan_result: dict, class_name: str) -> list[str]:
    spans = (
        scan_result["text"][offset : offset + size]
        for *_, (offset, size) in scan_result[class_name]
    )
    return [span.decode().strip(WHITE_SPACE) for span in spans]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_extracted_text_matches_dom_parser(page):
    scan_result = scan(page)
    for class_name in CLASSES:
        assert extract_div_texts(scan_result, class_name) == [
            div.text() for div in tree(page).find(class_name)
        ]


def test_scanner_handles_truncated_pages():
    page = '<div class="a">one<!-- two --><b title="three">four</b></div>'
    for length in range(page.index("one") + 3, len(page)):
        scan_result = scan(page[:length])
        ((_, _, is_closed, *_),), (text,) = scan_result["a"], extract_div_texts(
            scan_result, "a"
        )
        assert not is_closed
        assert "onefour".startswith(text.rstrip("</"))


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "&#1", "9"]
)
def test_malformed_markup_is_scanned_in_linear_time(piece):
    start = time.process_time()
    scan('<div class="a">&#' + piece * 200_000)
    assert time.process_time() - start < 5
