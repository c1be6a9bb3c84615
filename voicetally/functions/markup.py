"""Locate div elements in an HTML page.

Matching an end tag to its start tag requires a stack, which Spark's built-in functions lack. This
module only does that matching; `operators.pages` interprets the divs in Spark.

Divs can be nested to any depth, so their combined text can be far larger than the page. The page
text is therefore returned once, and each div stores only an offset and size into it.
"""

import html
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    lit,
    make_valid_utf8,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

# All Unicode whitespace. Python's definition also includes four extra control characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# HTML characters per batch. As Python objects, a page and its divs take many times the source size.
BATCH_CHARACTERS = 500_000

# Match all non-text markup. Quoted attributes may contain ">", and pages may be truncated anywhere.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+(?:>|\Z)"""
_MARKUP = re.compile(
    r"(<(?:/div>"
    r"|!--.*?(?:-->|\Z)"
    rf"|script(?=[\s/>]){_TAG_REST}.*?(?:</script\s*>|\Z)"
    rf"|style(?=[\s/>]){_TAG_REST}.*?(?:</style\s*>|\Z)"
    rf"|/?[a-z]{_TAG_REST}"
    r"|[!?][^>]*+>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_DIV = re.compile(r"<(/?)div(?=[\s/>])(.*)>", re.ASCII | re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_END_TAG = "end"
# An incomplete tag or character reference at the end of a page, which would otherwise parse as text.
_TRUNCATED_MARKUP = r"(?:</?|&#?[A-Za-z0-9]*+)\z"

_SPAN = pa.struct({"offset": "int32", "size": "int32"})
_DIVS = pa.list_(
    pa.struct(
        {
            "start": "int32",
            "end": "int32",
            "closed": "bool",
            "id": "string",
            "span": _SPAN,
        }
    )
)


class Selector(NamedTuple):
    """Selects divs whose `attribute` contains a match for the regex `pattern`."""

    pattern: str
    attribute: str = "class"


def by_class(name: str) -> Selector:
    """Build a selector for one CSS class, or for the whole class attribute if `name` has a space."""
    prefix, suffix = (r"\A", r"\Z") if " " in name else (r"(?<!\S)", r"(?!\S)")
    return Selector(prefix + re.escape(name) + suffix)


def _decode(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric entities with thousands of digits exceed Python's integer conversion limit.
        return html.unescape(_LONG_ENTITY.sub(r"&#\1", text))


class DivScanner:
    """Finds the divs that match a set of selectors, in a single pass per page."""

    def __init__(self, selectors: dict[str, Selector]):
        self.selectors = selectors
        self._roles = lru_cache(maxsize=4096)(self._read_tag)

    def _read_tag(self, tag: str) -> list[tuple[str, str | None]] | str | None:
        """Return (selector, id) matches for a div start tag, `_END_TAG` for its end tag, else None."""
        div = _DIV.fullmatch(tag)
        if not div:
            return None
        if div[1]:
            return _END_TAG
        attributes = {}
        for key, *values in _ATTRIBUTE.findall(div[2]):
            attributes.setdefault(key.lower(), _decode("".join(values)))
        return [
            (name, attributes.get("id"))
            for name, selector in self.selectors.items()
            if re.search(selector.pattern, attributes.get(selector.attribute, ""))
        ]

    def scan(self, page: str) -> dict:
        """Return the page's UTF-8 `text` and each selector's divs as (start, end, closed, id, span).

        `start` and `end` are tag indices, and `span` is the (offset, size) within the text. An
        unclosed div extends to the end of the page.
        """
        parts = _MARKUP.split(page)
        texts = [
            (_decode(text) if "&" in text else text).encode() for text in parts[::2]
        ]
        offsets = [0, *accumulate(map(len, texts))]
        selected, open_divs, ends = [], [], {}
        for tag_index, matches in enumerate(map(self._roles, parts[1::2]), 1):
            if matches is _END_TAG:
                if open_divs:
                    ends[open_divs.pop()] = tag_index
            elif matches is not None:
                open_divs.append(tag_index)
                if matches:
                    selected.append((tag_index, matches))
        divs_by_selector = {name: [] for name in self.selectors}
        for start, matches in selected:
            end = ends.get(start, len(texts))
            span = offsets[start], offsets[end] - offsets[start]
            for name, div_id in matches:
                divs_by_selector[name].append((start, end, start in ends, div_id, span))
        return divs_by_selector | {"text": b"".join(texts)}


def _batch_pages(pages: pa.Array) -> Iterator[list[str | None]]:
    """Yield the pages in order, flushing each batch once it reaches `BATCH_CHARACTERS`."""
    sources, size = [], 0
    for page in pages:
        sources.append(source := page.as_py())
        size += len(source or "")
        if size >= BATCH_CHARACTERS:
            yield sources
            sources, size = [], 0
    if sources:
        yield sources


def parse_page(page: Column, selectors: dict[str, Selector], notice: str) -> Column:
    """Return a struct of the `DivScanner.scan` results plus `has_notice`, true if `notice` occurs.

    A null page returns null. Invalid UTF-8 bytes are replaced with U+FFFD. If the scanner raises,
    the result has no divs and the error is recorded in `fault`.
    """
    page_fields = {"text": "binary", "has_notice": "bool", "fault": "string"}
    result_type = pa.struct(dict.fromkeys(selectors, _DIVS) | page_fields)

    @arrow_udf(from_arrow_type(result_type))
    def scan_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = DivScanner(selectors)

        def scan(source: str) -> dict:
            try:
                divs = scanner.scan(source) if selectors else {}
                return divs | {"has_notice": notice in _decode(source)}
            except Exception as error:
                return dict.fromkeys(selectors, ()) | {
                    "has_notice": False,
                    "fault": repr(error),
                }

        for batch in batches:
            for sources in _batch_pages(batch):
                yield pa.array(
                    [None if s is None else scan(s) for s in sources], result_type
                )

    is_truncated = ~page.contains("</html>")
    cleaned = when(is_truncated, regexp_replace(page, _TRUNCATED_MARKUP, "")).otherwise(
        page
    )
    # The UDF is deterministic, but marking it nondeterministic stops filters from re-evaluating it.
    return scan_pages.asNondeterministic()(make_valid_utf8(cleaned))


def extract_span_text(text: Column, span: Column) -> Column:
    """Extract a div's trimmed text from the page `text`, or null if `span` is null."""
    span_text = substring(text, span["offset"] + 1, span["size"]).cast("string")
    return btrim(span_text, lit(WHITE_SPACE))


def filter_descendants(divs: Column, parent: Column) -> Column:
    """Return the `divs` nested in `parent` at any depth, or none if `parent` is null."""
    return F.filter(
        divs,
        lambda div: (div["start"] > parent["start"]) & (div["start"] < parent["end"]),
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
