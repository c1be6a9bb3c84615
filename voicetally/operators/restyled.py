"""Parse pages whose markup has changed, using a list of CSS class aliases.

Parsing differs from the standard in four ways. Section and article tags are treated as divs. Ids
are lowercased, with "-" replaced by "_". Classes match by alias too, and in any order. Elements
left unclosed by truncation are dropped to avoid extracting partial text.
"""

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    regexp_replace,
    transform,
    translate,
)

from voicetally.functions.markup import Selector, parse_page
from voicetally.operators import pages

# The alias list is maintained manually and sent to every task as part of the selectors.
MAX_ALIASES = 10_000
TEXT_PARTS = ("name", "fact_content", *pages.SECTION_ITEMS)


def alias_selectors(class_aliases: DataFrame) -> dict[str, Selector]:
    """Build page selectors that match each CSS class or its aliases, from (alias, standard) rows."""
    alias_rows = (
        class_aliases.select("alias", "standard")
        .distinct()
        .limit(MAX_ALIASES + 1)
        .collect()
    )
    if len(alias_rows) > MAX_ALIASES:
        raise ValueError(f"there may be at most {MAX_ALIASES} class aliases")
    aliases = defaultdict(list)
    for alias, standard in alias_rows:
        if alias.split() == [alias]:
            aliases[standard].append(alias)

    def build_lookahead(css_class: str) -> str:
        return rf"(?=.*(?<!\S)(?:{'|'.join(map(re.escape, [css_class, *aliases[css_class]]))})(?!\S))"

    return {"containers": Selector("(?i)enrollment|payment[-_]", attribute="id")} | {
        field: Selector(r"(?s)\A" + "".join(map(build_lookahead, css_classes.split())))
        for field, css_classes in pages.PAGE_CLASSES.items()
    }


def read_pages_with_aliases(
    raw_pages: DataFrame, class_aliases: DataFrame
) -> DataFrame:
    """Like `pages.read_pages`, but supports the old markup, the new markup, or a mix of both."""
    normalized_html = regexp_replace(
        "html", r"(?i)<(/?)(?:section|article)(?=[\s/>])", "<$1div"
    )
    divs = parse_page(
        normalized_html, alias_selectors(class_aliases), pages.NOT_FOUND_NOTICE
    )
    containers = transform(
        "divs.containers",
        lambda div: div.withField("id", translate(lower(div["id"]), "-", "_")),
    )
    normalized_divs = col("divs").withField("containers", containers)
    for field in TEXT_PARTS:
        normalized_divs = normalized_divs.withField(
            field, F.filter(f"divs.{field}", lambda div: div["closed"])
        )
    # Section names are matched anywhere in the HTML, so it must include the normalized ids too.
    html_with_ids = concat_ws(" ", "html", containers["id"])
    scanned = raw_pages.withColumn("divs", divs).withColumns(
        {"divs": normalized_divs, "html": html_with_ids}
    )
    return pages.parse_scanned_pages(scanned)
