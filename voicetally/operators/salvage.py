"""Recover data that strict extraction misses on damaged pages.

Two strategies are used. Tolerant parsing accepts class names in any order or case, extra classes,
and pages without a name or campaign. Items missing from a truncated page are backfilled from the
latest download of the same id that has a complete copy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    explode,
    expr,
    flatten,
    forall,
    inline,
    lit,
    struct,
    transform,
    when,
)

from voicetally.functions.markup import (
    Selector,
    filter_descendants,
    parse_page,
    extract_span_text,
)
from voicetally.functions.page_values import STANDARD_RULES
from voicetally.operators import pages
from voicetally.operators.joins import join_lookup
from voicetally.scratch import materialize

# Details are represented as items of a pseudo-section with this name.
DETAILS_SECTION = "details"
TOLERANT_PARTS = ("name", *pages.FACTS, "fact_content", "prompts", "answers")
ITEM_KEY = ["section", "item_no"]


def _tolerant_selector(part: str) -> Selector:
    """Match divs with all of a part's class names, including variants like "Fact_Age--wide"."""
    class_patterns = (
        name.replace("-", "[-_]*") for name in pages.PAGE_CLASSES[part].split()
    )
    pattern = r"(?is)\A" + "".join(
        rf"(?=.*(?<!\S){p}(?:--\S*)?(?!\S))" for p in class_patterns
    )
    return Selector(pattern)


def _div_text(div: Column) -> Column:
    return extract_span_text(col("divs.text"), div["span"])


def _item_struct(
    section: Column, item_no: Column, field: Column, div: Column
) -> Column:
    return struct(
        section.alias("section"),
        item_no.cast("bigint").alias("item_no"),
        field.alias("field"),
        _div_text(div).alias("value"),
        div["closed"].alias("complete"),
    )


def _extract_items(divs: Column, containers: Column) -> Column:
    """Extract details and answers into one array of (section, item_no, field, value, complete)."""

    def extract_answers(container: Column) -> Column:
        def build_item(pair: Column, index: Column) -> Column:
            return _item_struct(
                container["section"],
                index + 1,
                _div_text(pair["question"]),
                pair["response"],
            )

        pairs = pages.zip_prompts_and_answers(
            *(
                filter_descendants(divs[part], container["box"])
                for part in ("prompts", "answers")
            )
        )
        return transform(pairs, build_item)

    details = [
        _item_struct(lit(DETAILS_SECTION), lit(item_no), lit(part), div)
        for item_no, (part, div) in enumerate(pages.detail_divs(divs).items(), 1)
    ]
    non_null_details = F.filter(array(*details), lambda item: item["value"].isNotNull())
    return concat(non_null_details, flatten(transform(containers, extract_answers)))


def _scan_strict_and_tolerant(raw_pages: DataFrame) -> DataFrame:
    """Add strict matches (`divs`), tolerant ones (`tolerant`) and section containers (`boxes`)."""
    selectors = pages.SELECTORS | {
        f"any_{part}": _tolerant_selector(part) for part in TOLERANT_PARTS
    }
    divs, html = col("divs"), col("html")
    tolerant_divs = struct(
        *(divs[f"any_{part}"].alias(part) for part in TOLERANT_PARTS)
    )
    return (
        raw_pages.withColumn(
            "divs", parse_page(html, selectors, pages.NOT_FOUND_NOTICE)
        )
        .filter(~divs["has_notice"])
        .withColumns(
            {"tolerant": tolerant_divs, "boxes": pages.section_containers(divs, html)}
        )
    )


def _find_damaged_downloads(raw_pages: DataFrame) -> DataFrame:
    """Return damaged downloads with `damage`, sections, tolerant `items` and strict `extracted`."""
    divs, html = col("divs"), col("html")

    def has_valid_year(container: Column) -> Column:
        time_text = _div_text(
            pages.first(filter_descendants(divs["times"], container["box"]))
        )
        return STANDARD_RULES.year(time_text, col("fetched_at")).isNotNull()

    strict_details = pages.detail_divs(divs)
    is_rejected = strict_details["name"].isNull() | strict_details["campaign"].isNull()
    restyled_condition = " OR ".join(
        f"size(tolerant.{p}) > size(divs.{p})" for p in TOLERANT_PARTS
    )
    damage = (
        when(html.rlike("(?i)<html") & ~html.rlike("(?i)</html"), "cut_off")
        .when(expr(restyled_condition), "restyled")
        .when(is_rejected, "missing_details")
        .when(~forall("boxes", has_valid_year), "undated")
    )
    tolerant_items = _extract_items(col("tolerant"), col("boxes"))
    strict_items = when(
        ~is_rejected, _extract_items(divs, F.filter("boxes", has_valid_year))
    ).otherwise(array())
    return (
        _scan_strict_and_tolerant(raw_pages)
        .withColumn("damage", damage)
        .dropna(subset="damage")
        .withColumns({"items": tolerant_items, "extracted": strict_items})
        .select(*pages.FETCH_KEY, "damage", "boxes.section", "items", "extracted")
        .dropDuplicates(pages.FETCH_KEY)
        .filter("size(items) > 0")
    )


def _latest_complete_items(raw_pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest complete copy of each item for the given ids, as `donor`."""
    scanned = _scan_strict_and_tolerant(join_lookup(raw_pages, ids, ["rid"], "semi"))
    return (
        scanned.select(
            *pages.FETCH_KEY, inline(_extract_items(col("tolerant"), col("boxes")))
        )
        .filter("complete")
        .groupBy("rid", *ITEM_KEY)
        .agg(F.max(struct("fetched_at", "field", "value")).alias("donor"))
    )


def salvage(raw_pages: DataFrame) -> DataFrame:
    """Return one row per detail or answer that strict extraction misses or truncates in a download.

    `damage` is cut_off, restyled, missing_details or undated. `field` is the detail's name or the
    question. `taken_from` is the timestamp of the download that supplied the value, and `complete`
    is false for truncated text with no complete copy in any download.
    """
    damaged = materialize(_find_damaged_downloads(raw_pages))
    backfill_sections = expr(
        f"""CASE damage WHEN 'cut_off' THEN array_append(section, '{DETAILS_SECTION}')
                        WHEN 'missing_details' THEN array('{DETAILS_SECTION}') END"""
    )
    backfill_targets = damaged.select(
        *pages.FETCH_KEY, "damage", explode(backfill_sections).alias("section")
    )
    complete_items = _latest_complete_items(
        raw_pages, backfill_targets.select("rid").distinct()
    )
    backfill_candidates = join_lookup(
        backfill_targets, complete_items, ["rid", "section"]
    )
    flagged_items = transform(
        "items",
        lambda item: item.withField("is_lost", ~array_contains("extracted", item)),
    )
    page_items = damaged.select(*pages.FETCH_KEY, "damage", inline(flagged_items))
    # Backfill an item if it is missing, or if it is a truncated prefix of the complete copy.
    backfill_condition = """value IS NULL OR (NOT complete AND donor.field = field
                 AND startswith(donor.value, value))"""
    return (
        page_items.join(
            backfill_candidates, [*pages.FETCH_KEY, "damage", *ITEM_KEY], "full"
        )
        .withColumn("borrows", expr(f"({backfill_condition}) IS TRUE"))
        .filter(
            "is_lost OR if(borrows, donor.value IS DISTINCT FROM value, NOT complete)"
        )
        .selectExpr(
            *pages.FETCH_KEY,
            "damage",
            *ITEM_KEY,
            "if(borrows, donor.field, field) AS field",
            "if(borrows, donor.value, value) AS value",
            "borrows OR complete AS complete",
            "if(borrows, donor.fetched_at, fetched_at) AS taken_from",
        )
    )
