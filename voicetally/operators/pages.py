"""Parse fetched pages into rows of recipient details, sections and answers.

Each page is scanned once, within its partition. All later steps are column expressions over the
matched divs. Survey items are kept as spans into the page's `text` until they are exploded into
separate rows, so no row grows much larger than its page.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    desc,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
)

from voicetally.functions.markup import (
    Selector,
    by_class,
    filter_descendants,
    parse_page,
    extract_span_text,
)
from voicetally.functions.page_values import (
    LEGACY_RULES,
    STANDARD_RULES,
    ParsingRules,
    parse_age,
    response_id,
)
from voicetally.functions.times import utc_month
from voicetally.schemas import RECIPIENTS, RESPONSES

# The site's message for an unknown profile, and the CSS classes of its divs.
NOT_FOUND_NOTICE = "Sorry, the recipient you're looking for can't be found"
PAGE_CLASSES = {
    "name": "card-name card-name-profile",
    "age": "fact fact-age",
    "country": "fact fact-country",
    "occupation": "fact fact-occupation",
    "campaign": "fact fact-project",
    "fact_content": "fact-content",
    "completed": "no-updates-message",
    "prompts": "survey-prompt",
    "answers": "survey-answer",
    "amounts": "transfer-amount-content",
    "times": "phase-time",
}
OPTIONAL_FACTS = ("age", "country", "occupation")
FACTS = (*OPTIONAL_FACTS, "campaign")
SECTION_ITEMS = ("prompts", "answers", "amounts", "times")
SELECTORS = {
    "containers": Selector("enrollment|payment_", attribute="id"),
    **{field: by_class(css_class) for field, css_class in PAGE_CLASSES.items()},
}
DETAIL_SELECTORS = {
    field: SELECTORS[field] for field in ("name", *FACTS, "fact_content", "completed")
}

# The columns that identify a fetch.
FETCH_KEY = ["rid", "fetched_at"]
ANSWER_COLUMNS = [
    "section",
    "item_no",
    *(c for c in RESPONSES.names if c != "recipient_id"),
]


def get_latest_fetches(raw_pages: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest row for each `rid` within `per`. Tasks drop older rows before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy(*per, "rid").orderBy(desc("fetched_at"))
    )
    return raw_pages.withColumn("age", recency_rank).filter("age = 1").drop("age")


def monthly_pages(raw_pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch per id and `month`."""
    successful_fetches = raw_pages.filter("html IS NOT NULL").withColumn(
        "month", utc_month("fetched_at")
    )
    return get_latest_fetches(successful_fetches, per=["month"])


def latest_month(raw_pages: DataFrame) -> DataFrame:
    """Return `monthly_pages` for the latest month with a successful fetch."""
    max_month = (
        raw_pages.filter("html IS NOT NULL")
        .agg(utc_month(F.max("fetched_at")))
        .scalar()
    )
    return monthly_pages(raw_pages.filter(utc_month("fetched_at") == max_month))


def is_not_found() -> Column:
    """Check whether `html` is the site's not-found page for an unknown id."""
    return parse_page(col("html"), {}, NOT_FOUND_NOTICE)["has_notice"]


def first(items: Column | str) -> Column:
    """Return the first element of an array, or null if there is none."""
    return get(items, 0)


def item_text(span: Column) -> Column:
    """Extract a section item's text from the page's `text` column."""
    return extract_span_text(col("text"), span)


def first_text(spans: Column | str) -> Column:
    """Return the text of a section's first amount or time, or null if there is none."""
    return item_text(first(spans))


def detail_divs(divs: Column) -> dict[str, Column]:
    """Map the name and each fact to its div, or to null if it is missing."""
    facts = {
        fact: first(filter_descendants(divs["fact_content"], first(divs[fact])))
        for fact in FACTS
    }
    return {"name": first(divs["name"])} | facts


def section_containers(
    divs: Column, html: Column, rules: ParsingRules = STANDARD_RULES
) -> Column:
    """Return the page's sections as an array of (section, box); `box` is the container div or null."""

    def find_container(section: Column) -> Column:
        matches = F.filter(
            divs["containers"], lambda div: rules.holds_section(div["id"], section)
        )
        return struct(section.alias("section"), first(matches).alias("box"))

    return transform(rules.section_names(html), find_container)


@cache
def _detail_columns() -> dict[str, Column]:
    divs = col("divs")
    texts = {
        field: extract_span_text(divs["text"], div["span"])
        for field, div in detail_divs(divs).items()
    }
    kind = (
        when(divs.isNull(), "request_error")
        .when(divs["has_notice"], "no_profile")
        .when(texts["name"].isNull() | texts["campaign"].isNull(), "unknown_error")
        .otherwise("profile")
    )
    completed = size(divs["completed"]) > 0
    return texts | {"kind": kind, "fault": divs["fault"], "completed": completed}


@cache
def _sections_column(rules: ParsingRules) -> Column:
    divs = col("divs")

    def build_section(container: Column) -> Column:
        return struct(
            container["section"].alias("section"),
            rules.payment(container["section"]).alias("payment"),
            container["box"].isNotNull().alias("has_container"),
            *(
                filter_descendants(divs[field], container["box"])["span"].alias(field)
                for field in SECTION_ITEMS
            ),
        )

    return transform(section_containers(divs, col("html"), rules), build_section)


def read_details(pages: DataFrame) -> DataFrame:
    """Replace each row's `html` with the parsed recipient details. Never fails on a malformed page.

    Adds `kind` (profile, no_profile, request_error or unknown_error); `fault`, the scan error if
    any; the strings `name`, `age`, `country`, `occupation` and `campaign`; and `completed`.
    """
    scanned = pages.withColumn(
        "divs", parse_page(col("html"), DETAIL_SELECTORS, NOT_FOUND_NOTICE)
    )
    return scanned.withColumns(_detail_columns()).drop("html", "divs")


def read_pages(pages: DataFrame, rules: ParsingRules = STANDARD_RULES) -> DataFrame:
    """Like `read_details`, but also parses the surveys.

    Adds `sections`, an array of (section, payment, has_container, prompts, answers, amounts, times),
    and the page's `text`. The last four fields hold spans into `text`; read them with `item_text`.
    """
    scanned = pages.withColumn(
        "divs", parse_page(col("html"), SELECTORS, NOT_FOUND_NOTICE)
    )
    return parse_scanned_pages(scanned, rules)


def parse_scanned_pages(
    scanned: DataFrame, rules: ParsingRules = STANDARD_RULES
) -> DataFrame:
    """Replace each page's `html` and matched `divs` with the output columns of `read_pages`."""
    columns = _detail_columns() | {
        "sections": _sections_column(rules),
        "text": col("divs.text"),
    }
    return scanned.withColumns(columns).drop("html", "divs")


def filter_profiles(parsed_pages: DataFrame) -> DataFrame:
    """Keep only the profile pages."""
    return parsed_pages.filter("kind = 'profile'")


def deduplicate_profiles(parsed_pages: DataFrame) -> DataFrame:
    """Return profile pages deduplicated on `FETCH_KEY`. Only the extracted values are shuffled."""
    return filter_profiles(parsed_pages).dropDuplicates(FETCH_KEY)


def _recipient_columns() -> dict[str, Column]:
    """Return the expressions that map a parsed page to a row of the recipients table."""
    return {
        "recipient_id": col("rid"),
        "age": parse_age(col("age")),
        "last_updated": col("fetched_at"),
    }


def details(profiles: DataFrame) -> DataFrame:
    """Return one recipients row per page, with flags for missing facts and schema validity."""
    flags = {f"no_{fact}": isnull(fact) for fact in OPTIONAL_FACTS}
    flags["loadable"] = invalid_detail_field().isNull()
    return profiles.withColumns(_recipient_columns() | flags).select(
        *RECIPIENTS.names, *flags
    )


def has_bad_age() -> Column:
    """Check whether a page's age is present but cannot be parsed as a number."""
    return isnotnull("age") & parse_age(col("age")).isNull()


def invalid_detail_field() -> Column:
    """Return the name of the first field that violates the recipients schema, or null if none."""
    return when(isnull("country"), "country").when(has_bad_age(), "age")


def find_invalid_details(profiles: DataFrame) -> DataFrame:
    """Return quarantine rows for pages whose details violate the recipients schema."""
    invalid_profiles = profiles.withColumn("field", invalid_detail_field()).dropna(
        subset="field"
    )
    return invalid_profiles.select(
        lit("page").alias("source"),
        col("rid").alias("record_id"),
        col("fetched_at").alias("received_at"),
        lit("recipients").alias("target"),
        when(isnull("country"), "missing_field").otherwise("bad_type").alias("reason"),
        "field",
        to_json(struct("name", *FACTS, "completed")).alias("body"),
    )


def find_non_profile_pages(pages: DataFrame) -> DataFrame:
    """Return quarantine rows for fetches that are not profile pages."""
    return pages.filter("kind != 'profile'").selectExpr(
        "'page' AS source",
        "rid AS record_id",
        "fetched_at AS received_at",
        "'responses' AS target",
        "kind AS reason",
        "CAST(NULL AS string) AS field",
        "fault AS body",
    )


def sections(profiles: DataFrame) -> DataFrame:
    """Return one row per page and section."""
    return profiles.select(*FETCH_KEY, "text", inline("sections"))


def section_items(profiles: DataFrame) -> DataFrame:
    """Return one row per page and section, with all item spans resolved to text."""
    texts = {field: transform(field, item_text) for field in SECTION_ITEMS}
    return sections(profiles).withColumns(texts).drop("text")


def section_amounts(profiles: DataFrame) -> DataFrame:
    """Return the raw and parsed transfer amounts of each section that has a container."""
    amount_text = first_text("amounts")
    return (
        sections(profiles)
        .filter("has_container")
        .select(
            *FETCH_KEY,
            "section",
            amount_text.alias("amount_text"),
            STANDARD_RULES.usdollar(amount_text).alias("usdollar"),
            STANDARD_RULES.localfx(amount_text).alias("localfx"),
        )
    )


def section_years(profiles: DataFrame) -> DataFrame:
    """Return the relative time and derived year of each section that has a container."""
    time_text = first_text("times")
    return (
        sections(profiles)
        .filter("has_container")
        .select(
            *FETCH_KEY,
            "section",
            time_text.alias("time_text"),
            STANDARD_RULES.unit(time_text).alias("unit"),
            STANDARD_RULES.quantity(time_text).alias("quantity"),
            _survey_columns(STANDARD_RULES)["year"].alias("year"),
        )
    )


@cache
def _survey_columns(rules: ParsingRules) -> dict[str, Column]:
    return {
        "year": rules.year(first_text("times"), col("fetched_at")),
        "usdollar": rules.usdollar(first_text("amounts")),
        "localfx": rules.localfx(first_text("amounts")),
    }


def zip_prompts_and_answers(prompts: Column, answers: Column) -> Column:
    """Zip prompts and answers into (question, response) pairs, truncated to the shorter array."""
    pairs = arrays_zip(prompts.alias("question"), answers.alias("response"))
    return F.slice(pairs, 1, least(size(prompts), size(answers)))


def _explode_answers(section_rows: DataFrame, rules: ParsingRules) -> DataFrame:
    """Return one row per question-answer pair. A section with none keeps a row with null `item_no`."""
    pairs = posexplode_outer(
        zip_prompts_and_answers(col("prompts"), col("answers"))
    ).alias("place", "pair")
    exploded = section_rows.withColumns(_survey_columns(rules)).select("*", pairs)
    texts = {name: item_text(col("pair")[name]) for name in ("question", "response")}
    return exploded.withColumns(texts).select(
        "*",
        expr("place + 1L AS item_no"),
        response_id(col("rid"), col("section"), col("response")).alias("response_id"),
    )


def answers(section_rows: DataFrame, rules: ParsingRules = STANDARD_RULES) -> DataFrame:
    """Return one row per question-answer pair for sections with a known year."""
    answer_rows = _explode_answers(section_rows, rules).filter(
        "year IS NOT NULL AND item_no IS NOT NULL"
    )
    return answer_rows.selectExpr("rid AS recipient_id", "fetched_at", *ANSWER_COLUMNS)


def details_and_answers(profiles: DataFrame) -> DataFrame:
    """Return recipients and responses rows in one DataFrame, distinguished by `target`.

    A union would scan every page twice. Instead, a null section is prepended to each page to
    produce the row for its recipient details.
    """
    section_rows = profiles.withColumns(_recipient_columns()).select(
        *FETCH_KEY,
        *RECIPIENTS.names,
        "text",
        inline(array_prepend("sections", lit(None))),
    )
    return _explode_answers(section_rows, STANDARD_RULES).selectExpr(
        "if(section IS NULL, 'recipients', 'responses') AS target",
        "recipient_id",
        *(
            f"if(section IS NULL, {name}, NULL) AS {name}"
            for name in RECIPIENTS.names[1:]
        ),
        *ANSWER_COLUMNS,
    )


def legacy_answers(raw_pages: DataFrame) -> DataFrame:
    """Extract answers using `LEGACY_RULES`, dropping any page that has an unparseable section."""

    def is_unparseable(section: Column) -> Column:
        time_text = first_text(section["times"])
        missing_quantity = LEGACY_RULES.unit(time_text).isNotNull() & ~time_text.rlike(
            LEGACY_RULES.number
        )
        return time_text.isNull() | section["payment"].isNull() | missing_quantity

    profiles = deduplicate_profiles(read_pages(raw_pages, LEGACY_RULES))
    return answers(
        sections(profiles.filter(~exists("sections", is_unparseable))), LEGACY_RULES
    )
