"""Classify the ingest outcome of each id and section, and build the ingest reports.

All inputs are first reduced to one row per id, so they are combined in a single co-partitioned
join and recipients with many stored answers do not cause skew.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    md5,
    size,
    sort_array,
    transform,
    when,
)

from voicetally.functions.page_values import LAST_PAYMENT, STANDARD_RULES
from voicetally.operators import pages
from voicetally.operators.joins import join_lookup
from voicetally.operators.recipients import completed_ids

FAILED_SECTION_OUTCOMES = ("no_container", "time_error", "no_questions", "unknown")
SECTION_OUTCOMES = ("parsed", "skipped", *FAILED_SECTION_OUTCOMES)


def _with_stored_payments(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `stored`: the payments already loaded, limited to the 100 that a page can reference."""
    stored_payments = (
        responses.filter(col("payment").between(0, LAST_PAYMENT))
        .groupBy(col("recipient_id").alias("rid"))
        .agg(collect_set("payment").alias("stored"))
    )
    return ids.join(stored_payments, "rid", "left")


def _section_failure_reason(section: Column) -> Column:
    """Return the reason a section yields no answers, or null if it yields any."""
    year = STANDARD_RULES.year(pages.first_text(section["times"]), col("fetched_at"))
    return (
        when(~section["has_container"], "no_container")
        .when(year.isNull(), "time_error")
        .when(size(section["prompts"]) == 0, "no_questions")
        .when(size(section["answers"]) == 0, "unknown")
    )


@cache
def _classify_sections() -> Column:
    """Add an `outcome` to each element of `sections`, marking `stored` payments as skipped."""

    def with_outcome(section: Column) -> Column:
        skipped = when(array_contains("stored", section["payment"]), "skipped")
        outcome = coalesce(skipped, _section_failure_reason(section), lit("parsed"))
        return section.withField("outcome", outcome)

    return transform("sections", with_outcome)


def _filter_sections(*outcomes: str) -> Column:
    return F.filter("sections", lambda section: section["outcome"].isin(*outcomes))


def _count_sections(*outcomes: str) -> Column:
    matching = F.filter("sections.outcome", lambda outcome: outcome.isin(*outcomes))
    return coalesce(array_size(matching), lit(0)).cast("bigint")


def _with_outcomes(parsed_pages: DataFrame) -> DataFrame:
    """Classify parsed pages using `skip` and `stored`. Only unskipped profiles keep sections."""
    should_process = expr("NOT skip AND kind = 'profile'")
    outcome = expr("""CASE WHEN skip THEN 'skipped'
                WHEN fetched_at IS NULL THEN 'no_file'
                WHEN kind != 'profile' THEN kind
                WHEN forall(sections.outcome, o -> o = 'skipped') THEN 'no_updates'
                WHEN array_contains(sections.outcome, 'parsed') THEN 'parsed'
                ELSE 'empty' END""")
    classified = parsed_pages.withColumn(
        "sections", when(should_process, _classify_sections())
    )
    return classified.withColumn("outcome", outcome).drop("skip", "stored", "kind")


def route_frontier(
    frontier: DataFrame,
    raw_pages: DataFrame,
    recipients: DataFrame,
    responses: DataFrame,
    skipped_pages: DataFrame | None = None,
) -> DataFrame:
    """Return one row per frontier id: its latest parsed page, with page and section outcomes.

    `recipients` and `responses` determine what is already loaded. Pages of completed ids and of
    ids outside the frontier are not parsed.

    A page that is skipped as completed gets a `page_hash`. Once (rid, page_hash) is in
    `skipped_pages`, that page stays skipped, even if a reopened id no longer counts as completed.
    """
    completed = completed_ids(recipients).selectExpr(
        "recipient_id AS rid", "true AS skip"
    )
    ids = _with_stored_payments(frontier.join(completed, "rid", "left"), responses)
    if skipped_pages is None:
        ids = ids.withColumn("skipped_before", lit(None).cast("array<string>"))
    else:
        # An id gains at most one hash per run.
        hash_set = collect_set("page_hash").alias("skipped_before")
        skipped_hashes = skipped_pages.groupBy("rid").agg(hash_set)
        ids = ids.join(skipped_hashes, "rid", "left")
    fetched = ids.join(pages.get_latest_fetches(raw_pages), "rid", "left").withColumn(
        "skipped_before", expr("array_contains(skipped_before, md5(html)) IS TRUE")
    )
    should_skip = isnotnull("skip") | col("skipped_before")
    flagged_pages = fetched.withColumns(
        {
            "skip": should_skip,
            "page_hash": when(should_skip & ~col("skipped_before"), md5("html")),
            "html": when(~should_skip, col("html")),
        }
    )
    return _with_outcomes(pages.read_pages(flagged_pages.drop("skipped_before")))


def route_history(monthly_pages: DataFrame) -> DataFrame:
    """Route an archive's profile pages as if the months were ingested sequentially.

    All months are processed in a single pass. A survey is loaded from the first page on which it
    parses, and an id is skipped after the first loaded page that completes it. An id has one page
    per month, so the window partitions stay small.
    """
    prior_months = (
        Window.partitionBy("rid")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_payments = F.filter(
        "sections", lambda section: _section_failure_reason(section).isNull()
    )["payment"]
    has_new_payments = size(array_except("sections.payment", "stored")) > 0
    marks_completed = (
        col("completed") & has_new_payments & pages.invalid_detail_field().isNull()
    )
    return _with_outcomes(
        pages.filter_profiles(pages.read_pages(monthly_pages))
        .withColumn("stored", flatten(collect_list(valid_payments).over(prior_months)))
        .withColumn("skip", count_if(marks_completed).over(prior_months) > 0)
        .withColumn("page_hash", lit(None).cast("string"))
        .drop("month")
    )


def classify_latest_profiles(raw_pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify the sections of each id's latest page, if a profile, regardless of the frontier."""
    latest = pages.read_pages(
        _with_stored_payments(pages.get_latest_fetches(raw_pages), responses)
    )
    return pages.filter_profiles(latest).withColumn("sections", _classify_sections())


def drop_unused_text(routed: DataFrame) -> DataFrame:
    """Set `text` to null on routed pages that add no answers to the warehouse."""
    return routed.withColumn("text", when(col("outcome") == "parsed", col("text")))


def keep_parsed_sections(routed: DataFrame) -> DataFrame:
    """Filter each routed page's sections to those that add answers to the warehouse."""
    return routed.withColumn("sections", _filter_sections("parsed"))


def pages_with_details(
    routed: DataFrame, batches: DataFrame | None = None
) -> DataFrame:
    """Return the parsed and empty pages, whose details are written to the warehouse.

    If `batches` assigns ids to batches, a batch without new answers writes nothing. An empty page
    is then included only if it shares a batch with a parsed one.
    """
    candidates = routed.filter("outcome IN ('parsed', 'empty')")
    if batches is None:
        return candidates
    batch_key = ["range_id", "batch_no"]
    # Spark underestimates the id count from the source ranges. The hints prevent a broadcast join.
    outcomes = candidates.select("rid", "outcome").hint("merge")
    batch_members = join_lookup(batches, outcomes, ["rid"])
    batches_to_load = (
        batch_members.groupBy(*batch_key)
        .agg(expr("any(outcome = 'parsed') AS loads"))
        .filter("loads")
    )
    empty_members = join_lookup(
        batch_members, batches_to_load, batch_key, "semi"
    ).filter("outcome = 'empty'")
    empty_page_ids = empty_members.select("rid").distinct().hint("merge")
    empty_pages = candidates.filter("outcome = 'empty'").join(
        empty_page_ids, "rid", "semi"
    )
    return candidates.filter("outcome = 'parsed'").unionByName(empty_pages)


def section_outcomes(classified: DataFrame) -> DataFrame:
    """Return one row per id and section, with its outcome and number of new answers."""
    return pages.sections(classified).selectExpr(
        "rid",
        "section",
        "payment",
        "outcome",
        "if(outcome = 'parsed', least(size(prompts), size(answers)), 0L) AS new_answers",
    )


def survey_metrics(classified: DataFrame) -> DataFrame:
    """Count each page's sections by outcome, and list the parsed and failed ones."""
    return classified.select(
        "rid",
        size("sections").cast("bigint").alias("sections"),
        *(_count_sections(outcome).alias(outcome) for outcome in SECTION_OUTCOMES),
        sort_array(_filter_sections("parsed")["section"]).alias("parsed_sections"),
        sort_array(_filter_sections(*FAILED_SECTION_OUTCOMES)["section"]).alias(
            "failed_sections"
        ),
    )


def page_report(routed: DataFrame, details: DataFrame) -> DataFrame:
    """Report each id's outcome, `details` destination, new answer count and survey outcomes."""
    destination = when(pages.invalid_detail_field().isNull(), "appended").otherwise(
        "quarantined"
    )
    answer_counts = transform(
        _filter_sections("parsed"),
        lambda s: least(size(s["prompts"]), size(s["answers"])),
    )
    new_answers = aggregate(
        answer_counts, lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    failed_surveys = transform(
        _filter_sections(*FAILED_SECTION_OUTCOMES),
        lambda s: concat_ws(":", s["section"], s["outcome"]),
    )
    report = routed.select(
        "rid",
        "outcome",
        coalesce(new_answers, lit(0)).alias("new_answers"),
        _count_sections("parsed").alias("parsed_surveys"),
        _count_sections("skipped").alias("skipped_surveys"),
        coalesce(sort_array(failed_surveys), array()).alias("failed_surveys"),
    )
    destinations = details.select("rid", destination.alias("details"))
    return report.join(destinations, "rid", "left").select(
        "rid", "outcome", "details", *report.columns[2:]
    )


def batch_report(routed: DataFrame, batches: DataFrame) -> DataFrame:
    """Report the ids and their parsed, skipped and failed survey counts per batch and outcome.

    The length of each id list is bounded by its range's batch size.
    """
    metrics = {
        "parsed_surveys": _count_sections("parsed"),
        "skipped_surveys": _count_sections("skipped"),
        "failed_surveys": _count_sections(*FAILED_SECTION_OUTCOMES),
    }
    per_id = routed.withColumns(metrics).select("rid", "outcome", *metrics)
    return (
        join_lookup(batches, per_id, ["rid"], "left")
        .groupBy("range_id", "batch_no", "outcome")
        .agg(
            count("*").alias("pages"),
            sort_array(collect_list("rid")).alias("rids"),
            *(F.sum(metric).alias(metric) for metric in metrics),
        )
    )
