"""Page audits: missing fields, changes between fetches, and reconciliation with the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    md5,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from voicetally.functions.text import fingerprint
from voicetally.operators import pages
from voicetally.operators.joins import join_lookup
from voicetally.operators.ranking import with_rank
from voicetally.scratch import materialize

COMPARED_DETAILS = ("name", *pages.FACTS, "completed")


def missing_details(profiles: DataFrame) -> DataFrame:
    """Count, per campaign, the pages that lack each optional fact or have an unparseable age."""
    return profiles.groupBy("campaign").agg(
        count("*").alias("profiles"),
        *(count_if(isnull(fact)).alias(f"no_{fact}") for fact in pages.OPTIONAL_FACTS),
        count_if(pages.has_bad_age()).alias("bad_age"),
        count_if("completed").alias("completed"),
    )


def diff_successive_fetches(profiles: DataFrame) -> DataFrame:
    """Return the differences between each fetch of a profile and the previous one.

    Uses a self-join on rank, since a window would put all fetches of one id in a single task.
    """

    def hash_section(section: Column) -> Column:
        hashes = transform(section["answers"], lambda span: md5(pages.item_text(span)))
        return struct(section["section"], fingerprint(hashes))

    section_hashes = transform(
        F.filter("sections", lambda section: section["has_container"]), hash_section
    )
    state = struct(*COMPARED_DETAILS, map_from_entries(section_hashes).alias("answers"))
    states = with_rank(
        profiles.select(*pages.FETCH_KEY, state.alias("now")), pages.FETCH_KEY, "rank"
    )
    previous_states = states.selectExpr(
        "rid", "rank + 1 rank", "fetched_at previous_at", "now before"
    )
    current, previous = col("now"), col("before")

    def subtract_sections(left: Column, right: Column) -> Column:
        return array_except(map_keys(left["answers"]), map_keys(right["answers"]))

    changed_fields = [
        when(~current[field].eqNullSafe(previous[field]), field)
        for field in COMPARED_DETAILS
    ]
    edited_sections = map_filter(
        current["answers"], lambda name, digest: digest != previous["answers"][name]
    )
    return states.join(previous_states, ["rid", "rank"]).select(
        *pages.FETCH_KEY,
        "previous_at",
        array_compact(array(*changed_fields)).alias("changed"),
        sort_array(subtract_sections(current, previous)).alias("new_sections"),
        sort_array(subtract_sections(previous, current)).alias("lost_sections"),
        sort_array(map_keys(edited_sections)).alias("edited_sections"),
    )


def reconcile(profiles: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare each survey in `profiles` with its stored rows. Expects one page per id."""
    profiles = materialize(profiles.select(*pages.FETCH_KEY, "text", "sections"))
    survey_key = ["recipient_id", "payment"]

    def explode_fingerprints(df: DataFrame, on_page: bool) -> DataFrame:
        fingerprints = array(
            fingerprint("usdollar", "localfx"), fingerprint("question", "response")
        )
        exploded = posexplode(fingerprints).alias("facet", "value")
        return df.select(*survey_key, lit(on_page).alias("on_page"), exploded)

    stored = join_lookup(
        responses, profiles.selectExpr("rid recipient_id"), survey_key[:1], "semi"
    )
    extracted = pages.answers(pages.sections(profiles))
    fingerprint_counts = (
        explode_fingerprints(extracted, on_page=True)
        .union(explode_fingerprints(stored, on_page=False))
        .groupBy(*survey_key, "facet", "value")
        .agg(
            expr("count_if(on_page) AS on_page"),
            expr("count_if(NOT on_page) AS stored"),
        )
    )
    is_amount = expr("facet = 0")
    is_unmatched = expr("on_page = 0 OR stored = 0")
    return fingerprint_counts.groupBy(*survey_key).agg(
        F.sum(when(is_amount, col("on_page"))).alias("page_answers"),
        F.sum(when(is_amount, col("stored"))).alias("stored_answers"),
        when(F.sum("stored") == 0, "not_loaded")
        .when(F.sum("on_page") == 0, "not_on_page")
        .when(bool_or(is_amount & is_unmatched), "amount_differs")
        .when(bool_or(is_unmatched), "text_differs")
        .otherwise("same")
        .alias("status"),
    )
