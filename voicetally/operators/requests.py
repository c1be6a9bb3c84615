"""Deduplicate dashboard requests and assign their cache keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    sort_array,
    struct,
    when,
)

from voicetally.functions.text import fingerprint
from voicetally.functions.times import utc_month
from voicetally.operators.joins import join_lookup

LIST_FILTERS = ("genders", "questions", "campaigns")
AMOUNT_FILTERS = ("min_amount", "max_amount")
CLOUD_SETTINGS = ("max_words", "max_font", "random_state")


def selection_key() -> Column:
    """Hash a request's filters, ignoring order and duplicates in the list filters."""
    return fingerprint(
        *(sort_array(array_distinct(c)).alias(c) for c in LIST_FILTERS), *AMOUNT_FILTERS
    )


def _for_clouds(value: Column) -> Column:
    return when(col("kind") == "cloud", value)


def cache_key() -> Column:
    """Build a key from kind, month and a parameter hash. The month expires entries on each refresh."""
    params_hash = fingerprint(selection_key(), _for_clouds(struct(*CLOUD_SETTINGS)))
    return concat_ws("_", "kind", utc_month("requested_at"), params_hash)


def legacy_cache_key() -> Column:
    """Emulate the legacy key, which depended on list order and joined numbers without a delimiter."""
    concatenated_numbers = (
        concat_ws("", *AMOUNT_FILTERS),
        _for_clouds(concat_ws("", *CLOUD_SETTINGS)),
    )
    return fingerprint(
        "kind", utc_month("requested_at"), *LIST_FILTERS, *concatenated_numbers
    )


def distinct_selections(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `selection`, keeping the smallest `request_id`."""
    first_request = F.min(struct("request_id", *LIST_FILTERS, *AMOUNT_FILTERS)).alias(
        "first"
    )
    selections = requests.groupBy(selection_key().alias("selection")).agg(first_request)
    return selections.select("selection", "first.*")


def with_earliest_request_id(
    requests: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Add the id of the earliest request with the same `key_col` value as `output_col`."""
    earliest_id = F.min(struct("requested_at", "request_id"))["request_id"].alias(
        output_col
    )
    return join_lookup(requests, requests.groupBy(key_col).agg(earliest_id), [key_col])


def assign_cache_keys(requests: DataFrame) -> DataFrame:
    """Return each request's cache key, the request that populates that entry, and a hit flag."""
    keyed = requests.withColumns(
        {"month": utc_month("requested_at"), "cache_key": cache_key()}
    )
    return with_earliest_request_id(keyed, "cache_key", "served_by").selectExpr(
        "request_id",
        "month",
        "cache_key",
        "served_by",
        "served_by != request_id AS hit",
    )


def audit_legacy_keys(requests: DataFrame) -> DataFrame:
    """Classify each request under the legacy cache keys as hit, wrong_hit, miss or needless_miss."""
    keyed = requests.withColumns({"old_key": legacy_cache_key(), "key": cache_key()})
    earliest_request = F.min(struct("requested_at", "request_id", "key")).alias(
        "server"
    )
    legacy_entries = keyed.groupBy("old_key").agg(earliest_request)
    joined = join_lookup(
        with_earliest_request_id(keyed, "key", "first_equal"),
        legacy_entries,
        ["old_key"],
    )
    return joined.selectExpr(
        "request_id",
        "server.request_id AS served_by",
        """CASE WHEN server.request_id != request_id THEN if(server.key = key, 'hit', 'wrong_hit')
                WHEN first_equal != request_id THEN 'needless_miss'
                ELSE 'miss' END AS verdict""",
    )
