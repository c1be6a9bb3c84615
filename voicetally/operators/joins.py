"""Skew-tolerant joins and aggregations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    posexplode,
    sort_array,
    struct,
)

from voicetally.functions.text import fingerprint


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with few rows per key.

    No join strategy is forced: Spark broadcasts `lookup` if it is small, and otherwise splits
    skewed partitions across tasks. Skew join optimization only applies when both sides come
    directly from a shuffle, which a lookup already grouped by its join keys would skip. Wrapping
    the keys in an identity expression prevents Spark from eliminating that shuffle.
    """
    return df.join(
        lookup.withColumns({key: greatest(key, key) for key in keys}), [*keys], how
    )


def deduplicate_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate `incoming` by `keys` and drop rows whose keys are already in `existing`.

    The first key should increase over time so that the scan of `existing` can skip older files.
    """
    recent = existing.filter(col(keys[0]) >= incoming.agg(F.min(keys[0])).scalar())
    return incoming.dropDuplicates([*keys]).join(recent, [*keys], "anti")


def sum_by(counters: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    sums = (F.sum(name).alias(name) for name in counters.columns if name not in keys)
    return counters.groupBy(*keys).agg(*sums)


def explode_with_neighbours(
    df: DataFrame, array_col: str, *keep_cols: str
) -> DataFrame:
    """Explode an array column into `place` (zero-based index), `previous`, `word` and `next`."""
    return df.select("*", posexplode(array_col).alias("place", "word")).selectExpr(
        *keep_cols,
        "place",
        f"get({array_col}, place - 1) AS previous",
        "word",
        f"get({array_col}, place + 1) AS next",
    )


def map_words(
    df: DataFrame,
    words_col: str,
    output_col: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map the array `words_col` to a new array `output_col` using joins, preserving element order.

    `transform` receives one row per element, with the columns `previous`, `word` and `next`. It
    must add a string column named by `output_col` and may drop rows. Identical arrays are
    processed only once.
    """
    keyed_df = df.withColumn("list_id", fingerprint(words_col))
    distinct_arrays = keyed_df.select("list_id", words_col).dropDuplicates(["list_id"])
    exploded = explode_with_neighbours(distinct_arrays, words_col, "list_id")
    ordered_values = sort_array(collect_list(struct("place", output_col)))[output_col]
    mapped_arrays = (
        transform(exploded).groupBy("list_id").agg(ordered_values.alias(output_col))
    )
    return (
        join_lookup(keyed_df, mapped_arrays, ["list_id"], "left")
        .withColumn(output_col, coalesce(output_col, array()))
        .drop("list_id")
    )
