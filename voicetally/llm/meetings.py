"""Joins between probe-side and index-side q-grams.

Q-grams are rows of numeric columns, including `bucket` and `node`. Join conditions are SQL
strings in which index-side columns are prefixed with "other_".
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def find_matching_qgrams(
    probe_df: DataFrame, index_df: DataFrame, condition: str
) -> DataFrame:
    """Return each q-gram with a match on the other side once. `asks` flags the probe side."""
    join_condition = expr(f"bucket = other_bucket AND {condition}")
    index_df = _mark_non_nullable(alias_as_index_side(index_df))
    probe_matches = _mark_non_nullable(
        probe_df.join(index_df, join_condition, "semi")
    ).repartition("bucket")
    index_matches = index_df.join(probe_matches, join_condition, "semi")
    return probe_matches.withColumn("asks", lit(True)).union(
        index_matches.withColumn("asks", lit(False))
    )


def split_probe_and_index(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `find_matching_qgrams` into its probe and index sides."""
    return matches.filter("asks").drop("asks"), matches.filter("NOT asks").drop("asks")


def join_candidate_pairs(matches: DataFrame, condition: str) -> DataFrame:
    """Return (node, other) for every pair of matching q-grams."""
    probe_df, index_df = split_probe_and_index(matches)
    pairs = probe_df.join(
        alias_as_index_side(index_df), expr(f"bucket = other_bucket AND {condition}")
    )
    return pairs.selectExpr("node", "other_node AS other")


def alias_as_index_side(df: DataFrame) -> DataFrame:
    """Prefix every column with "other_", as join conditions expect for the index side."""
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _mark_non_nullable(df: DataFrame) -> DataFrame:
    """Make all columns non-nullable, so two joins infer no null filters and can reuse a shuffle."""
    return df.selectExpr(
        *(f"coalesce({name}, 0L) | 0L AS {name}" for name in df.columns)
    )
