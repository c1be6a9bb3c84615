"""Helpers for building complex column expressions and joining results back to input rows."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, from_json, lit, struct

from voicetally.operators.joins import join_lookup

ColumnDeriver = Callable[[Column], dict[str, Column]]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    # Aggregating an empty array passes the initial value directly to the finish function.
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False, separators=",:")), data_type
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: ColumnDeriver
) -> DataFrame:
    """Add the columns that `derive` builds from an expensive `value`, evaluating it only once."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value).withColumns(derive(col(temp_col))).drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, derive: ColumnDeriver
) -> DataFrame:
    """Left join `lookup_df` on `key` and add the columns that `derive` builds from the match.

    `lookup_df` must be unique on its `key` column. The join is null-safe and splits skewed keys.
    `derive` receives the matching row as a struct, or null if there is no match.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "fact")
    keyed_df = df.withColumn(key_col, struct(key.alias("key")))
    packed_df = lookup_df.select(
        struct("key").alias(key_col), struct("*").dropFields("key").alias(match_col)
    )
    return (
        join_lookup(keyed_df, packed_df, [key_col], "left")
        .withColumns(derive(col(match_col)))
        .drop(key_col, match_col)
    )
