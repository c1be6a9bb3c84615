"""Ranking and top-N selection over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from voicetally.operators.joins import join_lookup
from voicetally.scratch import materialize

Order = Sequence[Column | str]

# For top-N limits up to this value, Spark keeps only each task's top rows before a window's shuffle.
WINDOW_LIMIT = 1_000


def with_rank(
    df: DataFrame, order_by: Order, rank_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each `group_cols` group, sorted by `order_by`.

    A window would sort each group in a single task. This uses a distributed sort instead, numbers
    the rows within each partition, and derives the offsets from per-partition row counts. Ties in
    `order_by` are broken arbitrarily.
    """
    position_cols = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*group_cols, *order_by).withColumns(position_cols))
    partition_stats = indexed.groupBy(*group_cols, "slice").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    if group_cols:
        with_offsets = _with_group_offsets(indexed, partition_stats, group_cols)
    else:
        with_offsets = indexed.withColumn("offset", _partition_offset(partition_stats))
    return with_offsets.select(
        *df.columns, (col("place") + col("offset")).alias(rank_col)
    )


def _partition_offset(partition_stats: DataFrame) -> Column:
    """Return the offset from row id to rank. `partition_stats` has one row per sort partition."""
    offsets, last_rank = {}, 0
    for partition_id, row_count, last_row_id in sorted(partition_stats.collect()):
        last_rank += row_count
        offsets[partition_id] = last_rank - last_row_id
    offset_literals = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    return expr(f"array({offset_literals})[slice]")


def _with_group_offsets(
    indexed: DataFrame, partition_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the `offset` from row id to rank for each row's group and partition."""
    last_rank = F.sum("size").over(Window.partitionBy(*group_cols).orderBy("slice"))
    # A struct join key is null-safe, so groups with a null value also match their offset.
    join_key = struct(*group_cols, "slice").alias("stretch")
    offsets = partition_stats.select(
        join_key, (last_rank - col("last_place")).alias("offset")
    )
    return join_lookup(indexed.select("*", join_key), offsets, ["stretch"], "left")


def top_per_group(
    df: DataFrame, order_by: Order, rank_col: str, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank."""
    if limit > WINDOW_LIMIT:
        ranked = with_rank(df, order_by, rank_col, group_cols)
    else:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )
