"""Partition each bucket's cross join into bounded-size tiles without materializing the pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    pmod,
    sequence,
    when,
    xxhash64,
)

from voicetally.operators.joins import join_lookup

TILE_KEY = ("bucket", "tile")
_SIDES = ("indexed", "probing")


def plan_tiles(entries: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Compute the number of strips per bucket side, targeting a weight of `capacity` per strip.

    Each entry has a `bucket`, a `node` that is unique within the bucket, and `indexed` and
    `probing` flags, which may both be set. Buckets with no candidate pairs are dropped.
    """

    def count_strips(side: str) -> Column:
        required_strips = ceil(F.sum(when(col(side), weight)) / capacity)
        return least(required_strips, count_if(side)).alias(f"{side}_strips")

    sizes = entries.groupBy("bucket").agg(
        count("*").alias("entries"), *map(count_strips, _SIDES)
    )
    return sizes.filter(
        "entries > 1 AND indexed_strips > 0 AND probing_strips > 0"
    ).drop("entries")


def assign_tiles(entries: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each entry to every `tile` it belongs to, setting its side flags for that tile.

    When grouped by `TILE_KEY`, each (probing, indexed) pair in a bucket occurs in exactly one
    tile. A typical bucket is a single tile; a skewed bucket is spread across many tasks.
    """
    num_rows = col("indexed_strips")
    num_cols = col("probing_strips")
    row_idx = pmod(xxhash64("node"), num_rows)
    col_idx = pmod(xxhash64("node"), num_cols)
    row_tiles = sequence(row_idx * num_cols, (row_idx + 1) * num_cols - 1)
    col_tiles = sequence(col_idx, num_rows * num_cols - 1, num_cols)
    tile_ids = (
        when(~col("probing"), row_tiles)
        .when(~col("indexed"), col_tiles)
        .otherwise(array_union(row_tiles, col_tiles))
    )
    side_flags = {
        "indexed": col("indexed") & (expr("tile DIV probing_strips") == row_idx),
        "probing": col("probing") & (col("tile") % num_cols == col_idx),
    }
    tiled_entries = join_lookup(entries, plan, ["bucket"]).withColumn(
        "tile", explode(tile_ids)
    )
    return tiled_entries.withColumns(side_flags).select(*entries.columns, "tile")


def pack_tiles(tiled_entries: DataFrame, item: Column) -> DataFrame:
    """Aggregate to one row per tile, collecting `item` into the `indexed` and `probing` arrays."""
    side_arrays = (collect_list(when(col(side), item)).alias(side) for side in _SIDES)
    return tiled_entries.groupBy(*TILE_KEY).agg(*side_arrays)
