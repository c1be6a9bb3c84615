"""Build the crawl frontier: the ids to refresh, their batches, and the ids still pending."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, isnull, lit, when

from voicetally.operators.joins import join_lookup
from voicetally.operators.recipients import completed_ids
from voicetally.schemas import CRAWL_RANGES

PROFILE_URL = "https://profiles.example/newsfeed/"
# Split ranges into blocks of this many ids to distribute large ranges across tasks.
BLOCK_SIZE = 65_536
# The difference between two 64-bit ids can overflow a bigint.
WIDE_DECIMAL = "decimal(20, 0)"


def single_range(
    spark: SparkSession,
    start_rid: int,
    final_rid: int,
    step: int = 10,
    batch_size: int = 100,
) -> DataFrame:
    """Create a DataFrame containing a single crawl range."""
    return spark.createDataFrame(
        [(0, start_rid, final_rid, step, batch_size)], CRAWL_RANGES
    )


def _rid_at(position: str) -> Column:
    return (col("start_rid") + col(position) * col("step").cast(WIDE_DECIMAL)).cast(
        "bigint"
    )


def _expand_ranges(ranges: DataFrame, include_end: bool, block_size: int) -> DataFrame:
    """Explode each range into one row per id, adding a zero-based `position` and the `rid`."""
    span = f"CAST(final_rid AS {WIDE_DECIMAL}) - start_rid - {0 if include_end else 1}"
    valid = ranges.filter(f"step >= 1 AND {span} >= 0").selectExpr(
        "*", f"({span}) DIV step AS last"
    )
    blocks = valid.selectExpr(
        "*", f"explode(sequence(0L, last, {block_size}L)) AS block"
    )
    num_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    positions = (
        f"explode(sequence(block, least(last, block + {block_size - 1}))) AS position"
    )
    return (
        blocks.repartition(num_partitions, "range_id", "block")
        .selectExpr(*ranges.columns, positions)
        .withColumn("rid", _rid_at("position"))
    )


def batch_ids(ranges: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return (range_id, position, batch_no, rid) for the ids in each range, excluding its end."""
    ids = _expand_ranges(
        ranges.filter("batch_size >= 1"), include_end=False, block_size=block_size
    )
    return ids.selectExpr(
        "range_id", "position", "position DIV batch_size AS batch_no", "rid"
    )


def frontier_ids(ranges: DataFrame) -> DataFrame:
    """Return the distinct `rid` values across all ranges."""
    return batch_ids(ranges).select("rid").distinct()


def _completed_rids(recipients: DataFrame) -> DataFrame:
    return completed_ids(recipients).toDF("rid")


def fetch_list(
    ranges: DataFrame, recipients: DataFrame, url_prefix: str = PROFILE_URL
) -> DataFrame:
    """Return (rid, url) for profiles to download. Unlike the frontier, range ends are included."""
    ids = (
        _expand_ranges(ranges, include_end=True, block_size=BLOCK_SIZE)
        .select("rid")
        .distinct()
    )
    pending_ids = ids.join(_completed_rids(recipients), "rid", "anti")
    return pending_ids.withColumn("url", concat(lit(url_prefix), "rid"))


def batch_plan(ranges: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return each batch's first and last id, and the number of ids to fetch and to skip."""
    skipped_ids = _completed_rids(recipients).withColumn("skip", lit(True))
    ids = join_lookup(batch_ids(ranges), skipped_ids, ["rid"], "left")
    return ids.groupBy("range_id", "batch_no").agg(
        F.min("rid").alias("first_rid"),
        F.max("rid").alias("last_rid"),
        count_if(isnull("skip")).alias("added"),
        count("skip").alias("skipped"),
    )


def find_missing_ranges(
    ranges: DataFrame,
    raw_pages: DataFrame,
    recipients: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find runs of consecutive ids in each range that are neither downloaded nor completed.

    Runs are first computed per block. Only runs at a block boundary, at most two per block,
    are then shuffled together by range and merged.
    """
    downloaded = raw_pages.dropna(subset="html").select("rid")
    processed = downloaded.union(
        recipients.filter("completed").select("recipient_id")
    ).distinct()
    missing = join_lookup(
        batch_ids(ranges, block_size), processed, ["rid"], "anti"
    ).selectExpr(
        "range_id", "position", "rid AS first_rid", "rid AS last_rid", "1L AS ids"
    )
    block_id = expr(f"position DIV {block_size}")
    at_boundary = expr(
        f"position % {block_size} = 0 OR (position + ids) % {block_size} = 0"
    )
    runs = _merge_adjacent_runs(
        _merge_adjacent_runs(missing, block_id), when(~at_boundary, block_id)
    )
    return runs.select("range_id", "first_rid", "last_rid", "ids")


def _merge_adjacent_runs(runs: DataFrame, partition_key: Column) -> DataFrame:
    """Merge contiguous runs within each range and `partition_key` (gaps and islands)."""
    running_total = F.sum("ids").over(
        Window.partitionBy("range_id", "scope").orderBy("position")
    )
    return (
        runs.withColumn("scope", partition_key)
        .withColumn("gaps_before", col("position") + col("ids") - running_total)
        .groupBy("range_id", "scope", "gaps_before")
        .agg(
            F.min("position").alias("position"),
            F.min("first_rid").alias("first_rid"),
            F.max("last_rid").alias("last_rid"),
            F.sum("ids").alias("ids"),
        )
    )
