"""Read the input tables, stored as one Parquet dataset each under a common directory."""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from voicetally import schemas
from voicetally.session import configure
from voicetally.sources.files import HadoopFileSystem

# Target input bytes per partition. Word count tasks use dozens of times this size in memory.
PORTION_BYTES = 4 * 1024 * 1024

INPUT_SCHEMAS = {
    "raw_pages": schemas.RAW_PAGES,
    "restyled_pages": schemas.RAW_PAGES,
    "class_aliases": schemas.CLASS_ALIASES,
    "crawl_ranges": schemas.CRAWL_RANGES,
    "load_payloads": schemas.LOAD_PAYLOADS,
    "recipients": schemas.RECIPIENTS,
    "responses": schemas.RESPONSES,
    "name_genders": schemas.NAME_GENDERS,
    "gender_replies": schemas.GENDER_REPLIES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
    "stop_words": schemas.STOP_WORDS,
    "word_tags": schemas.WORD_TAGS,
    "tagged_sentences": schemas.TAGGED_SENTENCES,
    "rated_answers": schemas.RATED_ANSWERS,
}


class Inputs:
    """Reads ``<folder>/<name>.parquet`` with its declared schema, e.g. ``inputs["responses"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table with at least one partition per core, for expensive per-row work."""
        return spread(self[name])


def spread(stored: DataFrame) -> DataFrame:
    """Ensure that a DataFrame read directly from files has at least one partition per core.

    Repartitions only if the scan has fewer partitions than there are cores, so large tables are
    not shuffled.
    """
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored.repartition(parallelism)
        if stored.rdd.getNumPartitions() < parallelism
        else stored
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Return the total input file size of `rows` divided by `PORTION_BYTES`, rounded up."""
    paths = map(unquote, rows.inputFiles())
    total_bytes = sum(
        HadoopFileSystem(rows.sparkSession, path).size(path) for path in paths
    )
    return math.ceil(total_bytes / PORTION_BYTES)


def repartition_by_input_size(
    rows: DataFrame, *keys: Column | str, size_factor: int = 1
) -> DataFrame:
    """Repartition by `keys`, targeting `size_factor * PORTION_BYTES` of input per partition.

    Spark's default partitions grow with the input and become too large for memory-intensive work.
    The shuffle is skipped unless the target partition count exceeds the default parallelism.
    """
    num_partitions = math.ceil(estimate_partition_count(rows) / size_factor)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > parallelism
        else rows
    )


def range_repartition_by_input_size(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Like `repartition_by_input_size`, but range-partition by `order` to limit groups per task."""
    num_partitions = estimate_partition_count(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions > parallelism
        else rows
    )
