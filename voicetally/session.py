"""Spark session configuration required by the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to any session that opens the input tables or a warehouse.
SQL_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join when one side's partitions are small, to avoid sorting text.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows are several times larger in memory than in Parquet; scale broadcast estimates to match.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Text is small when shuffled but CPU-heavy per byte, so modest inputs should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # This rule adds a non-empty array filter before explode, which splits each text three times.
    "spark.sql.optimizer.excludedRules": (
        "org.apache.spark.sql.catalyst.optimizer.InferFiltersFromGenerate"
    ),
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # An Arrow batch of text expands to many times its size while Python processes it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # JSON with duplicate keys is well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied only to sessions that `build_session` starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many query plans. These three settings reduce plan construction and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` to a running session without overriding explicitly set values."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured session. If `master` is omitted, it is determined by spark-submit."""
    builder = SparkSession.builder.appName("voicetally")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )
