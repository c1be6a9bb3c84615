"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A function that writes a DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="voicetally-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    In local mode with no folder configured, fall back to a temporary directory that lasts for
    the lifetime of the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    app_folder = f"voicetally-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark)}/{app_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back for reuse.

    This truncates the lineage and lets the planner choose join strategies by actual data size.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for a job's intermediate results, which are deleted on exit.

    Any result needed outside the `with` block must be stored with `materialize` instead.
    """
    with _temp_scratch_folder(spark) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def growing_table(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that appends to one temporary table and returns all accumulated rows.

    Intended for loops: unlike a union of per-iteration results, the table is read in one scan.
    """
    with _temp_scratch_folder(spark) as folder:
        yield lambda rows: _materialize_to_parquet(rows, folder, "append")


@contextmanager
def _temp_scratch_folder(spark: SparkSession) -> Iterator[str]:
    folder = new_scratch_path(spark, "interim")
    try:
        yield folder
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _materialize_to_parquet(
    rows: DataFrame, path: str, mode: str = "error"
) -> DataFrame:
    rows.write.parquet(path, mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
