"""Read and write pages in the downloader's layout: one UTF-8 file per id, named by that id.

Spark's built-in file sources do not suit this layout. They hold the full file listing on the
driver and skip empty files, although an empty page still counts as a download. Instead, files are
listed, read and written directly on the executors.
"""

import os
import sys
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_extract

from voicetally.sources.files import HadoopFileSystem, resolve_arrow_filesystem

# File systems limit the number of entries per folder, so pages are sharded into subfolders by id.
IDS_PER_SUBFOLDER = 10_000
# Maximum number of pages a task holds in memory at once.
PAGES_PER_BATCH = 256
# Maximum number of entries per batch in a directory listing.
NAMES_PER_BATCH = 10_000
PAGE_FILENAME_PATTERN = r"/(-?[0-9]+)\z"

Batches = Iterator[pa.RecordBatch]


def write_page_files(pages: DataFrame, folder: str) -> None:
    """Write each row's `html` to a file named by its `rid`, directly from the executors.

    Files are written to a temporary path and then renamed, so failed or retried tasks are safe.
    """
    hadoop_fs = HadoopFileSystem(pages.sparkSession, folder)
    hadoop_fs.make_folder(folder)
    system, root = resolve_arrow_filesystem(hadoop_fs.qualified(folder))

    def write_partition(rows: Iterator[Row]) -> None:
        created_folders = set()
        for rid, html in rows:
            subfolder = f"{root}/{rid // IDS_PER_SUBFOLDER}"
            if subfolder not in created_folders:
                system.create_dir(subfolder)
                created_folders.add(subfolder)
            temp_path = f"{subfolder}/_{uuid.uuid4().hex}"
            with system.open_output_stream(temp_path) as file:
                file.write(html.encode())
            system.move(temp_path, f"{subfolder}/{rid}")

    pages.select("rid", "html").foreachPartition(write_partition)


def list_in_batches(system: fs.FileSystem, folder: str) -> Batches:
    """Yield a folder's entries as batches of (path, is_file).

    On a local file system, only one batch is in memory at a time. For other stores Arrow loads
    the full listing, so large flat folders there should be read by id instead.
    """
    if isinstance(system, fs.LocalFileSystem):
        entries = ((entry.path, entry.is_file()) for entry in os.scandir(folder))
    else:
        entries = (
            (e.path, e.is_file) for e in system.get_file_info(fs.FileSelector(folder))
        )
    while chunk := list(islice(entries, NAMES_PER_BATCH)):
        yield pa.record_batch(
            [*map(pa.array, zip(*chunk, strict=True))], ["path", "is_file"]
        )


def _list_page_files(
    spark: SparkSession, system: fs.FileSystem, root: str
) -> DataFrame:
    """Recursively list page files as (rid, path), distributing subfolders across tasks."""

    def list_root(batches: Batches) -> Batches:
        for _ in batches:
            yield from list_in_batches(system, root)

    def list_recursively(batches: Batches) -> Batches:
        for batch in batches:
            yield batch
            for subfolder in (
                row["path"] for row in batch.to_pylist() if not row["is_file"]
            ):
                yield from list_recursively(list_in_batches(system, subfolder))

    num_partitions = spark.sparkContext.defaultParallelism
    root_entries = spark.range(1, numPartitions=1).mapInArrow(
        list_root, "path string, is_file boolean"
    )
    files = (
        root_entries.repartition(num_partitions, "path")
        .mapInArrow(list_recursively, root_entries.schema)
        .filter("is_file")
    )
    rid = regexp_extract("path", PAGE_FILENAME_PATTERN, 1).try_cast("bigint")
    return (
        files.select(rid.alias("rid"), "path")
        .dropna(subset="rid")
        .repartition(num_partitions, "rid")
    )


def _find_page_files_by_id(
    ids: DataFrame, system: fs.FileSystem, root: str
) -> DataFrame:
    """Return (rid, path) for each id with a file in `root` or in that id's subfolder."""

    def resolve_paths(batches: Batches) -> Batches:
        def find_path(rid: int) -> str | None:
            candidates = f"{root}/{rid}", f"{root}/{rid // IDS_PER_SUBFOLDER}/{rid}"
            return next(
                (path for path in candidates if system.get_file_info(path).is_file),
                None,
            )

        for batch in batches:
            paths = pa.array(map(find_path, batch["rid"].to_pylist()), pa.string())
            yield batch.append_column("path", paths).drop_null()

    num_partitions = ids.sparkSession.sparkContext.defaultParallelism
    return (
        ids.select("rid")
        .repartition(num_partitions, "rid")
        .mapInArrow(resolve_paths, "rid bigint, path string")
    )


def read_page_files(
    spark: SparkSession, folder: str, ids: DataFrame | None = None
) -> DataFrame:
    """Recursively read the page files in `folder` as (rid, html) rows, ignoring other files.

    If `ids` is given, only those pages are read and the folder is not listed. The ids must be
    distinct.
    """
    system, root = resolve_arrow_filesystem(
        HadoopFileSystem(spark, folder).qualified(folder)
    )

    def read_partition(batches: Batches) -> Batches:
        def read_bytes(path: str) -> bytes:
            with system.open_input_file(path) as file:
                return file.read()

        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_BATCH):
                chunk = batch.slice(start, PAGES_PER_BATCH)
                contents = pa.array(
                    map(read_bytes, chunk["path"].to_pylist()), pa.binary()
                )
                yield pa.record_batch({"rid": chunk["rid"], "content": contents})

    if ids is None:
        page_files = _list_page_files(spark, system, root)
    else:
        page_files = _find_page_files_by_id(ids, system, root)
    html = make_valid_utf8(col("content").cast("string"))
    return page_files.mapInArrow(read_partition, "rid bigint, content binary").select(
        "rid", html.alias("html")
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
