"""Versioned tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist, and an interrupted
append leaves partial output. To avoid this, each change is written to a new folder that becomes
visible only once a small version file references it:

    <table>/data/<folder>/part-*.parquet
    <table>/versions/0000000001.json

Files are never deleted, so readers get snapshot isolation. A table supports one writer at a time;
a concurrent writer with the same base version fails instead of overwriting the first commit.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructField, StructType

from voicetally.operators.joins import join_lookup
from voicetally.sources.files import HadoopFileSystem

Transform = Callable[[DataFrame], DataFrame]


class TableReplacedError(RuntimeError):
    """Rows already consumed by a downstream table have changed, so that table must be rebuilt."""


class WriteId(NamedTuple):
    """Idempotency key for a write, such as a batch run or a streaming micro-batch."""

    writer: str
    step: int = 0


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. Version 0 means the table has not been created yet."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None


class Table:
    """A versioned table at `path` with a fixed schema.

    Columns are matched by name, and a null in a required column fails the write. `provenance`
    declares optional extra columns that are stored when present in the input.
    """

    file_format: ClassVar[str] = "parquet"
    options: ClassVar[dict[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        provenance: StructType | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = schema
        self.provenance = provenance or StructType()
        self.files = HadoopFileSystem(spark, self.path)
        self._latest = TableVersion()

    def version(self) -> TableVersion:
        """Return the latest version, even if another process committed it."""
        # Versions are contiguous, so exponential search finds the latest without a full listing.
        number, stride = self._latest.number, 1
        while stride:
            if self.files.exists(self._version_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._latest.number:
            self._latest = self._load_version(number)
        return self._latest

    def exists(self) -> bool:
        return self.version().number > 0

    def has(self, write_id: WriteId | None) -> bool:
        """Return whether `write_id` has already been committed."""
        return (
            write_id is not None
            and self.version().marks.get(write_id.writer, -1) >= write_id.step
        )

    def locations(self) -> list[str]:
        """Return the current version's data folders, which external tools can read directly."""
        return [self._locate(folder) for folder in self.version().folders]

    def unused_locations(self) -> list[str]:
        """Return folders left by overwrites or failed writes. Delete only when no job is running."""
        active_locations = set(self.locations())
        all_locations = (
            f"{self.path}/data/{name}" for name in self.files.names(f"{self.path}/data")
        )
        return [
            location for location in all_locations if location not in active_locations
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot, isolated from later writes. Empty if the table is missing."""
        return self._scan(self.locations(), self.schema)

    def read_version(self, number: int, after: int = 0) -> DataFrame:
        """Read the table as of version `number`, optionally only rows appended since `after`."""
        return self._read_after(self._load_version(after), self._load_version(number))[
            0
        ]

    def read_with_provenance(self) -> DataFrame:
        return self._scan_with_provenance(self.version().folders)

    def read_marked(self) -> tuple[DataFrame, WriteId]:
        """Return all rows and the write id to use for a downstream write derived from them."""
        return self._read_after(TableVersion())

    def read_new(self, downstream: "Table") -> tuple[DataFrame, WriteId]:
        """Return the rows appended since the version `downstream` last consumed, and a write id.

        Commit the derived rows with that write id to process the increment exactly once.
        """
        return self._read_after(
            self._load_version(downstream.version().marks.get(self.name, 0))
        )

    def create(self, initial_files: str | None = None) -> None:
        """Create the table if it does not exist.

        The table starts empty, or with the data at `initial_files`. Those files are referenced
        rather than copied, which is safe because data files are immutable.
        """
        if not self.exists():
            self._publish(
                TableVersion(),
                [self.files.qualified(initial_files)] if initial_files else [],
            )

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> int:
        """Append `df` and return its row count, or 0 if `write_id` was already committed."""
        return 0 if self.has(write_id) else self._write(self.version(), df, write_id)

    def replace(self, df: DataFrame, write_id: WriteId | None = None) -> int:
        """Overwrite the table with `df`, which may be derived from it, and return the row count."""
        base_version = self.version()
        return self._write(base_version, df, write_id, instead_of=base_version.folders)

    def amend(
        self, delete_keys: DataFrame, df: DataFrame, write_id: WriteId | None = None
    ) -> int:
        """Like `append`, but also delete existing rows matching `delete_keys` in the same commit.

        Rows are matched on all columns of `delete_keys`. Only folders with matches are rewritten.
        """
        if self.has(write_id) or not self.locations() or delete_keys.isEmpty():
            return self.append(df, write_id)
        base_version = self.version()
        delete_keys = delete_keys.distinct()
        existing_keys = self.read_with_provenance().select(
            *delete_keys.columns, "_metadata.file_path"
        )
        matches = join_lookup(existing_keys, delete_keys, delete_keys.columns, "semi")
        # Files shared with another table are outside this table's data folders and yield "".
        matched_folders = matches.select(
            regexp_extract("file_path", r"/(data/\w{32})/[^/]+$", 1)
        ).distinct()
        matched_folders = {name for (name,) in matched_folders.collect()}
        folders_to_rewrite = [
            f
            for f in base_version.folders
            if (f if f.startswith("data/") else "") in matched_folders
        ]
        retained_rows = join_lookup(
            self._scan_with_provenance(folders_to_rewrite),
            delete_keys,
            delete_keys.columns,
            "anti",
        )
        self._write(
            base_version,
            retained_rows.unionByName(df, allowMissingColumns=True),
            write_id,
            folders_to_rewrite,
        )
        return df.count()

    def _read_after(
        self, from_version: TableVersion, to_version: TableVersion | None = None
    ) -> tuple[DataFrame, WriteId]:
        to_version, offset = to_version or self.version(), len(from_version.folders)
        if to_version.folders[:offset] != from_version.folders:
            raise TableReplacedError(
                f"{self.path} was replaced; rebuild the tables that follow it"
            )
        new_locations = [self._locate(folder) for folder in to_version.folders[offset:]]
        return self._scan(new_locations, self.schema), WriteId(
            self.name, to_version.number
        )

    def _write(
        self,
        base_version: TableVersion,
        df: DataFrame,
        write_id: WriteId | None,
        instead_of: Collection[str] = (),
    ) -> int:
        folder = self._new_folder()
        observation = Observation()
        observed_df = self._conform(df).observe(observation, count("*").alias("rows"))
        observed_df.write.options(**self.options).save(
            self._locate(folder), self.file_format
        )
        self._publish(
            base_version,
            [*(f for f in base_version.folders if f not in instead_of), folder],
            write_id,
        )
        return observation.get["rows"]

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        columns = [
            *self.schema,
            *(column for column in self.provenance if column.name in input_columns),
        ]
        return df.select(*map(_enforce_column_schema, columns))

    def _scan(self, locations: list[str], schema: StructType) -> DataFrame:
        if not locations:
            columns = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in schema
            )
            return self.spark.range(0).selectExpr(*columns).limit(0)
        return self.spark.read.load(locations, self.file_format, schema, **self.options)

    def _scan_with_provenance(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema, *self.provenance])
        return self._scan([*map(self._locate, folders)], schema)

    def _publish(
        self,
        base_version: TableVersion,
        folders: list[str],
        write_id: WriteId | None = None,
    ) -> None:
        committed_steps = base_version.marks | (
            {write_id.writer: write_id.step} if write_id else {}
        )
        new_version = TableVersion(
            base_version.number + 1, folders, committed_steps, self.schema.jsonValue()
        )
        self.files.publish_text(
            self._version_file(new_version.number), json.dumps(asdict(new_version))
        )
        self._latest = new_version

    def _load_version(self, number: int) -> TableVersion:
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self.files.read_text(self._version_file(number)))
        )

    def _new_folder(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def _enforce_column_schema(column: StructField) -> Column:
    sql_expr = f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
    if not column.nullable:
        sql_expr = f"coalesce({sql_expr}, raise_error('required column {column.name} is null'))"
    return expr(f"{sql_expr} AS `{column.name}`")


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key.

    `fold` reduces any mix of existing and new rows to their merged state, such as the latest row
    or the sum per key. A merge writes only the changed keys, so its cost scales with the change
    rather than the table size. The table is compacted every `rewrite_after` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fold: Transform,
        rewrite_after: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.fold = fold
        self.rewrite_after = rewrite_after

    def read(self) -> DataFrame:
        locations = self.locations()
        df = self._scan(locations, self.schema)
        return self.fold(df) if len(locations) > 1 else df

    def merge(self, changes: DataFrame, write_id: WriteId | None = None) -> None:
        """Upsert `changes` by key."""
        if self.has(write_id):
            return
        changes = changes.select(*self.schema.names)
        if len(self.version().folders) < self.rewrite_after:
            self.append(self.fold(changes), write_id)
        else:
            self.replace(self.fold(super().read().unionByName(changes)), write_id)


def describe_columns(table: Table) -> DataFrame:
    """Return one row per column with its type, required flag, null count and table dimensions."""
    stored_schema = StructType.fromJson(table.version().schema)
    column_stats = [
        struct(
            lit(column.name).alias("column_name"),
            lit(column.dataType.simpleString()).alias("data_type"),
            lit(not column.nullable).alias("required"),
            count_if(isnull(column.name)).alias("null_count"),
        )
        for column in stored_schema
    ]
    table_stats = table.read().agg(
        array(*column_stats).alias("figures"), count("*").alias("row_count")
    )
    return table_stats.select(
        lit(table.name).alias("table_name"),
        inline("figures"),
        "row_count",
        lit(len(stored_schema)).cast("bigint").alias("column_count"),
    )
