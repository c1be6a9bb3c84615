"""The project's warehouse tables, stored under a common directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voicetally import schemas
from voicetally.operators.aggregate import (
    mark_partial_groups,
    compact_parts,
    assemble_groups,
)
from voicetally.operators.recipients import current_rows
from voicetally.scratch import new_scratch_path
from voicetally.session import configure
from voicetally.sources.inputs import Inputs
from voicetally.sources.page_archive import PageArchive
from voicetally.sources.tables import KeyedTable, WriteId, Table, Transform


class AggregateTable(Table):
    """Concatenated answers per group, stored in parts of bounded size regardless of group size.

    Merging parts inserts new groups and extends existing ones. The base folder from the last
    rebuild is never rewritten; later folders are compacted into one every `repack_after` merges.
    """

    def __init__(self, spark: SparkSession, path: str, repack_after: int = 16):
        super().__init__(spark, path, schemas.AGGREGATE_PARTS)
        self.repack_after = repack_after

    def read(self) -> DataFrame:
        """Read the stored parts, flagging those in groups updated by a merge as `partial`."""
        locations = self.locations()
        base_parts = self._scan(locations[:1], self.schema)
        if len(locations) <= 1:
            return base_parts
        return mark_partial_groups(base_parts, self._scan(locations[1:], self.schema))

    def merge(self, parts: DataFrame, write_id: WriteId | None = None) -> int:
        """Append `parts` and return their count, or 0 if `write_id` was already committed."""
        appended_count = self.append(parts, write_id)
        current_version = self.version()
        if len(current_version.folders) > self.repack_after:
            delta_parts = self._scan(self.locations()[1:], self.schema)
            self._write(
                current_version,
                compact_parts(delta_parts),
                None,
                instead_of=current_version.folders[1:],
            )
        return appended_count

    def read_groups(self) -> DataFrame:
        """Return one row per group with its full concatenated text."""
        return assemble_groups(self.read())


class Warehouse:
    """Provides access to the tables under `path`. Opening a warehouse writes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    @classmethod
    def trial(cls, inputs: Inputs, *table_names: str) -> "Warehouse":
        """Create a warehouse in the shared scratch folder, seeded with the named input tables."""
        warehouse = cls(inputs.spark, new_scratch_path(inputs.spark, "warehouse"))
        for name in table_names:
            getattr(warehouse, name).create(inputs.path(name))
        return warehouse

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, self.folder(name), schema)

    def keyed_table(self, name: str, schema: StructType, fold: Transform) -> KeyedTable:
        return KeyedTable(self.spark, self.folder(name), schema, fold)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with `df` and return the stored result."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def create_tables(self) -> None:
        """Create the load targets, `recipients` and `responses`, if they do not exist."""
        self.recipients.create()
        self.responses.create()

    @cached_property
    def recipients(self) -> Table:
        """Profile snapshots, with multiple rows per recipient until the table is compacted."""
        return Table(
            self.spark,
            self.folder("recipients"),
            schemas.RECIPIENTS,
            schemas.PROVENANCE,
        )

    @cached_property
    def responses(self) -> Table:
        """One row per answered question."""
        folder = self.folder("responses")
        return Table(self.spark, folder, schemas.RESPONSES, schemas.ANSWER_PROVENANCE)

    @cached_property
    def skipped_pages(self) -> Table:
        """Pages skipped as completed during ingestion, recorded so later runs also skip them."""
        return self.table("skipped_pages", schemas.SKIPPED_PAGES)

    @cached_property
    def name_genders(self) -> Table:
        """The gender lookup service's result for each name."""
        return self.table("name_genders", schemas.NAME_GENDERS)

    @cached_property
    def aggregate(self) -> AggregateTable:
        return AggregateTable(self.spark, self.folder("aggregate"))

    @cached_property
    def page_archive(self) -> PageArchive:
        return PageArchive(self.spark, self.folder("page_archive"))

    @cached_property
    def quarantine(self) -> Table:
        """Raw records that failed to load, with the rejection reason."""
        return self.table("quarantine", schemas.QUARANTINE)

    @cached_property
    def live_recipients(self) -> KeyedTable:
        """The latest snapshot per recipient from the snapshot stream."""
        return self.keyed_table(
            "live/recipients", schemas.RECIPIENTS, fold=current_rows
        )

    @cached_property
    def live_quarantine(self) -> KeyedTable:
        """Streamed pages that failed to load, deduplicated across redeliveries."""
        return self.keyed_table(
            "live/quarantine", schemas.QUARANTINE, lambda df: df.distinct()
        )
