"""Compressed archive of downloaded pages, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voicetally.operators.pages import monthly_pages
from voicetally.schemas import BIGINT, STRING, TIMESTAMP, table_schema
from voicetally.sources.tables import Table

ARCHIVED_PAGES = table_schema(
    month=STRING, rid=BIGINT, fetched_at=TIMESTAMP, html=STRING
)


def _index_folders_by_month(folders: list[str]) -> dict[str, str]:
    return {folder.rpartition("=")[2]: folder for folder in folders}


class PageArchive(Table):
    """Stores each month as a standalone Parquet partition (a bundle) with one page per id."""

    options = {"compression": "zstd"}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ARCHIVED_PAGES)

    def store(self, raw_pages: DataFrame) -> None:
        """Archive the latest successful fetch per id and month in `raw_pages`.

        Replaces the partitions for those months and leaves other months unchanged.
        """
        pages = self._conform(monthly_pages(raw_pages))
        base_version = self.version()
        folder = self._new_folder()
        writer = pages.withColumn("bundle", col("month")).write.partitionBy("bundle")
        writer.parquet(self._locate(folder), **self.options)
        new_folders = [
            f"{folder}/{name}" for name in self.files.names(self._locate(folder))
        ]
        self._publish(
            base_version,
            list(_index_folders_by_month(base_version.folders + new_folders).values()),
        )

    def bundles(self) -> dict[str, str]:
        """Return the partition path of each archived month, keyed by YYYYMM."""
        return _index_folders_by_month(self.locations())

    def latest_month(self) -> str | None:
        return max(self.bundles(), default=None)

    def read_month(self, month: str | None) -> DataFrame:
        """Return the pages for `month`, or an empty DataFrame if it is not archived."""
        partition_path = self.bundles().get(month)
        return self._scan([partition_path] if partition_path else [], self.schema)
