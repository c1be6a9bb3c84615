"""Test helpers for reading, writing and comparing small tables and injecting job failures."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from voicetally.sources.files import HadoopFileSystem
from voicetally.sources.inputs import INPUT_SCHEMAS


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def create_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the given input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table]))
    )


@cache
def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column in sorted order."""
    return sorted(row[column] for row in collect_rows(df))


def _normalize_value(column: str, value, any_order: bool):
    if column == "agg_response" and any_order:
        return sorted(value.split(","))
    return f"{value.timestamp():.6f}" if hasattr(value, "timestamp") else value


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: Iterable[dict] | DataFrame,
    any_order: bool = True,
) -> None:
    """Assert that rows match on the columns of `actual`. `any_order` ignores order within `agg_response`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns = actual.column_names

    def normalize_and_sort(rows: Iterable[dict]) -> list[list]:
        values = [
            [_normalize_value(column, row[column], any_order) for column in columns]
            for row in rows
        ]
        return sorted(
            values, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    actual_rows = normalize_and_sort(actual.to_pylist())
    expected_rows = normalize_and_sort(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def stopped_at(table: str) -> Iterator[None]:
    """Make the enclosed job fail after writing rows for `table` but before committing them."""
    original_publish = HadoopFileSystem.publish_text

    def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if f"/{table}/versions/" in path:
            raise OSError("stopped by the test")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After a `collect`, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under `folder` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
