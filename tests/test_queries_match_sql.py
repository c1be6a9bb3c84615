"""Check that each query with a SQL equivalent matches the result from DuckDB."""

from importlib import import_module

import duckdb
import pytest

from tests.helpers import assert_same_rows
from voicetally.queries import common_sql
from voicetally.sources.inputs import INPUT_SCHEMAS

MODULES = ("aggregates", "audits", "crawl", "dashboard", "loads", "streams", "words")


def iter_queries_with_sql():
    for module in MODULES:
        queries = vars(import_module(f"voicetally.queries.{module}"))
        for name, sql in vars(
            import_module(f"voicetally.queries.{module}_sql")
        ).items():
            if (
                name.isupper()
                and name.lower() in queries
                and name not in vars(common_sql)
            ):
                yield pytest.param(queries[name.lower()], sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_sql(results, folder, query, sql):
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = results[query].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected.to_pylist(), any_order=False)
