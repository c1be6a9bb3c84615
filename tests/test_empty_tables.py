"""Every query handles empty input tables."""

import pytest

from tests.helpers import collect_sorted_column, write_tables
from voicetally.queries import dashboard, loads
from voicetally.queries.catalog import all_queries


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", list(all_queries().values()))
def test_query_handles_empty_input(results, query):
    expected_row_count = 16 if query is loads.warehouse_bootstrap else 0
    assert results[query].result().num_rows == expected_row_count


def test_requests_are_served_when_responses_table_is_empty(spark, tables, tmp_path):
    folder = write_tables(tmp_path, tables | {"responses": []})
    assert set(
        collect_sorted_column(
            dashboard.dashboard_selection(spark, folder), "too_narrow"
        )
    ) == {True}
    assert set(
        collect_sorted_column(dashboard.dashboard_cached_counts(spark, folder), "nouns")
    ) == {0}
    assert dashboard.dashboard_word_cloud(spark, folder).isEmpty()
