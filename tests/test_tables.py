"""Check that table writes are atomic, and idempotent when given a write id."""

import pytest

from tests.helpers import collect_sorted_column, collect_rows, stopped_at
from voicetally.operators.joins import sum_by
from voicetally.schemas import BIGINT, STRING, table_schema
from voicetally.scratch import SHARED_FOLDER_SETTING, interim_tables, materialize
from voicetally.session import sql_settings
from voicetally.sources.files import HadoopFileSystem
from voicetally.sources.tables import KeyedTable, WriteId, Table
from voicetally.sources.warehouse import Warehouse

SCHEMA = table_schema(word=STRING, uses=BIGINT, optional=("uses",))


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("words", SCHEMA)


@pytest.fixture
def words(spark):
    def create_words_df(text):
        return spark.range(1).selectExpr(
            "1L AS uses", f"explode(split('{text}', ' ')) AS word"
        )

    return create_words_df


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("word", "string"), ("uses", "bigint")]
    assert table.read().isEmpty()


def test_append_matches_columns_by_name_and_create_is_idempotent(table, words):
    table.create()
    assert table.append(words("goat")) == 1
    table.create()
    assert collect_rows(table.read()) == [{"word": "goat", "uses": 1}]


def test_rejects_null_in_required_column(table, words):
    table.append(words("goat"))
    with pytest.raises(Exception, match="required column word is null"):
        table.replace(
            words("hen cow").selectExpr("nullif(word, 'cow') AS word", "uses")
        )
    assert collect_sorted_column(table.read(), "word") == ["goat"]


def test_failed_write_preserves_existing_rows_and_is_never_committed(table, words):
    table.append(words("goat"))
    with stopped_at("words"):
        table.replace(words("hen"))
    assert collect_sorted_column(table.read(), "word") == ["goat"]
    assert collect_sorted_column(
        table.spark.read.parquet(*table.unused_locations()), "word"
    ) == ["hen"]
    table.append(words("cow"))
    assert collect_sorted_column(table.read(), "word") == ["cow", "goat"]


def test_reads_have_snapshot_isolation(table, words):
    table.append(words("goat hen"))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("word = 'hen'"))
    assert collect_sorted_column(snapshot_df, "word") == ["goat", "hen"]
    assert collect_sorted_column(table.read(), "word") == ["hen"]


def test_write_with_id_is_idempotent_across_processes(spark, warehouse, table, words):
    for step in range(6):
        table.append(words(f"w{step}"), WriteId("job", step))
    reopened = Warehouse(spark, warehouse.path).table("words", SCHEMA)
    assert reopened.append(words("again"), WriteId("job", 5)) == 0
    assert reopened.append(words("other"), WriteId("other job", 5)) == 1
    assert table.read().count() == 7


def test_concurrent_write_with_stale_version_fails(
    warehouse, table, words, monkeypatch
):
    concurrent_writer = warehouse.table("words", SCHEMA)
    stale_version = table.version()
    concurrent_writer.append(words("goat"))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(FileExistsError):
        table.append(words("hen"))
    assert collect_sorted_column(concurrent_writer.read(), "word") == ["goat"]


def test_incremental_read_consumes_appends_once_and_detects_overwrite(
    warehouse, table, words
):
    downstream = warehouse.table("copy", SCHEMA)
    for text in ("goat", "hen cow"):
        table.append(words(text))
        downstream.append(*table.read_new(downstream))
        assert downstream.append(*table.read_new(downstream)) == 0
    assert collect_sorted_column(downstream.read(), "word") == ["cow", "goat", "hen"]
    table.replace(words("ox"))
    with pytest.raises(RuntimeError, match="was replaced"):
        table.read_new(downstream)


def test_amend_rewrites_only_directories_with_deleted_rows(table, words, tmp_path):
    words("goat ox").write.parquet(str(tmp_path / "shared"))
    table.create(str(tmp_path / "shared"))
    for text in ("hen", "cow goat"):
        table.append(words(text))
    unchanged_path = table.locations()[1]
    for rows_added in (1, 0):
        assert (
            table.amend(words("goat").select("word"), words("goat"), WriteId("fix"))
            == rows_added
        )
    assert collect_sorted_column(table.read(), "word") == ["cow", "goat", "hen", "ox"]
    assert table.locations()[:-1] == [unchanged_path]


def test_keyed_table_merges_changes_and_compacts_directories(spark, tmp_path, words):
    counts = KeyedTable(
        spark, str(tmp_path), SCHEMA, lambda df: sum_by(df, "word"), rewrite_after=2
    )
    for step in (0, 1, 2, 2, 3):
        counts.merge(words("goat hen goat"), WriteId("stream", step))
        assert len(counts.locations()) <= 2
    assert dict(counts.read().collect()) == {"goat": 8, "hen": 4}


def test_scratch_files_are_written_to_shared_directory(spark, words):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    files = materialize(words("goat")).inputFiles()
    assert files
    assert all(shared_dir in path for path in files)


def test_only_interim_tables_are_deleted_on_context_exit(spark, words):
    with interim_tables(spark) as store:
        interim_df = store(words("goat"))
        result_df = materialize(interim_df)
    assert not any(
        HadoopFileSystem(spark, path).exists(path) for path in interim_df.inputFiles()
    )
    assert interim_df.inputFiles() and collect_sorted_column(result_df, "word") == [
        "goat"
    ]


def test_warehouse_preserves_user_session_config(spark, tmp_path):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with sql_settings(spark, {key: "3m"}):
        Warehouse(spark, str(tmp_path))
        assert spark.conf.get(key) == "3m"
