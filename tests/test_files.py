"""Exports, archives and page folders round-trip data without loss."""

import csv
from pathlib import Path

from pyarrow import fs

from tests.awkward import EDGE_CASE_TEXTS, utc_datetime
from tests.by_hand import texts
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    get_file_mtimes,
    create_input_df,
    read_tables,
    collect_rows,
)
from voicetally.operators.frontier import single_range
from voicetally.plans import downloads
from voicetally.queries.dashboard import dashboard_tsv_export
from voicetally.schemas import BIGINT, STRING, table_schema
from voicetally.sources import page_folder
from voicetally.sources.exports import NumberedTsv
from voicetally.sources.page_folder import read_page_files, write_page_files

SPECIAL_CHARACTER_TEXTS = [
    *EDGE_CASE_TEXTS,
    "\r",
    "a\rb",
    "a\r\nb",
    "\n",
    '"',
    '""',
    "\\",
    "#x",
    "﻿x",
    "a\0b",
]


def list_part_files(table) -> list[Path]:
    return [
        file for folder in table.locations() for file in Path(folder).glob("part-*")
    ]


def test_tsv_round_trips_through_spark_and_csv_reader(spark, tmp_path):
    schema = table_schema(row_no=BIGINT, first=STRING, last=STRING)
    export = NumberedTsv(spark, str(tmp_path), schema)
    rows = [{"first": text, "last": text} for text in SPECIAL_CHARACTER_TEXTS]
    export.replace(spark.createDataFrame(rows))
    assert_same_rows(export.read().drop("row_no"), rows)
    parsed_lines = []
    for part_file in list_part_files(export):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file, delimiter="\t")
        assert header == ["", "first", "last"]
        parsed_lines += lines
    assert sorted(line[1:] for line in parsed_lines) == sorted(
        [text, text] for text in SPECIAL_CHARACTER_TEXTS
    )


def test_tsv_export_matches_dataset_with_unique_row_numbers(spark, folder):
    export_df = dashboard_tsv_export(spark, folder)
    assert_same_rows(
        export_df.drop("row_no"), texts.dashboard_dataset(read_tables(folder))
    )
    row_numbers = collect_sorted_column(export_df, "row_no")
    assert row_numbers[0] >= 0
    assert len(set(row_numbers)) == len(row_numbers)


def test_fetch_list_export_overwrites_previous_export(spark, filled):
    downloads.export_fetch_list(filled, single_range(spark, 100, 200))
    export = downloads.export_fetch_list(
        filled, single_range(spark, 2, 26, step=4), "id/"
    )
    lines = [
        line
        for part_file in list_part_files(export)
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(lines) == ["id/10", "id/14", "id/18", "id/22", "id/6"]


def test_completed_ids_export_has_header_and_respects_max_rows(filled):
    (part_file,) = list_part_files(downloads.export_completed_ids(filled, max_rows=1))
    assert part_file.read_text() == "recipient_id\n2\n"


def test_overwriting_archive_month_preserves_other_partitions(spark, warehouse, inputs):
    archive = warehouse.page_archive
    archive.store(inputs["raw_pages"])
    initial_rows = collect_rows(archive.read())
    archive.store(inputs["raw_pages"])
    assert_same_rows(archive.read(), initial_rows)

    january_mtimes = get_file_mtimes(archive.bundles()["202401"])
    archive.store(
        create_input_df(
            spark,
            "raw_pages",
            [{"rid": 1, "fetched_at": utc_datetime(2, 2), "html": "new"}],
        )
    )
    assert get_file_mtimes(archive.bundles()["202401"]) == january_mtimes
    assert any(".zstd." in file.name for file in january_mtimes)
    assert collect_sorted_column(
        spark.read.parquet(archive.bundles()["202402"]), "html"
    ) == ["new"]
    assert archive.latest_month() == "202403"


def test_page_files_round_trip_byte_for_byte(spark, tmp_path):
    pages = [
        {"rid": 7_000 * (n - 2), "html": text}
        for n, text in enumerate(SPECIAL_CHARACTER_TEXTS)
    ]
    folder = str(tmp_path / "new pages")
    write_page_files(spark.createDataFrame(pages), folder)
    assert_same_rows(read_page_files(spark, folder), pages)


def test_reading_flat_folder_ignores_non_page_files(spark, tmp_path):
    # Page 3 intentionally contains invalid UTF-8.
    contents = {
        "1": b"a\nb",
        "2": b"",
        "3": b"caf\xe9",
        "4.tmp": b"x",
        "_5": b"x",
        "urls": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    pages = dict(read_page_files(spark, str(tmp_path)).collect())
    assert pages == {1: "a\nb", 2: "", 3: "caf�"}


def test_flat_folder_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(page_folder, "NAMES_PER_BATCH", 10)
    for rid in range(25):
        (tmp_path / str(rid)).touch()
    batches = page_folder.list_in_batches(fs.LocalFileSystem(), str(tmp_path))
    assert [len(batch) for batch in batches] == [10, 10, 5]


def test_pages_are_read_by_id_from_flat_and_nested_layouts(spark, tmp_path):
    write_page_files(
        spark.createDataFrame([{"rid": 1, "html": "nested"}]), str(tmp_path)
    )
    for name, content in {"2": "", "7": "not asked for"}.items():
        (tmp_path / name).write_text(content)
    pages_df = read_page_files(spark, str(tmp_path), spark.range(4).toDF("rid"))
    assert dict(pages_df.collect()) == {1: "nested", 2: ""}
