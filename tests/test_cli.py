"""Test the monthly workflow end to end through the CLI."""

from pathlib import Path

import pytest

from tests.awkward import COMPLETED_BANNER, ENROLLMENT_SECTION, FIRST, page
from tests.helpers import assert_same_rows, collect_sorted_column
from voicetally import cli
from voicetally.sources.warehouse import Warehouse


@pytest.fixture
def run(spark):
    def run_command(*arguments):
        options = cli.build_parser().parse_args(map(str, arguments))
        return options.run(spark, options)

    return run_command


@pytest.fixture
def places(warehouse, awkward_folder) -> list[str]:
    return ["--warehouse", warehouse.path, "--inputs", awkward_folder]


def read_output_lines(output_dir: str) -> list[str]:
    return [
        line
        for part_file in Path(output_dir).glob("part-*")
        for line in part_file.read_text().splitlines()
    ]


def test_end_to_end_ingest_analyse_export_and_replay(
    spark, run, places, warehouse, tmp_path
):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "10").write_text(page(FIRST, ENROLLMENT_SECTION, COMPLETED_BANNER))
    crawl_args = [*places, "--ids", 10, 30]

    outcomes_df = run(
        "update",
        *crawl_args,
        "--page-folder",
        download_dir,
        "--archive",
        "--run-id",
        "may"
    )
    assert dict(outcomes_df.collect()) == {"parsed": 1, "no_file": 1}

    responses_df = warehouse.responses.read()
    assert run(
        "update", *crawl_args, "--page-folder", download_dir, "--dry-run"
    ).isEmpty()
    runs_args = ["runs", "--warehouse", warehouse.path]
    assert run(*runs_args).collect() == [
        ("may", "no_file", 1, 0, 0),
        ("may", "parsed", 1, 4, 0),
    ]
    assert collect_sorted_column(
        run(*runs_args, "--run-id", "may"), "parsed_surveys"
    ) == [0, 2]
    assert collect_sorted_column(
        run(*runs_args, "--run-id", "may", "--by-batch"), "rids"
    ) == [[10], [20]]

    assert dict(run("publish", *places).collect())["question"] == 2
    assert run("choices", *places).collect()[-1] == ("usdollar", "10", 1, 2, 2)
    assert run("analyse", "cloud", *places, "--gender", "male") == [
        cli.NO_MATCHES_MESSAGE
    ]
    word_counts_df = run("analyse", "count", *places, "--gender", "female")
    assert word_counts_df.collect() == [("noun", "goat", 2, 1)]

    urls_dir, completed_dir = run("fetch-list", *crawl_args, "--prefix", "id/")
    assert sorted(read_output_lines(urls_dir)) == ["id/20", "id/30"]
    assert read_output_lines(completed_dir) == ["recipient_id", "10"]

    (export_dir,) = run("export", *places)
    assert any(
        line.endswith("What did you buy?\tgoat")
        for line in read_output_lines(export_dir)
    )

    assert (
        collect_sorted_column(run("legacy-aggregate", *places), "agg_response")
        == ["goat"] * 4
    )
    assert run("repair-answers", *places).filter("action = 'inserted'").count() == 1

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    run("replay", warehouse.page_archive.path, "--warehouse", rebuilt_warehouse.path)
    assert_same_rows(rebuilt_warehouse.responses.read(), responses_df)


def test_stream_does_not_duplicate_batch_loaded_records(
    run, places, warehouse, inputs, tmp_path
):
    processed_count = sum(collect_sorted_column(run("load", *places), "count"))
    response_count = warehouse.responses.read().count()
    inputs["load_payloads"].write.parquet(str(tmp_path / "inbox"))
    assert (
        run("stream", "payloads", tmp_path / "inbox", *places).count()
        == processed_count
    )
    assert warehouse.responses.read().count() == response_count > 0


def test_query_result_is_printed_or_written_to_parquet(
    spark, run, awkward_folder, tmp_path, capsys
):
    result_df = run("query", "payment_gaps", "--inputs", awkward_folder)
    cli.output_result(result_df)
    assert "last_payment" in capsys.readouterr().out
    cli.output_result(result_df, str(tmp_path / "gaps"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "gaps")), result_df)


def test_help_lists_query_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "payment_gaps\n    The recipients whose" in capsys.readouterr().out
