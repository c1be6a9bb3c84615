"""Memory-intensive operations scale partition count with input size without changing results."""

import pytest

from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from voicetally.operators import audiences, word_counts
from voicetally.session import sql_settings
from voicetally.sources import inputs as sources


@pytest.fixture
def answers(spark, tmp_path):
    """Return synthetic answers stored in a folder whose name needs escaping."""
    path = str(tmp_path / "100% made up")
    spark.range(600, numPartitions=1).selectExpr(
        "nullif(id % 50, 0) AS recipient_id",
        "nullif(id % 3, 0) * 20 AS age",
        "100L AS usdollar",
        "'goat goat' || id % 7 || ' maize' || id % 11 || ' goat' AS response",
    ).write.parquet(path)
    return spark.read.parquet(path)


def set_chunk_count(count: int, df, monkeypatch) -> None:
    monkeypatch.setattr(sources, "PORTION_BYTES", 1)
    monkeypatch.setattr(
        sources, "PORTION_BYTES", sources.estimate_partition_count(df) // count + 1
    )


def test_per_recipient_word_counts_are_repartitioned_by_input_size(
    answers, stop_words, tagger, monkeypatch
):
    expected = collect_rows(
        word_counts.top_nouns_by_bucket(answers, stop_words, tagger)
    )
    set_chunk_count(10, answers, monkeypatch)
    nouns_df = word_counts.top_nouns_by_bucket(answers, stop_words, tagger)
    assert ", 10), REPARTITION_BY_NUM" in get_physical_plan(nouns_df)
    assert_same_rows(nouns_df, expected)


def test_counter_aggregation_scales_partitions_with_fan_out(spark, monkeypatch):
    monkeypatch.setattr(audiences, "TASK_ROWS", 500)
    matches_df = spark.range(80).selectExpr(
        "0 AS edition", "id % 2 AS cell", "id DIV 2 AS request_id"
    )
    counters_df = spark.range(200).selectExpr(
        "0 AS edition", "id % 2 AS cell", "id DIV 2 AS word", "1L AS occurrences"
    )
    sums_df = audiences.Audiences.of(matches_df).add_up(counters_df, "word")
    assert sums_df.rdd.getNumPartitions() == 16
    assert sorted(sums_df.collect()) == [
        (r, word, 2) for r in range(40) for word in range(100)
    ]


def test_counters_are_summed_once_per_panel_and_expanded_per_request(spark):
    match_rows = [
        (r % 2, cell, r) for r in range(600) for cell in range(9) if (r + 1) >> cell & 1
    ]
    words_by_cell = {cell: [None, "goat", "goat", f"only{cell}"] for cell in range(10)}
    counter_rows = [
        (e, c, word, 2**55 + c, e)
        for e in (0, 1)
        for c in words_by_cell
        for word in words_by_cell[c]
    ]
    expected = {}
    for edition, cell, request_id in match_rows:
        for word in words_by_cell[cell]:
            large_total, small_total = expected.get((request_id, word), (0, 0))
            expected[request_id, word] = (
                large_total + 2**55 + cell,
                small_total + edition,
            )

    matches_df = spark.createDataFrame(
        match_rows, "edition int, cell long, request_id long"
    )
    counter_schema = "edition int, cell long, word string, many long, few long"
    request_audiences = audiences.Audiences.of(matches_df)
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        sums_df = request_audiences.per_panel(
            spark.createDataFrame(counter_rows, counter_schema), "word"
        )
        # Each of the four panels has the two shared words plus one word per matched cell.
        assert sums_df.count() == sum(2 + cell_count for cell_count in (9, 7, 8, 6))
        rows = request_audiences.per_request(sums_df).collect()
    assert {row[:2]: row[2:] for row in rows} == expected and len(rows) == len(expected)


def test_word_index_is_repartitioned_by_input_size(answers, stop_words, monkeypatch):
    expected = collect_rows(word_counts.word_index(answers, stop_words, ["age"]))
    set_chunk_count(10, answers, monkeypatch)
    index_df = word_counts.word_index(answers, stop_words, ["age"])
    assert ", 10), REPARTITION_BY_NUM" in get_physical_plan(index_df)
    assert_same_rows(index_df, expected)
