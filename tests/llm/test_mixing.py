"""Test that source mixing samples each source in proportion to its target."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import (
    passthrough_columns_unchanged,
    table,
    with_passthrough_columns,
)
from voicetally.llm import queries
from voicetally.llm.mixing import assign_copies, mix_sources, assign_round_robin_weights
from voicetally.llm.words import word_count


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("which", ["corpus", "odd_corpus"])
def test_sizes_and_targets_match_brute_force(spark, request, which):
    corpus_dir = request.getfixturevalue(which)
    docs = collect_rows(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len((doc["text"] or "").encode().split())
    targets = compute_expected_targets(sizes)
    rows = collect_rows(queries.source_mix(spark, corpus_dir))
    assert len(rows) == len(docs)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]


def test_sampled_size_per_source_approximates_target(spark, corpus):
    mix_df = queries.source_mix(spark, corpus)
    for _, target, sampled_size in (
        mix_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.1)


def test_stochastic_rounding_of_copies_is_unbiased_and_reproducible(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source"
    )
    weights_df = spark.createDataFrame(
        [("a", 3), ("b", 1)], "source string, weight int"
    )
    first_run_df, second_run_df = (
        assign_copies(df, weights_df, lit(1), seeds=[7])
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_same_rows(first_run_df, second_run_df)
    counts = {
        row[:2]: row[2]
        for row in first_run_df.groupBy("source", "copies").count().collect()
    }
    expected = {("a", 2): 7_500, ("a", 3): 2_500, ("b", 0): 12_500, ("b", 1): 7_500}
    assert counts == pytest.approx(expected, rel=0.05)


def test_rows_are_replicated_unchanged(spark):
    rows = [
        (1, "one two", "Z"),
        (1, "one two", "Z"),
        (None, None, "Z"),
        (2, "", "a"),
        (3, "one two three four", None),
        (4, "this source has no weight", "é"),
    ]
    docs_df = table(
        spark, "documents", [dict(zip(("doc_id", "text", "source"), r)) for r in rows]
    )
    docs_df = with_passthrough_columns(docs_df, "copies", "weight")
    weights_df = assign_round_robin_weights(docs_df, [3, 9, 0, 1])
    assert dict(weights_df.collect()) == {"Z": 3, "a": 9, "é": 0, None: 1}
    mixed_df = mix_sources(docs_df, weights_df, word_count("text"), total=16 / 13)
    assert mixed_df.columns == docs_df.columns and passthrough_columns_unchanged(
        collect_rows(mixed_df)
    )
    assert Counter(row["doc_id"] for row in collect_rows(mixed_df)) == {
        1: 6,
        None: 3,
        3: 1,
    }
