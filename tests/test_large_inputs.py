"""Code paths for large or skewed data produce the same results as the default paths.

Each test lowers a size threshold so that small tables trigger those paths.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lit, row_number

from tests.awkward import answer
from tests.by_hand import basics, texts
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    create_input_df,
    get_physical_plan,
    collect_rows,
)
from voicetally.operators import (
    aggregate,
    centrality,
    cloud,
    components,
    frontier,
    wordings,
)
from voicetally.operators.answers import (
    join_answers_to_profiles,
    with_recipient_details,
)
from voicetally.operators.legacy_aggregate import (
    build_legacy_groups,
    build_legacy_chunks,
)
from voicetally.operators.ranking import with_rank
from voicetally.operators.stop_words import StopWords, clean_exact_and_normalized
from voicetally.operators.tagging import DictionaryTagger, tag_answers
from voicetally.plans import aggregates
from voicetally.queries import common, dashboard
from voicetally.session import sql_settings


@pytest.fixture(autouse=True)
def many_tasks_and_no_broadcasts(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, settings):
        yield


def test_hot_recipient_key_triggers_skew_join(spark, inputs):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS recipient_id", "md5(string(id)) AS response"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with sql_settings(spark, settings):
        joined_df = with_recipient_details(skewed_df, inputs["recipients"], "campaign")
        assert len(joined_df.collect()) > 10_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("within", [[], ["band"]])
def test_ranks_are_consecutive_across_partitions(spark, within):
    df = spark.range(500).selectExpr(
        "id", "nullif(least(id % 7, 3), 0) band", "id % 11 size"
    )
    order_by = [desc("size"), "id"]
    expected_rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    assert_same_rows(
        with_rank(df, order_by, "rank", within), df.withColumn("rank", expected_rank)
    )


def test_large_groups_are_stored_in_bounded_parts(
    spark, warehouse, inputs, tables, stop_words
):
    distinct_answers = [answer(0, f"the goat {n}", usdollar=None) for n in range(2_000)]
    duplicate_answers = [answer(0, "the same")] * 2_000
    answers = [*distinct_answers, *duplicate_answers, answer(0, payment=2)]
    responses_df = create_input_df(spark, "responses", answers).repartition(16)
    parts_df = aggregates.aggregate_parts(
        responses_df, common.profiles(inputs), stop_words, 1_000
    )
    warehouse.aggregate.replace(parts_df)
    assert max(collect_sorted_column(warehouse.aggregate.read(), "answers")) <= 500
    expected = basics.aggregate_rebuild(tables | {"responses": answers})
    assert_same_rows(warehouse.aggregate.read_groups(), expected)


def test_part_assignment_is_deterministic_across_task_retries(spark, stop_words):
    def build_parts(answers):
        responses_df = create_input_df(spark, "responses", answers).coalesce(1)
        joined_df = responses_df.withColumns(
            {"gender": lit("female"), "campaign": lit("Lump Sum")}
        )
        return aggregate.build_parts(
            joined_df, stop_words, aggregate.plan_parts(responses_df, 100)
        )

    answers = [answer(0, f"goat {n % 70}") for n in range(100)]
    assert_same_rows(build_parts(answers[::-1]), build_parts(answers))


@pytest.mark.parametrize("part_bytes", [1, 12])
def test_legacy_aggregate_concatenates_words_across_parts(
    spark, inputs, stop_words, part_bytes
):
    rng = random.Random(5)
    fragments = ["", " ", "a", "the", "b a", "a ", " the", "the z the", "\xa0a\t"]
    short_answers = [
        answer(0, rng.choice(fragments), payment=rng.randrange(80)) for _ in range(300)
    ]
    responses_df = inputs["responses"].union(
        create_input_df(spark, "responses", short_answers)
    )
    answers_df = join_answers_to_profiles(responses_df, common.profiles(inputs))
    actual_df = build_legacy_groups(
        answers_df, stop_words, aggregate.plan_parts(responses_df, part_bytes)
    )
    assert_same_rows(
        actual_df, build_legacy_groups(answers_df, stop_words, None), any_order=False
    )


def test_large_legacy_group_is_split_into_bounded_chunks(spark, inputs, stop_words):
    responses_df = create_input_df(
        spark, "responses", [answer(0, f"the {n} goat is a hen") for n in range(500)]
    )
    answers_df = join_answers_to_profiles(responses_df, common.profiles(inputs))
    chunks_df = build_legacy_chunks(
        answers_df, stop_words, aggregate.plan_parts(responses_df, 200)
    )
    ordered_chunks = [
        row["agg_response"] for row in collect_rows(chunks_df.orderBy("piece_no"))
    ]
    assert max(map(len, ordered_chunks)) <= 200
    expected = collect_sorted_column(
        build_legacy_groups(answers_df, stop_words, None), "agg_response"
    )
    assert [" ".join(filter(None, ordered_chunks))] == expected


def test_merges_reaggregate_only_affected_groups_and_are_compacted(
    spark, filled, tables, stop_words
):
    aggregates.rebuild(filled, stop_words)
    base_location = filled.aggregate.locations()[0]
    filled.aggregate.repack_after = 3
    late_answers = [answer(0, f"goat {n}") for n in range(3)]
    for row in late_answers:
        filled.responses.append(create_input_df(spark, "responses", [row]))
        aggregates.refresh_incrementally(filled, stop_words)
    assert filled.aggregate.locations()[:-1] == [base_location]
    # Only partial rows are shuffled: one from the rebuild and one compacted from the three merges.
    partial_df = filled.aggregate.read().filter("partial")
    assert (
        partial_df.count() == 2
        and partial_df.select(*aggregate.GROUP).distinct().count() == 1
    )
    assert "BroadcastHashJoin" in get_physical_plan(partial_df)
    expected = basics.aggregate_rebuild(
        tables | {"responses": tables["responses"] + late_answers}
    )
    assert_same_rows(filled.aggregate.read_groups(), expected)


def test_large_stop_word_list_falls_back_to_join(inputs, tables, stop_words):
    responses_df = inputs["responses"]
    joined_stop_words = StopWords(inputs["stop_words"], inline_limit=2)
    assert_same_rows(
        clean_exact_and_normalized(responses_df, joined_stop_words),
        clean_exact_and_normalized(responses_df, stop_words),
    )
    neighbours_df = cloud.count_neighbours(responses_df, "response", joined_stop_words)
    phrases_df = cloud.find_collocations(
        cloud.count_stems(neighbours_df), cloud.count_pairs(neighbours_df)
    )
    assert_same_rows(phrases_df, texts.cloud_phrases(tables))


def test_large_dictionary_falls_back_to_join(inputs, tables):
    tagger = DictionaryTagger(inputs["word_tags"], broadcast_words=2)
    assert_same_rows(
        tag_answers(inputs["responses"], tagger), texts.answer_tagging(tables)
    )


@pytest.mark.parametrize("broadcast_words", [0, 10])
def test_recent_unicode_capital_is_lowercased_at_any_dictionary_size(
    spark, broadcast_words
):
    word_tags_df = create_input_df(
        spark, "word_tags", [{"word": "\u0264a", "tag": "VB", "weight": 1}]
    )
    responses_df = create_input_df(spark, "responses", [answer(0, "\ua7cba")])
    tagged_df = tag_answers(
        responses_df, DictionaryTagger(word_tags_df, broadcast_words)
    )
    assert collect_sorted_column(tagged_df, "tags") == [["VB"]]


def test_centrality_falls_back_to_join_for_large_vocabulary(inputs, tables, stop_words):
    edges_df = centrality.build_word_edges(inputs["responses"], stop_words)
    scores_df = centrality.compute_centrality(edges_df, broadcast_words=2)
    assert_same_rows(scores_df, texts.keyword_centrality(tables))


def test_word_clouds_match_reference_without_auto_broadcast(spark, inputs, tables):
    clouds_df = dashboard.dashboard_word_cloud(spark, inputs.folder)
    assert_same_rows(clouds_df, texts.dashboard_word_cloud(tables))


@pytest.mark.parametrize("block_size", [1, 4])
def test_missing_ranges_are_merged_across_blocks(spark, inputs, block_size):
    ranges_df = frontier.single_range(spark, -20, 70, step=1)
    input_dfs = ranges_df, inputs["raw_pages"], inputs["recipients"]
    actual_df = frontier.find_missing_ranges(*input_dfs, block_size)
    assert_same_rows(actual_df, frontier.find_missing_ranges(*input_dfs))


def test_frontier_ids_support_full_64_bit_range(spark):
    ranges_df = frontier.single_range(spark, -(2**63), 2**63 - 1, step=2**62)
    assert collect_sorted_column(frontier.frontier_ids(ranges_df), "rid") == [
        -(2**63),
        -(2**62),
        0,
        2**62,
    ]


@pytest.mark.parametrize("last_edges", [0, 100])
def test_long_chain_and_star_each_form_one_connected_component(
    spark, monkeypatch, last_edges
):
    monkeypatch.setattr(components, "LAST_EDGES", last_edges)
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1_001, 1_300).selectExpr("1000L AS a", "id AS b")
    rows_by_component = basics.group(
        collect_rows(components.connected_components(chain_df.union(star_df))),
        "component",
    )
    members = sorted(
        sorted(row["node"] for row in rows) for rows in rows_by_component.values()
    )
    assert members == [list(range(301)), list(range(1_000, 1_300))]


def test_question_clustering_finds_all_variants_in_oversized_buckets(spark):
    rng = random.Random(11)

    def generate_question(vocab_size, word_count):
        return " ".join(
            f"w{vocab_size}x{n}" for n in rng.sample(range(vocab_size), word_count)
        )

    short_questions = [generate_question(14, rng.randint(1, 8)) for _ in range(200)]
    long_questions = [generate_question(84, rng.randint(45, 72)) for _ in range(40)]
    answers = [answer(0, question=text) for text in short_questions + long_questions]
    clusters_df = wordings.cluster_questions(
        create_input_df(spark, "responses", answers), block_size=5
    )
    assert_same_rows(
        clusters_df, texts.question_wording_families({"responses": answers})
    )
