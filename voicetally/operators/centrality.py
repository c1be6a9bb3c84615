"""Score keywords by co-occurrence graph centrality using TextRank (Mihalcea and Tarau, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
)

from voicetally.functions import text
from voicetally.operators.joins import join_lookup
from voicetally.operators.stop_words import StopWords
from voicetally.scratch import materialize

DAMPING = 0.85
ITERATIONS = 20
# Iterations between score checkpoints. Bounds recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5
# Maximum vocabulary size for broadcasting scores, at 16 bytes per word.
MAX_BROADCAST_WORDS = 2_000_000


def build_word_edges(responses: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count adjacent keyword pairs and return (word, neighbour, weight) edges in both directions."""
    bigrams = stop_words.keywords(responses).select(
        inline(text.zip_with_next("keywords"))
    )
    edges = (
        bigrams.filter("this != next")
        .groupBy(least("this", "next").alias("a"), greatest("this", "next").alias("b"))
        .agg(count("*").alias("weight"))
    )
    return edges.selectExpr("stack(2, a, b, b, a) AS (word, neighbour)", "weight")


def compute_centrality(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Compute the degree, total edge weight and TextRank score of each word in the graph.

    For up to `broadcast_words` words, edges stay partitioned by word and the scores are broadcast.
    Larger vocabularies use a sort-merge join in every iteration.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy("word")
        .agg(count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("id", monotonically_increasing_id())
    )
    transitions = _transition_probabilities(edges, nodes)
    scores = nodes.select("id", lit(1.0).alias("score"))
    if nodes.count() <= broadcast_words:
        cached = transitions.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "id"
        ).persist()
        try:
            scores = _run_power_iteration(cached, scores, iterations, "broadcast")
        finally:
            cached.unpersist()
    else:
        scores = _run_power_iteration(
            materialize(transitions), scores, iterations, "merge"
        )
    return nodes.join(scores, "id").drop("id")


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (id, source, share), where `share` is the probability of moving from source to id."""
    sources = nodes.selectExpr("word AS neighbour", "id AS source", "strength")
    with_target_ids = join_lookup(edges, nodes.select("word", "id"), ["word"], "left")
    indexed_edges = join_lookup(with_target_ids, sources, ["neighbour"], "left")
    return indexed_edges.selectExpr("id", "source", "weight / strength AS share")


def _run_power_iteration(
    transitions: DataFrame, scores: DataFrame, iterations: int, join_hint: str
) -> DataFrame:
    score = (1 - DAMPING + DAMPING * expr("sum(share * score)")).alias("score")
    for iteration in range(1, iterations + 1):
        sources = scores.toDF("source", "score").hint(join_hint)
        scores = (
            join_lookup(transitions, sources, ["source"], "left")
            .groupBy("id")
            .agg(score)
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores)
    return scores
