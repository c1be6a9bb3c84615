"""Cluster near-duplicate questions using an exact similarity join and connected components.

Two questions match if their word sets have a Jaccard similarity of at least 0.75. Candidates come
from prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): with words sorted by ascending
frequency, two matching questions must share words in their prefixes.

Each word set is assigned to a few buckets keyed by its prefix words. Buckets are split into
sub-buckets by set size and overlap upper bound (`reach`), so entire sub-buckets can be pruned
before any pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lower,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from voicetally.functions import text
from voicetally.operators.components import connected_components, relabel
from voicetally.operators.joins import join_lookup
from voicetally.scratch import materialize

WORD_PATTERN = r"[\p{L}0-9]+"
SIMILARITY_THRESHOLD = 0.75
# Sets up to this size are bucketed by pairs of prefix words, which are highly selective. Larger
# sets would generate too many pairs and are bucketed by single words.
MAX_PAIRED_SIZE = 64
# Skewed sub-buckets are salted into blocks of about this many sets to spread them across tasks.
BLOCK_SIZE = 1_000
SUB_BUCKET_KEY = ["bucket", "size", "reach"]


def _assign_buckets(word_sets: DataFrame) -> DataFrame:
    """Return (id, bucket, size, reach) rows such that any two matching sets share a bucket.

    `reach` is an upper bound on the set's overlap with another set, assuming the bucket's words
    are the rarest they share.
    """
    tokens = word_sets.select("id", explode("words").alias("word"))
    prefixes = (
        join_lookup(tokens, tokens.groupBy("word").count(), ["word"], "left")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("count", "word")))["word"].alias("words"))
        .withColumn("size", size("words"))
        .withColumn(
            "rare",
            expr(
                f"slice(words, 1, size - int(ceil({SIMILARITY_THRESHOLD} * size)) + 2)"
            ),
        )
    )
    pairs_sql = """flatten(transform(rare, (second, i) -> transform(slice(rare, 1, i), first ->
                   struct(xxhash64(first, second) AS bucket, size - i + 1 AS reach))))"""
    singles_sql = """transform(slice(rare, 1, size(rare) - 1), (word, i) ->
                     struct(xxhash64(word) AS bucket, size - i AS reach))"""
    buckets_sql = f"""if(size <= {MAX_PAIRED_SIZE}, {pairs_sql}, array())
                  || if(size > {SIMILARITY_THRESHOLD} * {MAX_PAIRED_SIZE}, {singles_sql}, array())"""
    return prefixes.selectExpr("id", "size", f"inline({buckets_sql})")


def _can_meet_overlap() -> Column:
    """Check whether the probe set (`visitor`) could meet the threshold in this sub-bucket."""
    max_overlap = "least(visitor.reach, reach)"
    return expr(
        f"{max_overlap} >= {SIMILARITY_THRESHOLD} * (visitor.size + size - {max_overlap})"
    )


def _verify_candidates(candidates: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Return the candidate id pairs (a, b) that meet the Jaccard similarity threshold."""
    pairs = candidates.filter("a != b").select("a", "b").distinct()
    for id_col in "ab":
        pairs = join_lookup(
            pairs, word_sets.toDF(id_col, f"{id_col}_words"), [id_col], "left"
        )
    overlap = "size(array_intersect(a_words, b_words))"
    return pairs.filter(
        f"{overlap} >= {SIMILARITY_THRESHOLD} * size(array_union(a_words, b_words))"
    )


def _representative_pairs(bucketed: DataFrame) -> DataFrame:
    """Pair each set with the smallest set, by (size, id), of its sub-bucket and of its bucket."""
    representative = F.min(struct("size", "id"))["id"].alias("b")
    sub_bucket_pairs, bucket_pairs = (
        join_lookup(
            bucketed, bucketed.groupBy(*keys).agg(representative), keys
        ).selectExpr("id AS a", "b")
        for keys in (SUB_BUCKET_KEY, ["bucket"])
    )
    return sub_bucket_pairs.union(bucket_pairs)


def _remaining_candidate_pairs(bucketed: DataFrame, block_size: int) -> DataFrame:
    """Return same-bucket pairs that pass the overlap filter and are in different components.

    Each sub-bucket is split into two segments: its largest component and all other sets. A set
    skips the first segment if it belongs to that component, so thousands of near-duplicates need
    no further comparisons with each other once they are connected.
    """
    largest_component = F.max(struct("count", "component")).alias("main")
    component_sizes = bucketed.groupBy(*SUB_BUCKET_KEY, "component").count()
    sub_buckets = component_sizes.groupBy(*SUB_BUCKET_KEY).agg(
        largest_component, F.sum("count").alias("sets")
    )
    segments = materialize(
        sub_buckets.selectExpr(
            *SUB_BUCKET_KEY,
            "main.component AS main",
            "stack(2, true, main.count, false, sets - main.count) AS (is_main, sets)",
        )
        .filter("sets > 0")
        .withColumn("blocks", ceil(col("sets") / block_size))
    )
    salted_sets = (
        join_lookup(bucketed, segments, SUB_BUCKET_KEY)
        .filter("is_main = (component = main)")
        .withColumn("block", pmod(xxhash64("id"), "blocks"))
    )
    probes = bucketed.select("bucket", struct(*bucketed.columns).alias("visitor"))
    replicated_probes = (
        join_lookup(probes, segments, ["bucket"])
        .filter(
            _can_meet_overlap() & expr("NOT (is_main AND visitor.component = main)")
        )
        .selectExpr(
            *SUB_BUCKET_KEY,
            "is_main",
            "explode(sequence(0L, blocks - 1)) AS block",
            "visitor",
        )
    )
    joined = replicated_probes.join(
        salted_sets.hint("merge"), [*SUB_BUCKET_KEY, "is_main", "block"]
    )
    return joined.filter("visitor.component < component").selectExpr(
        "visitor.id AS a", "id AS b"
    )


def cluster_word_sets(word_sets: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Cluster distinct word sets (id, words) by similarity and return (id, component).

    The first pass compares each set with a few representatives, which takes linear time and
    connects large groups of near-duplicates. The second compares only pairs still unconnected.
    """
    word_sets = materialize(word_sets)
    bucketed = materialize(_assign_buckets(word_sets))
    initial_components = connected_components(
        _verify_candidates(_representative_pairs(bucketed), word_sets)
    )
    singletons = word_sets.selectExpr("id", "id AS component")
    clusters = materialize(relabel(singletons, "component", initial_components))
    candidates = _remaining_candidate_pairs(
        join_lookup(bucketed, clusters, ["id"]), block_size
    )
    edges = _verify_candidates(candidates, word_sets)
    for id_col in "ab":
        edges = relabel(edges, id_col, clusters.withColumnRenamed("id", "node"))
    return relabel(clusters, "component", connected_components(edges))


def cluster_questions(responses: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each question with its cluster's most answered wording (`family`) and size."""
    words = sort_array(array_distinct(text.find_all(lower("question"), WORD_PATTERN)))
    # Questions with no words never match, not even each other.
    set_id = text.fingerprint("words", when(size("words") == 0, col("question")))
    counts = responses.groupBy("question").agg(count("*").alias("answers"))
    questions = materialize(counts.withColumn("words", words).withColumn("id", set_id))
    clusters = cluster_word_sets(questions.select("id", "words").distinct(), block_size)
    clustered = materialize(join_lookup(questions.drop("words"), clusters, ["id"]))
    cluster_stats = clustered.groupBy("component").agg(
        F.min(struct(-col("answers"), "question"))["question"].alias("family"),
        count("*").alias("wordings"),
        F.sum("answers").alias("family_answers"),
    )
    return join_lookup(clustered, cluster_stats, ["component"]).select(
        "question", "answers", "family", "wordings", "family_answers"
    )
