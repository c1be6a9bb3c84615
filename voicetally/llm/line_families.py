"""Near-duplicate detection for long lines in skewed buckets, without enumerating all pairs.

Buckets become skewed for two reasons. Either the lines are variants of one line: these form a
cluster (`family`), which is compared tile by tile, stopping at each line's first near-duplicate.
Or they only share a passage: these are filtered out in the join by a sketch of the whole line.
Cluster assignment affects only cost, as lines in different clusters still go through that join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
)

from voicetally.llm.edit_distance import is_within
from voicetally.llm.meetings import (
    alias_as_index_side,
    find_matching_qgrams,
    join_candidate_pairs,
    split_probe_and_index,
)
from voicetally.llm.tiles import assign_tiles, pack_tiles, plan_tiles
from voicetally.operators.joins import join_lookup
from voicetally.scratch import Materializer

# Sketch size in 64-bit words. A sketch stores the parity of a line's hashed character trigram
# counts. One edit removes at most three trigrams and adds at most three.
SKETCH_WORDS = 32
_BITS_PER_EDIT = 6
# Approximate number of characters on each side of a tile.
TILE_CHARACTERS = 128_000


def find_families(met: DataFrame, lines: DataFrame, store: Materializer) -> DataFrame:
    """Cluster the lines in `met`, adding `sketch`, `family` (the cluster id) and `probing`.

    `met` holds complete buckets from `find_matching_qgrams`, each with its smallest node as the
    `leader`. A line's cluster id is the smallest of its leaders with a similar sketch, or its own
    node if there is none.
    """
    edges = store(met.groupBy("node", "leader").agg(F.max("asks").alias("asks")))
    probe_flags = edges.groupBy("node").agg(F.max("asks").alias("probing"))
    matched_lines = store(lines.join(probe_flags, "node"))
    popcount = expr("aggregate(sketch, 0, (total, x) -> total + bit_count(x))")
    sketches = store(_compute_sketches(matched_lines).withColumn("ones", popcount))
    leaders = alias_as_index_side(sketches).withColumnRenamed("other_node", "leader")
    leader_pairs = join_lookup(edges.filter("leader != node"), leaders, ["leader"])
    similar_pairs = join_lookup(leader_pairs, sketches, ["node"]).filter(
        f"2 * {_hamming_distance('sketch', 'other_sketch')} < ones + other_ones"
    )
    clusters = similar_pairs.groupBy("node").agg(F.min("leader").alias("family"))
    members = matched_lines.join(sketches.drop("ones"), "node").join(
        clusters, "node", "left"
    )
    return members.withColumn("family", coalesce("family", "node"))


def member_struct() -> Column:
    """Build a struct of the cluster member fields that `has_earlier_duplicate` requires."""
    return struct("place", "node", "length", "edits", "sketch", "line")


def has_earlier_duplicate(others: str) -> str:
    """Return short-circuiting SQL that tests `others` for an earlier near-duplicate of `later`."""
    return f"""exists({others}, earlier ->
        abs(earlier.length - later.length) <= later.edits
        AND earlier.place < later.place
        AND {_hamming_distance("earlier.sketch", "later.sketch")} <= {_BITS_PER_EDIT} * later.edits
        AND {is_within("earlier.line", "later.line", "later.edits")}
    )"""


def find_duplicates_within_clusters(members: DataFrame) -> DataFrame:
    """Return the `node` of each probing member with an earlier near-duplicate in its cluster."""
    entries = members.withColumnRenamed("family", "bucket").withColumn(
        "indexed", lit(True)
    )
    plan = plan_tiles(entries, col("length"), TILE_CHARACTERS)
    tiles = pack_tiles(assign_tiles(entries, plan), member_struct())
    # Check the earliest lines first, as they are the most likely originals.
    tiles = tiles.withColumn("indexed", sort_array("indexed"))
    duplicates_sql = f"filter(probing, later -> {has_earlier_duplicate('indexed')})"
    return tiles.select(explode(expr(duplicates_sql)["node"]).alias("node"))


def find_cross_cluster_candidates(
    met: DataFrame,
    members: DataFrame,
    match_condition: str,
    lookback: int,
    store: Materializer,
) -> DataFrame:
    """Return (node, other) pairs of probing members and similar-sketch matches in other clusters.

    The entire segment preceding a q-gram must lie within `lookback` characters of it.
    """
    start = "int(shiftright(spot, 32))"
    context_hash = f"if({start} < {lookback}, 0L, xxhash64(substr(line, {start} - {lookback} + 1, {lookback})))"
    met = met.drop("leader")
    qgrams = join_lookup(met, members, ["node"]).filter("probing OR NOT asks")
    qgrams = store(qgrams.selectExpr(*met.columns, "family", f"{context_hash} AS lead"))
    # Lines with the same preceding context (`lead`) also match one segment earlier. Skip them here
    # so that a shared passage counts only once.
    cross_cluster = f"family != other_family AND (lead = 0 OR lead != other_lead) AND {match_condition}"
    matches = find_matching_qgrams(*split_probe_and_index(qgrams), cross_cluster)
    with_sketches = store(
        join_lookup(matches, members.select("node", "edits", "sketch"), ["node"])
    )
    # Unroll the sum so that codegen compiles it into the join.
    distance_sql = " + ".join(
        f"bit_count(get(sketch, {n}) ^ get(other_sketch, {n}))"
        for n in range(SKETCH_WORDS)
    )
    return join_candidate_pairs(
        with_sketches, f"{cross_cluster} AND {distance_sql} <= {_BITS_PER_EDIT} * edits"
    )


def _compute_sketches(lines: DataFrame) -> DataFrame:
    """Return (node, sketch). Two padding spaces give every line a trigram without adding edits."""
    encoded = lines.repartition("node").selectExpr(
        "node", "encode(line || '  ', 'UTF-32') AS raw"
    )
    starts = encoded.selectExpr(
        "*", "explode(sequence(1, octet_length(raw) - 11, 4)) AS start"
    )
    bits = starts.selectExpr(
        "node", f"pmod(hash(substr(raw, start, 12)), {64 * SKETCH_WORDS}) bit"
    )
    words = bits.groupBy("node", shiftright("bit", 6).alias("word")).agg(
        expr("bit_xor(shiftleft(1L, bit & 63)) AS bits")
    )
    ordered_words = ", ".join(
        f"bit_xor(if(word = {n}, bits, 0L))" for n in range(SKETCH_WORDS)
    )
    return words.groupBy("node").agg(expr(f"array({ordered_words}) AS sketch"))


def _hamming_distance(a: str, b: str) -> str:
    counts = f"zip_with({a}, {b}, (x, y) -> bit_count(x ^ y))"
    return f"aggregate({counts}, 0, (total, n) -> total + n)"
