"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from voicetally.llm.columns import unique_column_name
from voicetally.llm.groups import find_connected_components
from voicetally.llm.hamming_join import (
    FINGERPRINT_BITS,
    unpack_bits,
    find_hamming_edges,
)
from voicetally.llm.matrices import iter_chunks
from voicetally.llm.words import text_or_empty
from voicetally.operators.joins import join_lookup
from voicetally.operators.ranking import top_per_group
from voicetally.scratch import materialize

HASH_SEED = 42


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Because the input
    is bytes, lowercasing and whitespace splitting are ASCII-only.
    """
    words = text.lower().split()
    word_iters = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*word_iters, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for chunk in iter_chunks(hashes, 2**15):
        bit_counts += unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def simhash(text: str, shingle_words: int) -> Column:
    """Return the SimHash fingerprint of each value in the `text` column as a `bigint`."""

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64()
        )

    return fingerprint_udf(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, fingerprint, component_id) for each input row.

    Fingerprints within Hamming distance `max_distance` share an edge, and `component_id` is the
    smallest id in the connected component. Fingerprints are deduplicated first, and the text is
    never shuffled.

    A text with fewer than `shingle_words` words forms a single shingle. Null or blank texts get
    fingerprint 0, which is matched like any other. Tied bits resolve to 0. Null ids are ignored
    when choosing `component_id`, so it is null only if every id in the component is null.
    Duplicate rows are preserved.
    """
    fingerprints = materialize(
        docs.select(col(doc_id).alias("id"), simhash(text, shingle_words).alias("node"))
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    edges = find_hamming_edges(nodes, max_distance)
    components = nodes.join(find_connected_components(nodes, edges), "node", "left")
    return join_lookup(fingerprints, components, ["node"]).select(
        col("id").alias(doc_id),
        col("node").alias("fingerprint"),
        coalesce("component_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component: the one with the smallest id.

    Null ids sort last. Ties on id are broken by the text hash, then by the row's JSON
    representation.
    """
    doc_key = struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    texts = docs.select(doc_key.alias("key"), col(text).alias("text"))
    groups = near_duplicate_groups(texts, shingle_words, max_distance, "key")
    canonical_keys = materialize(
        groups.filter("key = component_id").groupBy("key").count()
    )

    def filter_docs(selected_keys: DataFrame) -> DataFrame:
        key_col = unique_column_name(docs, "key")
        keys = selected_keys.select(col("key").alias(key_col))
        return (
            docs.withColumn(key_col, doc_key).join(keys, key_col, "semi").drop(key_col)
        )

    tied_keys = canonical_keys.filter("count > 1")
    if tied_keys.isEmpty():
        return filter_docs(canonical_keys)
    rank = unique_column_name(docs, "rank")
    deduped = top_per_group(
        filter_docs(tied_keys), [to_json(struct("*"))], rank, [doc_key], 1
    )
    return filter_docs(canonical_keys.filter("count = 1")).union(deduped.drop(rank))
