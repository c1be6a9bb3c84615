"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.helpers import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    passthrough_columns_unchanged,
    find_connected_components,
    table,
    with_passthrough_columns,
    create_docs_df,
)
from voicetally.llm import hamming_join, queries
from voicetally.llm.hamming_join import (
    PartIndex,
    allocate_thresholds,
    unpack_bits,
    find_hamming_edges,
)
from voicetally.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.uint64(
        [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_groups(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, int]:
    values = np.uint64(fingerprints)
    adjacency_matrix = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return find_connected_components(
        {n: np.flatnonzero(row).tolist() for n, row in enumerate(adjacency_matrix)}
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate small fingerprint clusters, plus one large cluster with about a third of the values."""
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**64, 300, np.uint64)
    fingerprints = np.concatenate([centres.repeat(4), centres[:1].repeat(600)])
    for _ in range(4):
        flip_masks = np.uint64(1) << rng.integers(0, 64, len(fingerprints), np.uint64)
        fingerprints ^= flip_masks * (rng.random(len(fingerprints)) < 0.7)
    return np.unique(fingerprints)


def test_sample_corpus_matches_brute_force(spark, corpus, documents):
    rows = sorted(
        collect_rows(queries.simhash_groups(spark, corpus)),
        key=lambda row: row["doc_id"],
    )
    sorted_docs = sorted(documents, key=lambda doc: doc["doc_id"])
    expected = [fingerprint_by_hand(doc["text"]) for doc in sorted_docs]
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in expected
    ]
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == compute_expected_groups(expected)
    assert len({row["component_id"] for row in rows}) < len(set(expected))


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "one two three four five",
        "One\ttwo\nthree  four FIVE",
    ]
    rows = collect_rows(
        near_duplicate_groups(
            with_passthrough_columns(create_docs_df(spark, texts), "fingerprint")
        )
    )
    expected = [*map(fingerprint_by_hand, texts)]
    assert {row["doc_id"]: row["fingerprint"] % 2**64 for row in rows} == dict(
        enumerate(expected)
    )
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == compute_expected_groups(expected)


@pytest.mark.parametrize(
    "distance, parts", [(4, None), (4, 2), (4, 3), (1, None), (6, 9)]
)
def test_hamming_edges_preserve_components_across_parts_and_tiles(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(hamming_join, "TILE_FINGERPRINTS", 40)
    fingerprints = make_clustered_fingerprints()
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    adjacency = {i: [] for i in range(len(fingerprints))}
    index_by_node = {node: i for i, node in enumerate(signed_fingerprints)}
    nodes_df = spark.createDataFrame(pa.table({"node": signed_fingerprints}))
    for a, b in find_hamming_edges(nodes_df, distance, parts).collect():
        adjacency[index_by_node[a]].append(index_by_node[b])
        adjacency[index_by_node[b]].append(index_by_node[a])
    assert find_connected_components(adjacency) == compute_expected_groups(
        fingerprints.tolist(), distance
    )


def test_allocated_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(1).random((3, 50, 6)).cumsum(axis=2)
    valid_allocations = [
        t for t in product(range(-1, 5), repeat=3) if sum(t) == 4 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs)):
        assert tuple(thresholds) == min(
            valid_allocations, key=lambda t: costs[range(3), row, np.add(t, 1)].sum()
        )


def test_correlated_bits_are_grouped_into_one_unprobed_part(spark):
    rng = np.random.default_rng(2)
    correlated_mask = 0x1111_1111_1111_1111
    fingerprints = (
        rng.integers(0, 2**63, 4_000) & ~correlated_mask
        | rng.integers(0, 2, 4_000) * correlated_mask
    )
    index = PartIndex.fit(spark.createDataFrame(pa.table({"node": fingerprints})), 4)
    assert index.parts[0].tolist() == [*range(0, 64, 4)]
    assert set(allocate_thresholds(index.costs(unpack_bits(fingerprints)))[:, 0]) == {
        -1
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = " ".join(f"word{i}" for i in range(3_000))
    rows = [
        (3, long_text, "stays"),
        (4, f"{long_text} more", "near copy"),
        (None, long_text, "null ids come last"),
        (5, "twice", "stays"),
        (5, "twice", "stays"),
        (5, "twice", "this row sorts later"),
        (5, "another text under the same id", "stays"),
        (None, "alone", "stays"),
        (6, None, "stays"),
        (7, " ", "no words either"),
    ]
    docs_df = table(
        spark, "documents", [dict(zip(("doc_id", "text", "source"), r)) for r in rows]
    )
    deduped_rows = collect_rows(drop_near_duplicates(with_passthrough_columns(docs_df)))
    assert [row["source"] for row in deduped_rows] == [
        "stays"
    ] * 5 and passthrough_columns_unchanged(deduped_rows)
