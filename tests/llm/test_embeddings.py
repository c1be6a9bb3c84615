"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_rows
from tests.llm.samples import (
    passthrough_columns_unchanged,
    find_connected_components,
    table,
    with_passthrough_columns,
)
from voicetally.llm import embedding_dedup, neighbours, queries
from voicetally.llm.embedding_dedup import find_near_duplicate_vectors
from voicetally.llm.hilbert import hilbert_keys
from voicetally.llm.neighbours import find_nearest_neighbours

INVALID_VECTORS = [
    None,
    [],
    [0, -0.0],
    [1, None],
    [math.nan, 1],
    [math.inf, 1],
    [1, -math.inf],
]


def embeddings(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return table(
        spark,
        "embeddings",
        [{"vec_id": n, "embedding": v} for n, v in zip(ids, vectors)],
    )


def make_clustered_vectors(dimensions: int, noise: float) -> np.ndarray:
    """Generate shuffled vectors with many small clusters, one large cluster and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(150, dimensions))
    vectors = np.vstack(
        [centroids.repeat(5, axis=0), centroids[:1].repeat(400, axis=0)]
    )
    vectors += noise * rng.normal(size=vectors.shape)
    duplicates = vectors[[3, 800]].repeat(60, axis=0)
    return rng.permutation(np.vstack([vectors, duplicates])).astype("f4")


def validate_and_compute_recall(
    rows: list[dict], vectors: np.ndarray, k: int = 20
) -> float:
    """Validate the ranking and scores of each query's results and return recall@k."""
    rows_by_query, hits = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row["rank"]):
        rows_by_query[row["query_id"]].append(row)
    assert sorted(rows_by_query) == [*range(0, len(vectors), 20)]
    for query_id, query_rows in rows_by_query.items():
        scores = np.cumsum(
            vectors.astype("f8") * vectors[query_id].astype("f8"), axis=1
        )[:, -1]
        exact_ranking = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        ids = [row["vec_id"] for row in query_rows]
        assert [row["rank"] for row in query_rows] == [*range(1, k + 1)]
        assert [row["score"] for row in query_rows] == scores[ids].tolist()
        assert ids == [n for n in exact_ranking if n in ids]
        hits += [n in ids for n in exact_ranking[:k]]
    return np.mean(hits)


@pytest.mark.parametrize(
    "width, tile_numbers", [(64, 2**21), (64, 6_000), (21, 1_000), (3, 200)]
)
def test_near_duplicates_match_brute_force(spark, monkeypatch, width, tile_numbers):
    monkeypatch.setattr(embedding_dedup, "TILE_NUMBERS", tile_numbers)
    # This noise level puts intra-cluster pairs on both sides of the similarity threshold.
    vectors = make_clustered_vectors(width, noise=0.33)
    vectors[::7] *= 50
    normalized = vectors.astype("f8") / np.linalg.norm(
        vectors.astype("f8"), axis=1, keepdims=True
    )
    adjacency = {
        n: np.flatnonzero(row >= 0.9).tolist()
        for n, row in enumerate(normalized @ normalized.T)
    }
    components = find_connected_components(adjacency)
    rows = collect_rows(find_near_duplicate_vectors(embeddings(spark, vectors)))
    assert {
        r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows
    } == {
        n: (len(adjacency[n]) - 1, components[n], components[n] == n) for n in adjacency
    }


def test_near_duplicate_detection_handles_edge_cases(spark):
    cases = [
        (5, [1, 0], 3, 5),
        (5, [1, 0], 3, 5),
        (None, [1e30, -0.0], 3, 5),
        (6, [1e-30, 1e-31], 3, 5),
        (None, [-1, 0], 0, None),
        (7, [1, 0, 0], 1, 7),
        (8, [1, 0, 0.1], 1, 7),
        (9, [1, 0, 9], 0, 9),
        (10, [1] * 5_000, 0, 10),
        *((20 + n, vector, 0, 20 + n) for n, vector in enumerate(INVALID_VECTORS * 2)),
    ]
    ids, vectors, *_ = zip(*cases)
    rows = collect_rows(
        find_near_duplicate_vectors(
            with_passthrough_columns(embeddings(spark, vectors, ids), "kept")
        )
    )
    actual = [(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in rows]
    assert sorted(actual, key=str) == sorted(
        ((n, k, c, n == c) for n, _, k, c in cases), key=str
    )
    assert passthrough_columns_unchanged(rows)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.uint8([*product(range(2**bits), repeat=dimensions)])
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == [*range(len(cells))]
    assert (
        np.abs(np.diff(cells[keys.argsort()].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_recall_on_sample_embeddings(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rows = collect_rows(
        spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id")
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            collect_rows(queries.embedding_neighbours(spark, folder)), vectors
        )
        >= 0.9
    )


@pytest.mark.parametrize("norms_vary", [False, True])
def test_recall_generalizes_to_unseen_queries(spark, monkeypatch, norms_vary):
    monkeypatch.setattr(neighbours, "TRIAL_QUERIES", 30)
    monkeypatch.setattr(neighbours, "PAGE_NUMBERS", 3_200)
    vectors = make_clustered_vectors(32, noise=0.5)
    if not norms_vary:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, vectors), col("vec_id") % 20 == 0
    )
    assert validate_and_compute_recall(collect_rows(neighbours_df), vectors) >= 0.9


def test_breaks_ties_by_smallest_id(spark):
    tied_vectors = [[0, 1, n / 1024] for n in range(30)]
    vectors = np.float32([[1, 0, 0]] * 300 + tied_vectors + [[0, 1, 0]] * 11)
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, vectors), col("vec_id") % 20 == 0, recall=1.0
    )
    assert validate_and_compute_recall(collect_rows(neighbours_df), vectors) == 1


def test_neighbour_search_handles_edge_cases(spark):
    vectors = [
        [1, 0],
        [1, 0],
        [2, 1],
        [-1, 0],
        [9, 9],
        [1, 1, 1],
        [1, 2, 3],
        [4],
        *INVALID_VECTORS,
    ]
    ids = [0, 0, 1, 2, None, 3, 4, 5, *range(10, 10 + len(INVALID_VECTORS))]
    embeddings_df = with_passthrough_columns(
        embeddings(spark, vectors, ids), "score", "query_id"
    )
    neighbours_df = find_nearest_neighbours(embeddings_df, ~col("vec_id").isin(1, 2, 4))
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (3, 1, 4, 6.0),
    ]
