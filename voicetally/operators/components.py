"""Compute the connected components of an arbitrarily large graph."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from voicetally.operators.joins import join_lookup
from voicetally.scratch import materialize

# Contract the graph until at most this many edges remain, which take a few megabytes in one task.
LAST_EDGES = 200_000


def relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component id, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("label")
    )
    labelled = join_lookup(rows, labels, [column], "left")
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the edges (a, b), using a member as component id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into its neighbour with the smallest hash, so even a long chain contracts in a logarithmic
    number of iterations. High-degree nodes only require a partial min aggregation. Once at most
    `LAST_EDGES` edges remain, they are merged with union-find to avoid further shuffles.
    """
    merge_history = []
    edges = _distinct_edges(edges)
    while edges.count() > LAST_EDGES:
        merges = _choose_merges(edges, seed=len(merge_history))
        merge_history.append(merges)
        edges = _distinct_edges(relabel(relabel(edges, "a", merges), "b", merges))
    output_schema = edges.toDF("node", "component").schema
    components = materialize(
        edges.coalesce(1).mapInArrow(_find_local_components, output_schema)
    )
    for merges in reversed(merge_history):
        components = relabel(merges, "component", components)
    return components.select("node", "component")


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the edges `(a[i], b[i])` and return the root of each index."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        endpoints = pa.concat_arrays(
            [batch[c] for c in "ab" for batch in edges]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = union_find(
            np.arange(len(nodes)), *np.split(endpoints.indices.to_numpy(), 2)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, component), choosing the smallest hash among each node and its neighbours."""
    hashes = (f"struct(xxhash64({seed}, {c}) AS hash, {c} AS id)" for c in "ab")
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(hashes)}) AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
