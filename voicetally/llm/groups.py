"""Group near-duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voicetally.operators.components import connected_components, union_find
from voicetally.operators.joins import join_lookup


def build_spanning_edges(adjacency: DataFrame) -> DataFrame:
    """Reduce adjacency lists (node, near) to a sparse edge list (a, b) with the same connectivity.

    Each batch is reduced to a spanning forest, so a task never emits all pairs of a dense cluster.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = np.repeat(batch["node"].to_numpy(), batch["near"].value_lengths())
            endpoints = np.concatenate([sources, batch["near"].flatten().to_numpy()])
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[union_find(np.arange(len(nodes)), *np.split(node_indices, 2))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    return adjacency.mapInArrow(build_forests, "a bigint, b bigint")


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, component_id) for linked nodes, using each component's minimum `first_id`."""
    members = connected_components(edges).join(nodes.select("node", "first_id"), "node")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(members, component_ids, ["component"]).select(
        "node", "component_id"
    )
