"""Find near-duplicate embeddings by cosine similarity, using a pigeonhole join over subspaces.

Unit vectors with cosine similarity of at least c have a squared distance of at most 2 - 2c. The
rotated axes are partitioned into blocks, and each block gets a share of that budget proportional to
its number of axes. Every matching pair is within budget in at least one block, so per-block range
joins produce no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
)

from voicetally.llm.columns import with_lookup_columns
from voicetally.llm.groups import find_connected_components
from voicetally.llm.matrices import iter_chunks
from voicetally.llm.tiles import TILE_KEY, assign_tiles, plan_tiles
from voicetally.llm.vectors import (
    Axes,
    as_matrix,
    split_by_dimension,
    is_finite_nonzero,
    rescale_rows,
)
from voicetally.operators.components import union_find
from voicetally.scratch import interim_tables, materialize

# Approximate number of vector elements on each side of a tile. Grid cells target half this size.
TILE_NUMBERS = 2**21
LEAF_SIZE = 128
# Added to distance budgets so that float32 rounding does not drop pairs right at the threshold.
TOLERANCE = 1e-5


def find_near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.9,
    axes_per_block: int = 8,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, adding `n_links`, `component_id` and `kept`.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`.
    `n_links` is a row's link count, `component_id` is the smallest ID in its connected component,
    and `kept` is true if that is the row's own ID. Identical vectors are deduplicated first, and
    candidate pairs are never shuffled.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions never link. Duplicate rows link to each other and get the same
    result. A null ID never labels a component, and is kept only if its component has no other ID.
    """
    vectors_df = rows.select(col(vec_id).alias("id"), col(vector).alias("vector"))
    distinct_df = (
        vectors_df.filter(is_finite_nonzero(col("vector")))
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
    )
    with interim_tables(rows.sparkSession) as store:
        nodes = store(distinct_df.withColumn("node", monotonically_increasing_id()))
        join = SubspaceJoin.fit(nodes, min_cosine, axes_per_block)
        entries = join.entries(nodes.select("node", "copies", "vector"))
        tiles = assign_tiles(
            entries, store(plan_tiles(entries, size("vector"), TILE_NUMBERS))
        )
        tile_links = store(
            tiles.groupBy(*TILE_KEY).applyInArrow(
                lambda tile: join.link(tile), "node bigint, root bigint, links bigint"
            )
        )
        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        components = find_connected_components(
            nodes, tile_links.selectExpr("node AS a", "root AS b")
        )
        lookup_df = materialize(
            nodes.join(link_counts, "node", "left")
            .join(components, "node", "left")
            .selectExpr(
                "vector AS key",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component_id, first_id) AS component_id",
            )
        )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        component_id = coalesce(lookup_row["component_id"], col(vec_id))
        return {
            "n_links": coalesce(lookup_row["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(vec_id)),
        }

    return with_lookup_columns(rows, col(vector), lookup_df, build_output_columns)


@dataclass(frozen=True)
class Block:
    """A subset of the rotated `axes`, with its squared-distance `budget` and grid bin `edges`."""

    axes: np.ndarray
    budget: float
    edges: list[np.ndarray]

    def visits(
        self, coordinates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, cell, is home cell) arrays for the grid cells within budget of each row.

        A row's home cell is the one containing it. Only one row of a pair needs to be replicated
        to the other's cell, so cells ordered before the home cell are skipped.
        """
        row = np.arange(len(coordinates))
        home_cell = np.zeros_like(row)
        cell = np.zeros_like(row)
        sq_dist = np.zeros(len(row))
        for axis, edges in zip(self.axes, self.edges, strict=True):
            num_bins = len(edges) - 1
            home_cell = (
                home_cell * num_bins + np.searchsorted(edges, coordinates[:, axis]) - 1
            )
            value = coordinates[row, axis, None]
            bin_sq_dist = (
                sq_dist[:, None] + (value - value.clip(edges[:-1], edges[1:])) ** 2
            )
            probe, bin_idx = np.nonzero(bin_sq_dist <= self.budget + TOLERANCE)
            row = row[probe]
            cell = cell[probe] * num_bins + bin_idx
            sq_dist = bin_sq_dist[probe, bin_idx]
        mask = cell >= home_cell[row]
        return row[mask], cell[mask], (cell == home_cell[row])[mask]

    def range_join(
        self, coordinates: np.ndarray, indexed_rows: np.ndarray, probe_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (indexed row, probe row) pairs within budget, using a k-d tree."""
        points = coordinates[:, self.axes].astype(np.float32, order="C")
        limit = self.budget + TOLERANCE
        sq_norms = np.vecdot(points, points)
        ones = np.ones(len(points), np.float32)
        # The dot product of left[i] and right[j] is the squared distance between points i and j.
        left = np.column_stack([-2 * points, sq_norms, ones])
        right = np.column_stack([points, ones, sq_norms])
        for leaf, candidates in _iter_kd_tree_leaves(
            points, indexed_rows, probe_rows, limit
        ):
            matches = np.flatnonzero(
                left[leaf] @ right.take(candidates, axis=0).T <= limit
            )
            leaf_idx, probe_idx = np.divmod(matches, len(candidates))
            yield from iter_chunks(
                np.column_stack([leaf[leaf_idx], candidates[probe_idx]]), 2048
            )


@dataclass(frozen=True)
class SubspaceJoin:
    """The fitted rotation and blocks. Its size depends on vector dimension, not row count."""

    axes: Axes
    blocks: list[Block]
    min_cosine: float

    @classmethod
    def fit(
        cls, nodes: DataFrame, min_cosine: float, axes_per_block: int
    ) -> "SubspaceJoin":
        """Assign the principal axes to blocks round-robin, so all blocks are equally selective."""
        axes = Axes.fit(nodes)
        dim = len(axes.mean)
        num_blocks = math.ceil(dim / axes_per_block)
        num_splits = math.ceil(
            math.log2(max(2 * nodes.count() * dim / TILE_NUMBERS, 4))
        )
        blocks = []
        for axis_ids in (
            np.arange(start, dim, num_blocks) for start in range(num_blocks)
        ):
            num_bins = [
                2 ** len(range(i, num_splits, len(axis_ids)))
                for i in range(len(axis_ids))
            ]
            edges = list(map(_normal_quantile_edges, axes.spread[axis_ids], num_bins))
            blocks.append(
                Block(
                    axis_ids,
                    (2 - 2 * min_cosine) * len(axis_ids) / dim + TOLERANCE,
                    edges,
                )
            )
        return cls(axes, blocks, min_cosine)

    def entries(self, nodes: DataFrame) -> DataFrame:
        """Replicate each vector to the `bucket` of every (block, cell) it belongs to or probes."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                part
                for input_batch in batches
                for part in split_by_dimension(input_batch)
            ):
                coordinates = self.axes.coordinates(as_matrix(batch["vector"]))
                for block_id, block in enumerate(self.blocks):
                    rows, cells, is_home_cell = block.visits(coordinates)
                    for chunk in iter_chunks(np.arange(len(rows)), 10_000):
                        yield (
                            batch.take(rows[chunk])
                            .append_column("block", pa.repeat(block_id, len(chunk)))
                            .append_column("cell", pa.array(cells[chunk]))
                            .append_column("at_home", pa.array(is_home_cell[chunk]))
                        )

        schema = f"{nodes.schema.toDDL()}, block bigint, cell bigint, at_home boolean"
        return nodes.mapInArrow(assign_cells, schema).selectExpr(
            *nodes.columns,
            "struct(block, cell, size(vector) AS length) AS bucket",
            "at_home",
            "at_home AS indexed",
            "true AS probing",
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked `node` in a tile with its `links` count and union-find `root`."""
        nodes, copies, indexed, probing, is_home_cell = (
            tile[name].to_numpy()
            for name in ("node", "copies", "indexed", "probing", "at_home")
        )
        block_id = tile["bucket"][0]["block"].as_py()
        vectors = rescale_rows(as_matrix(tile["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        coordinates = self.axes.coordinates(vectors)
        links = np.zeros_like(copies)
        roots = np.arange(len(nodes))
        join_sides = np.flatnonzero(indexed), np.flatnonzero(probing)
        for pairs in self.blocks[block_id].range_join(coordinates, *join_sides):
            # Pairs that share a home cell appear in both orders, so keep only one.
            a, b = pairs[
                ~is_home_cell[pairs[:, 1]] | (nodes[pairs[:, 0]] < nodes[pairs[:, 1]])
            ].T
            is_linked = (
                np.vecdot(vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= self.min_cosine
            )
            if not is_linked.any():
                continue
            a, b = a[is_linked], b[is_linked]
            is_first_block = (
                self._first_block(coordinates[a] - coordinates[b]) == block_id
            )
            a, b = a[is_first_block], b[is_first_block]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots = union_find(roots, a, b)
        return pa.table({"node": nodes, "root": nodes[roots], "links": links}).filter(
            links > 0
        )

    def _first_block(self, differences: np.ndarray) -> np.ndarray:
        """Return the index of the first block in which each pair is within budget.

        Only that block counts the pair, which deduplicates pairs across blocks without a shuffle.
        """
        sq_diffs = differences**2
        return np.argmax(
            [sq_diffs[:, b.axes].sum(axis=1) <= b.budget for b in self.blocks], axis=0
        )


def _normal_quantile_edges(spread: float, slabs: int) -> np.ndarray:
    """Return the edges of `slabs` equal-probability bins of a zero-mean normal distribution."""
    quantiles = (NormalDist(0, spread).inv_cdf(i / slabs) for i in range(1, slabs))
    return np.array([-np.inf, *quantiles, np.inf])


def _iter_kd_tree_leaves(
    points: np.ndarray, rows: np.ndarray, others: np.ndarray, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split `rows` along the widest axis, yielding (leaf rows, candidates).

    Candidates are the `others` within squared distance `limit` of the leaf's bounding box.
    """
    if len(rows) and len(others):
        low = points[rows].min(axis=0)
        high = points[rows].max(axis=0)
        box_offsets = points.take(others, axis=0)
        box_offsets -= box_offsets.clip(low, high)
        candidates = others[np.einsum("ij,ij->i", box_offsets, box_offsets) <= limit]
        if len(rows) > LEAF_SIZE:
            for half in np.array_split(
                rows[points[rows, (high - low).argmax()].argsort()], 2
            ):
                yield from _iter_kd_tree_leaves(points, half, candidates, limit)
        elif len(candidates):
            yield rows, candidates
