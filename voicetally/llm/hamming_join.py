"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle.

The bits are partitioned into m parts. If the per-part thresholds sum to `max_distance - m + 1`,
two matching fingerprints are within the threshold in at least one part; -1 skips a part.
Thresholds are chosen per fingerprint to minimise the estimated cost, which avoids probing parts
where its value is a hot key (Qin et al., 2018).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from voicetally.llm.groups import build_spanning_edges
from voicetally.llm.matrices import iter_chunks, sum_over_batches
from voicetally.llm.tiles import assign_tiles, pack_tiles, plan_tiles

FINGERPRINT_BITS = 64
# Parts are split into chunks of at most this many bits to bound the histogram size.
CHUNK_BITS = 16
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 10
TILE_FINGERPRINTS = 512


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_into_chunks(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / CHUNK_BITS))


def partition_correlated_bits(correlation: np.ndarray, count: int) -> list[np.ndarray]:
    """Greedily group the most correlated bit positions into `count` parts of near-equal size."""
    affinity = np.abs(correlation - np.diag(np.diag(correlation)))
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for size in map(len, np.array_split(unassigned, count)):
        part = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=0).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(affinity[np.ix_(part, unassigned)].sum(axis=0).argmax())
            )
        parts.append(np.sort(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds [fingerprint, part] by dynamic programming over the parts.

    `costs[part, fingerprint, t + 1]` is the cost of threshold t, from -1 to the maximum distance.
    The parts share a budget of `max_distance + 1` units, and each threshold is its units minus one.
    """
    num_parts, num_fingerprints, levels = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((num_fingerprints, levels, levels), np.inf)
        for units in range(levels):
            candidate_costs[:, units:, units] = (
                min_costs[:, : levels - units] + cost[:, [units]]
            )
        min_costs = candidate_costs.min(axis=2)
        choices.append(candidate_costs.argmin(axis=2))
    allocated = np.empty((num_fingerprints, num_parts), int)
    remaining = np.full(num_fingerprints, levels - 1)
    for part in range(num_parts - 1, 0, -1):
        allocated[:, part] = choices[part - 1][np.arange(num_fingerprints), remaining]
        remaining = remaining - allocated[:, part]
    allocated[:, 0] = remaining
    return allocated - 1


@dataclass(frozen=True)
class PartIndex:
    """Bit partitions and, per chunk, the fraction of all `size` fingerprints at [value, distance]."""

    parts: list[np.ndarray]
    shares: list[list[np.ndarray]]
    size: int
    max_distance: int

    @classmethod
    def fit(
        cls, nodes: DataFrame, max_distance: int, parts: int | None = None
    ) -> "PartIndex":
        """Compute statistics over all fingerprints, collecting only fixed-size aggregates."""
        size = max(nodes.count(), 2)
        # A part should have about as many possible values as there are fingerprints.
        num_parts = parts or max(
            2, min(round(FINGERPRINT_BITS / math.log2(size)), max_distance)
        )

        def compute_correlation(batch: pa.RecordBatch) -> np.ndarray:
            signs = 2.0 * unpack_bits(batch["node"].to_numpy()) - 1
            return signs.T @ signs

        bit_groups = partition_correlated_bits(
            sum_over_batches(
                nodes, compute_correlation, (FINGERPRINT_BITS, FINGERPRINT_BITS)
            ),
            num_parts,
        )
        chunks = [chunk for part in bit_groups for chunk in _split_into_chunks(part)]

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["node"].to_numpy())
            return np.stack(
                [
                    np.bincount(_pack_bits(bits, chunk), None, 2**CHUNK_BITS)
                    for chunk in chunks
                ]
            )

        histograms = iter(
            sum_over_batches(nodes, compute_histograms, (len(chunks), 2**CHUNK_BITS))
            / size
        )
        shares = [
            [
                _count_by_distance(next(histograms), len(chunk), max_distance)
                for chunk in _split_into_chunks(part)
            ]
            for part in bit_groups
        ]
        return cls(bit_groups, shares, size, max_distance)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the probe and candidate verification costs for `allocate_thresholds`."""
        levels = self.max_distance + 1
        costs = np.zeros((len(self.parts), len(bits), levels + 1))
        for cost, part, tables in zip(costs, self.parts, self.shares, strict=True):
            # Chunks are assumed independent, so their distance distributions are convolved.
            part_pmf = np.eye(1, levels).repeat(len(bits), axis=0)
            for chunk, table in zip(_split_into_chunks(part), tables, strict=True):
                chunk_pmf = table[_pack_bits(bits, chunk)]
                convolved = [
                    (part_pmf[:, : d + 1] * chunk_pmf[:, d::-1]).sum(axis=1)
                    for d in range(levels)
                ]
                part_pmf = np.stack(convolved, axis=1)
            probe_counts = np.array(
                [math.comb(len(part), distance) for distance in range(levels)]
            )
            cost[:, 1:] = np.cumsum(
                self.size * part_pmf + PROBE_COST * probe_counts, axis=1
            )
        return costs

    def entries(self, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry for every part, plus its probe entries."""
        bits = unpack_bits(nodes)
        thresholds = allocate_thresholds(self.costs(bits))
        for part_id, (part, threshold) in enumerate(
            zip(self.parts, thresholds.T, strict=True)
        ):
            index_keys = _pack_bits(bits, part) + (part_id << FINGERPRINT_BITS // 2)
            for distance in range(max(threshold.max(), 0) + 1):
                bit_combinations = combinations(1 << np.arange(len(part)), distance)
                flip_masks = np.fromiter(map(sum, bit_combinations), np.int64)
                selected_rows = np.flatnonzero(np.maximum(threshold, 0) >= distance)
                for rows in iter_chunks(selected_rows, 2**18 // len(flip_masks) + 1):
                    yield pa.record_batch(
                        {
                            "bucket": (index_keys[rows, None] ^ flip_masks).ravel(),
                            "node": nodes[rows].repeat(len(flip_masks)),
                            "indexed": np.full(
                                len(rows) * len(flip_masks), distance == 0
                            ),
                            "probing": (threshold[rows] >= 0).repeat(len(flip_masks)),
                        }
                    )


def _count_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Build a [value, d] table that sums `histogram` over the values at Hamming distance exactly d."""
    values = np.arange(2**width)
    table = np.zeros((len(values), max_distance + 1), np.float32)
    table[:, 0] = histogram[values]
    for bit in range(width):
        table[:, 1:] += table[values ^ 1 << bit, :-1]
    return table


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, parts: int | None = None
) -> DataFrame:
    """Return spanning edges (a, b) connecting all fingerprints within `max_distance` bits.

    `nodes` is a materialized table whose `node` column holds distinct fingerprints. The number of
    `parts` (at least 2) is derived from the row count by default. It only affects performance.
    """
    nodes = nodes.select("node")
    index = PartIndex.fit(nodes, max_distance, parts)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from index.entries(batch["node"].to_numpy())

    schema = "bucket bigint, node bigint, indexed boolean, probing boolean"
    entries = nodes.mapInArrow(assign_buckets, schema)
    plan = plan_tiles(entries, lit(1), TILE_FINGERPRINTS)
    neighbours_sql = f"filter(indexed, other -> other < node AND bit_count(other ^ node) <= {max_distance})"
    adjacency_sql = (
        f"transform(probing, node -> struct(node AS node, {neighbours_sql} AS near))"
    )
    tiles = pack_tiles(assign_tiles(entries, plan), col("node"))
    return build_spanning_edges(
        tiles.selectExpr(f"inline(filter({adjacency_sql}, v -> size(v.near) > 0))")
    )
