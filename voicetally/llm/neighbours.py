"""Approximate nearest neighbours along shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Spark range-sorts all vectors along several curves. A query is compared with a window of its
neighbours on each curve, and the top matches from all windows are merged by exact score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from voicetally.llm.hilbert import Curves
from voicetally.llm.matrices import iter_chunks
from voicetally.llm.tiles import TILE_KEY, assign_tiles, plan_tiles
from voicetally.llm.vectors import (
    Axes,
    as_matrix,
    split_by_dimension,
    is_finite_nonzero,
    rowwise_dot,
)
from voicetally.operators.joins import join_lookup
from voicetally.operators.ranking import top_per_group, with_rank
from voicetally.scratch import Materializer, interim_tables, materialize

# Maximum number of vector components in one page of a curve, and in one task's queries for it.
PAGE_NUMBERS = 2**20
# Number of sample queries, answered by brute force, used to calibrate the window radius.
TRIAL_QUERIES = 256

_MATCHES_SCHEMA = "query bigint, node bigint, ids array<bigint>, score double"


def find_nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    count: int = 20,
    recall: float = 0.95,
    curves: int = 24,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top `count` matches found per `is_query` row.

    The score is the double-precision inner product of the original vectors, ranked descending
    with ties broken by the smaller id. All rows are indexed, and a query never matches itself.
    The window radius is calibrated on `TRIAL_QUERIES` sample queries to reach `recall`: small for
    clustered vectors, large for unstructured vectors or widely varying norms.

    A row is skipped if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Only vectors of equal dimension are compared. Duplicate rows count once.
    """
    valid_df = rows.select(
        col(vec_id).cast("bigint").alias("id"),
        col(vector).alias("vector"),
        coalesce(is_query, lit(False)).alias("asked"),
    ).filter(col("id").isNotNull() & is_finite_nonzero(col("vector")))
    # A query also matches its own vector, so fetch one extra match throughout.
    top_k = count + 1
    with interim_tables(rows.sparkSession) as store:
        nodes = store(_deduplicate_vectors(valid_df, top_k))
        axes = Axes.fit(nodes)
        indexed_nodes = store(
            _with_curve_positions(nodes, Curves.draw(axes, curves, seed), store)
        )
        radius = max(fit_window_radius(indexed_nodes, top_k, recall), top_k)
        page_size = max(min(4 * radius, PAGE_NUMBERS // len(axes.mean)), 1)
        tiles = _build_window_tiles(indexed_nodes, radius, page_size, store)
        matches = _merge_top_matches(_search_windows(tiles, top_k, radius), top_k)
        exploded = matches.selectExpr(
            "query", "node = query AS own", "explode(ids) AS id", "score"
        )
        sorted_matches = sort_array(
            collect_list(struct(-col("score"), "id", "score", "own"))
        )
        neighbours = exploded.groupBy(col("query").alias("node")).agg(
            F.slice(sorted_matches, 1, top_k).alias("found")
        )
        neighbours = materialize(
            neighbours.join(nodes, "node").select("vector", "found")
        )

    queries = valid_df.filter("asked").selectExpr("id AS query_id", "vector").distinct()
    non_self_matches = F.filter(
        "found", lambda match: ~match["own"] | (match["id"] != col("query_id"))
    )
    return (
        join_lookup(queries, neighbours, ["vector"])
        .select("query_id", posexplode(F.slice(non_self_matches, 1, count)))
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.id AS vec_id", "col.score AS score"
        )
    )


def fit_window_radius(indexed_nodes: DataFrame, count: int, recall: float) -> int:
    """Return the window radius, in curve positions, that reaches `recall` on the sample queries."""
    sample_queries = (
        indexed_nodes.filter("asked")
        .orderBy(xxhash64("vector"))
        .limit(TRIAL_QUERIES)
        .toArrow()
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates in (
            pa.table(part) for batch in batches for part in split_by_dimension(batch)
        ):
            dimension = len(candidates["vector"][0])
            queries = sample_queries.filter(
                pc.equal(pc.list_value_length(sample_queries["vector"]), dimension)
            )
            if len(queries):
                query_idx, match_idx, scores = _top_matches(queries, candidates, count)
                query_pos, candidate_pos = (
                    as_matrix(side["places"], np.int64)
                    for side in (queries, candidates)
                )
                gaps = np.abs(query_pos[query_idx] - candidate_pos[match_idx]).min(
                    axis=1
                )
                matches = _build_matches_table(
                    queries, candidates, query_idx, match_idx, scores
                )
                yield from matches.append_column("gap", pa.array(gaps)).to_batches()

    ground_truth = _merge_top_matches(
        indexed_nodes.mapInArrow(brute_force_search, f"{_MATCHES_SCHEMA}, gap bigint"),
        count,
    )
    radius_df = ground_truth.filter("node != query").agg(
        ceil(percentile("gap", recall))
    )
    return radius_df.first()[0] or 0


def _deduplicate_vectors(valid_df: DataFrame, count: int) -> DataFrame:
    """Return one `node` per distinct vector. Only its `count` smallest `ids` can be in a result."""
    smallest_ids = top_per_group(
        valid_df.distinct(), ["id"], "copy", ["vector", "asked"], count
    )
    return (
        smallest_ids.groupBy("vector")
        .agg(sort_array(collect_set("id")).alias("ids"), F.max("asked").alias("asked"))
        .withColumn("node", monotonically_increasing_id())
    )


def _with_curve_positions(
    nodes: DataFrame, curves: Curves, store: Materializer
) -> DataFrame:
    """Add `places`, a vector's position on each curve. Only keys are sorted, not vectors."""

    @arrow_udf("array<bigint>")
    def curve_keys(vectors: pa.Array) -> pa.Array:
        batch = pa.record_batch({"vector": vectors, "row": np.arange(len(vectors))})
        keys = np.empty((len(vectors), curves.shifts.shape[1]), np.int64)
        for part in split_by_dimension(batch):
            keys[part["row"].to_numpy()] = curves.keys(as_matrix(part["vector"])).T
        return pa.array(list(keys), pa.list_(pa.int64()))

    keys = nodes.select(
        "node",
        size("vector").alias("length"),
        col("ids")[0].alias("id"),
        posexplode(curve_keys("vector")).alias("curve", "key"),
    )
    # Ranks are global across curves, so sorting a node's positions orders them by curve.
    ranked = with_rank(store(keys), ["curve", "length", "key", "id"], "place")
    positions = ranked.groupBy("node").agg(
        sort_array(collect_list("place")).alias("places")
    )
    return nodes.join(positions, "node")


def _build_window_tiles(
    indexed_nodes: DataFrame, radius: int, page_size: int, store: Materializer
) -> DataFrame:
    """Build tiles that pair each page of each curve with the queries whose windows overlap it."""
    positions = indexed_nodes.select("*", posexplode("places").alias("curve", "place"))
    row_radius = when(col("asked"), radius).otherwise(0)
    first_page, last_page = (
        floor((col("place") + sign * row_radius) / page_size) for sign in (-1, 1)
    )
    entries = positions.withColumn(
        "page", explode(sequence(first_page, last_page))
    ).selectExpr(
        *("node", "ids", "vector", "place"),
        "struct(curve, page, size(vector) AS length) AS bucket",
        f"page = place DIV {page_size} AS indexed",
        "asked AS probing",
    )
    return assign_tiles(
        entries, store(plan_tiles(entries, size("vector"), PAGE_NUMBERS))
    )


def _search_windows(tiles: DataFrame, count: int, radius: int) -> DataFrame:
    """Find each query's top matches within `radius` curve positions, per tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["probing"])
        candidates = tile.filter(tile["indexed"])
        return _build_matches_table(
            queries, candidates, *_top_matches(queries, candidates, count, radius)
        )

    return tiles.groupBy(*TILE_KEY).applyInArrow(search_tile, _MATCHES_SCHEMA)


def _top_matches(
    queries: pa.Table, candidates: pa.Table, count: int, radius: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, candidate index, score) of each query's top matches, within any `radius`.

    Candidates are shortlisted by a matrix product. Its floating-point rounding depends on row
    position, so the shortlist includes near ties and is rescored in a fixed summation order.
    """
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(candidates):
        query_matrix = as_matrix(queries["vector"])
        candidate_matrix = as_matrix(candidates["vector"])
        first_ids = pc.list_element(candidates["ids"], 0).to_numpy()
        tolerances = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(candidate_matrix).max()
        )
        for rows in iter_chunks(np.arange(len(query_matrix)), 64):
            scores = query_matrix[rows] @ candidate_matrix.T
            if radius is not None:
                gaps = (
                    queries["place"].to_numpy()[rows, None]
                    - candidates["place"].to_numpy()
                )
                scores[np.abs(gaps) > radius] = -np.inf
            kth = max(len(candidate_matrix) - count, 0)
            thresholds = np.partition(scores, kth, axis=1)[:, kth] - tolerances[rows]
            query_idx, match_idx = np.nonzero(
                (scores >= thresholds[:, None]) & (scores > -np.inf)
            )
            exact_scores = rowwise_dot(
                query_matrix[rows[query_idx]], candidate_matrix[match_idx]
            )
            order = np.lexsort((first_ids[match_idx], -exact_scores, query_idx))
            top_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < count
            ]
            results.append(
                (rows[query_idx[top_idx]], match_idx[top_idx], exact_scores[top_idx])
            )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _build_matches_table(
    queries: pa.Table,
    candidates: pa.Table,
    query_idx: np.ndarray,
    match: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    match_columns = {name: candidates[name].take(match) for name in ("node", "ids")}
    return pa.table(
        {"query": queries["node"].take(query_idx), **match_columns, "score": scores}
    )


def _merge_top_matches(matches: DataFrame, count: int) -> DataFrame:
    """Keep each query's top `count` distinct matches. Tasks prune the rest before the shuffle."""
    window = Window.partitionBy("query").orderBy(desc("score"), col("ids")[0], "node")
    ranked = matches.withColumn("rank", dense_rank().over(window))
    return ranked.filter(col("rank") <= count).distinct()
