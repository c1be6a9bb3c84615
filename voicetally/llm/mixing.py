"""Upsample and downsample documents so that each source gets its target share of a training mix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from voicetally.llm.columns import with_lookup_columns
from voicetally.operators.joins import join_lookup
from voicetally.operators.ranking import with_rank
from voicetally.scratch import materialize


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin in code point order, nulls last."""
    sources = materialize(docs.select(col(source).alias("source")).distinct())
    ranked = with_rank(sources, [asc_nulls_last("source")], "number")
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([*map(float, weights)])[weight_index].alias("weight")
    )


def assign_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total: float = 1.0,
    max_rate: float = 4.0,
    seeds: Sequence[int] = range(16),
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each document's number of `copies`, and its source's `source_size`, `target` and `rate`.

    A budget of `total` times the sum of `size` is split by `weights` (source, weight). Each target
    is capped at `max_rate` times its source's size; the excess is redistributed to other sources.
    A document gets floor(rate) copies, plus one with probability equal to the rate's fractional
    part, based on a hash of its id. A few long documents can push a small source far off target,
    so each source uses whichever of `seeds` gives the sample closest to its target.

    Null is treated as a regular source, and a null size counts as 0. A source without a positive
    weight or size gets no copies. Rows with the same source and id, including a null id, get the
    same number of copies. Results are deterministic regardless of partitioning.
    """
    doc_sizes = docs.select(
        col(doc_id).alias("id"),
        struct(col(source).alias("source")).alias("key"),
        coalesce(size, lit(0)).cast("bigint").alias("size"),
    )
    doc_sizes = materialize(doc_sizes)
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(struct("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = sources.join(source_weights, "key", "left").withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    rates = _with_targets(materialize(sources), total, max_rate).withColumn(
        "rate",
        expr(f"if(source_size > 0, least(target / source_size, {max_rate}D), 0)"),
    )

    def sampling_error(seed: int) -> Column:
        sampled_size = F.sum(
            col("size") * _sample_copy_count(col("id"), col("rate"), lit(seed))
        )
        return struct(
            F.abs(sampled_size - col("target")).alias("by"), lit(seed).alias("seed")
        )

    by_source = join_lookup(doc_sizes, rates, ["key"]).groupBy(
        "key", "source_size", "target", "rate"
    )
    plan = materialize(
        by_source.agg(
            array_min(array(*map(sampling_error, seeds)))["seed"].alias("seed")
        )
    )

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        source_stats = {
            name: source_plan[name] for name in ("source_size", "target", "rate")
        }
        return source_stats | {
            "copies": _sample_copy_count(
                col(doc_id), source_plan["rate"], source_plan["seed"]
            )
        }

    return with_lookup_columns(
        docs, struct(col(source).alias("source")), plan, build_output_columns
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, **options
) -> DataFrame:
    """Return each row of `docs` unchanged, once per copy from `assign_copies` with `options`."""
    doc_id = options.pop("doc_id", "doc_id")
    source = options.pop("source", "source")
    packed = docs.select(
        col(doc_id).alias("doc_id"),
        col(source).alias("source"),
        size.alias("size"),
        struct("*").alias("row"),
    )
    with_copies = assign_copies(packed, weights, col("size"), **options)
    return with_copies.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _sample_copy_count(doc_id: Column, rate: Column, seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed, doc_id), 11) / float(2**53)
    return (floor(rate) + (uniform < rate % 1).cast("int")).cast("int")


def _with_targets(sources: DataFrame, total: float, max_rate: float) -> DataFrame:
    """Add `target` by water-filling: the weight times a common scale, up to the source's cap.

    Each iteration redistributes the excess of capped sources to the others, raising the scale,
    until no more sources reach their cap. An iteration collects only three aggregates.
    """
    cap = col("source_size") * float(max_rate)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * scale
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(total)
            - F.sum(when(is_capped, col("source_size")).otherwise(0)) * float(max_rate),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
