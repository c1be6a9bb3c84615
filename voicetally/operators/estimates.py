"""Approximate aggregations that shuffle a fixed-size sketch per group instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from voicetally.functions import text
from voicetally.operators.answers import with_recipient_details
from voicetally.operators.stop_words import StopWords
from voicetally.scratch import materialize
from voicetally.session import sql_settings

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13
# A frequent-items sketch of this size has an error below 0.0005 times the total token count.
MAX_TRACKED_WORDS = 6_000
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Per-task memory budget for sketches, and the approximate memory used per tracked word.
TASK_MEMORY_BYTES = 128 * 1024 * 1024
TRACKED_WORD_BYTES = 80


def _run_sketch_aggregation(sketches: DataFrame, sketch_bytes: int) -> DataFrame:
    """Run an aggregation with as many sketches per task as fit within `TASK_MEMORY_BYTES`.

    Above that number of groups (128 by default), Spark falls back to sort-based aggregation.
    """
    config_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    with sql_settings(
        sketches.sparkSession, {config_key: str(TASK_MEMORY_BYTES // sketch_bytes)}
    ):
        return materialize(sketches)


def _approx_distinct(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, HLL_LG_CONFIG_K))


def estimate_group_sizes(responses: DataFrame, recipients: DataFrame) -> DataFrame:
    """Count answers and estimate distinct recipients and tokens per campaign and question."""
    answers = with_recipient_details(responses, recipients, "campaign")
    sizes = answers.groupBy("campaign", "question").agg(
        count("*").alias("answers"),
        _approx_distinct("recipient_id").alias("recipients_estimate"),
    )
    # Tokens far outnumber answers, so key them by a hash instead of the two long strings.
    group_hash = xxhash64("campaign", "question").alias("group")
    tokens = answers.select(group_hash, "response").select(
        "group", explode_outer(text.tokens("response")).alias("token")
    )
    vocab_sizes = tokens.groupBy("group").agg(
        _approx_distinct("token").alias("vocabulary_estimate")
    )
    vocab_sizes = _run_sketch_aggregation(vocab_sizes, 2**HLL_LG_CONFIG_K)
    return sizes.select("*", group_hash).join(vocab_sizes, "group").drop("group")


def estimate_frequent_words(
    responses: DataFrame, stop_words: StopWords, min_support: float = 0.004
) -> DataFrame:
    """Find cleaned tokens per question whose estimated relative frequency meets `min_support`."""
    cleaned = stop_words.clean(responses)
    tokens = cleaned.select("question", explode(text.tokens("cleaned")).alias("word"))
    # Request twice as many candidates as can meet the threshold, to allow for sketch error.
    num_candidates = min(int(2 / min_support), MAX_TRACKED_WORDS)
    sketches = tokens.groupBy("question").agg(
        count("*").alias("total_tokens"),
        expr(f"approx_top_k(word, {num_candidates}, {MAX_TRACKED_WORDS}) AS commonest"),
    )
    sketches = _run_sketch_aggregation(sketches, MAX_TRACKED_WORDS * TRACKED_WORD_BYTES)
    words = sketches.selectExpr(
        "question", "inline(commonest) AS (word, estimate)", "total_tokens"
    )
    return words.filter(col("estimate") >= col("total_tokens") * min_support)


def estimate_amount_quantiles(responses: DataFrame, recipients: DataFrame) -> DataFrame:
    """Count transfers per campaign and estimate their 10th, 50th and 90th percentiles in dollars."""
    with_amounts = responses.filter("usdollar IS NOT NULL")
    transfers = with_amounts.select("recipient_id", "payment", "usdollar").distinct()
    quantiles = percentile_approx("usdollar", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_recipient_details(transfers, recipients, "campaign")
        .groupBy("campaign")
        .agg(count("*").alias("transfers"), quantiles.alias("q"))
        .selectExpr(
            "campaign", "transfers", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )
