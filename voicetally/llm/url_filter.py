"""Allow or block URLs using host/path prefix rules, falling back to mined association rules."""

import math
from collections.abc import Sequence
from itertools import count
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    forall,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from voicetally.functions.text import find_all
from voicetally.llm.columns import with_lookup_columns
from voicetally.llm.words import text_or_empty
from voicetally.operators.joins import join_lookup
from voicetally.scratch import interim_tables, materialize

ALLOW, BLOCK = "allow", "block"
MINED_RULES_SCHEMA = (
    "items array<string>, anchor string, support double, confidence double"
)
# FP-growth enumerates every subset of a frequent basket, so cap baskets at a few chunks this size.
TOKENS_PER_CHUNK = 3
# Maximum size of the seed itemsets taken from FP-growth. Larger itemsets are generated from these.
SEED_ITEMS = 3
# Rule tables up to this size are broadcast. Larger ones use a sort-merge join.
BROADCAST_BYTES = 8 * 1024 * 1024


class UrlPrefixRule(NamedTuple):
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(url, r"://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL has no `://`."""
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column) -> Column:
    """Return sorted, distinct alphabetic tokens prefixed by URL component, e.g. `host:casino`."""
    query = regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)

    def tokenize_part(prefix: str, part: Column) -> Column:
        tokens = find_all(lower(part), r"\p{L}+")
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    parts = (
        tokenize_part("host", extract_host(url)),
        tokenize_part("path", extract_path(url)),
        tokenize_part("query", query),
    )
    return sort_array(array_distinct(concat(*parts)))


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.7,
    url: str = "url",
    blocked: str = "blocked",
) -> DataFrame:
    """Mine rules that block URLs containing all their `items`, returned as `MINED_RULES_SCHEMA`.

    FP-growth finds itemsets whose blocked row count is at least `min_count` and at least the
    fraction `min_support` of all rows. A rule is kept if at least `min_confidence` of its matching
    rows are blocked. Rules can have any number of tokens; `anchor` is the least frequent one.

    Redundant rules are pruned: a token that is a rule by itself is never combined with others, and
    among tokens that occur in exactly the same rows, only the first is used in combinations. No
    rule with more than `SEED_ITEMS` tokens is a superset of another rule.

    Rows with a null label are ignored, null URLs have no tokens, and duplicate rows all count.
    The result is empty if there are too few blocked rows.
    """
    spark = labelled_df.sparkSession
    tokenized_df = labelled_df.select(tokenize_url(text_or_empty(url)), blocked).toDF(
        "tokens", "is_bad"
    )
    sum_aggs = F.sum("rows").alias("rows"), F.sum("bad").alias("bad")
    with interim_tables(spark) as store:
        count_aggs = F.count("is_bad").alias("rows"), count_if("is_bad").alias("bad")
        examples_df = store(tokenized_df.groupBy("tokens").agg(*count_aggs))
        total_count, blocked_count = examples_df.agg(*sum_aggs).fillna(0).first()
        min_support_count = max(min_count, math.ceil(min_support * total_count), 1)
        if blocked_count < min_support_count:
            return spark.createDataFrame([], MINED_RULES_SCHEMA)
        confidence = try_divide("bad", "rows").alias("confidence")
        is_frequent = col("bad") >= min_support_count
        is_confident = confidence >= min_confidence

        example_id = xxhash64("tokens").alias("example")
        occurrences_df = (
            examples_df.select("*", example_id)
            .withColumn("token", explode("tokens"))
            .drop("tokens")
        )
        token_stats_df = occurrences_df.groupBy("token").agg(
            *sum_aggs, bit_xor("example").alias("occurs_in")
        )
        token_stats_df = store(token_stats_df.filter(is_frequent))
        combinable_df = (
            token_stats_df.filter(~is_confident)
            .groupBy("occurs_in")
            .agg(F.min("token"))
        )
        basket_tokens_df = join_lookup(
            occurrences_df, combinable_df.toDF("occurs_in", "token"), ["token"], "semi"
        )
        baskets_df = store(
            _build_baskets(basket_tokens_df, SEED_ITEMS, min_support_count)
        )
        model = FPGrowth(
            minSupport=(min_support_count - 0.5)
            / max(baskets_df.count(), min_support_count)
        ).fit(baskets_df)
        combinations_df = model.freqItemsets.filter(
            size("items").between(2, SEED_ITEMS)
        ).drop("freq")
        seed_candidates_df = combinations_df.union(
            token_stats_df.filter(is_confident).select(array("token"))
        )

        def find_frequent_itemsets(itemsets_df: DataFrame) -> DataFrame:
            exploded_df = itemsets_df.selectExpr(
                "sort_array(items) AS items", "explode(items) AS token"
            )
            rarest_token = F.min(struct("rows", "token"))["token"].alias("anchor")
            anchored_df = store(
                join_lookup(exploded_df, token_stats_df, ["token"])
                .groupBy("items")
                .agg(rarest_token)
            )
            counts_df = (
                _match_rules(examples_df, anchored_df)
                .groupBy("items", "anchor")
                .agg(*sum_aggs)
            )
            return store(counts_df.filter(is_frequent))

        seeds_df = find_frequent_itemsets(seed_candidates_df)
        rules_df, low_confidence_df = seeds_df.filter(is_confident), seeds_df.filter(
            ~is_confident
        )
        frontier_df = low_confidence_df.filter(size("items") == 2)
        for itemset_size in count(3):
            candidates_df = store(_generate_candidate_itemsets(frontier_df))
            if candidates_df.isEmpty():
                break
            if itemset_size > SEED_ITEMS:
                frequent_df = find_frequent_itemsets(candidates_df)
                rules_df, low_confidence_df = rules_df.union(
                    frequent_df.filter(is_confident)
                ), frequent_df.filter(~is_confident)
            # A token that excludes no allowed rows cannot raise any superset's confidence either.
            frontier_df = low_confidence_df.join(candidates_df, "items").filter(
                "rows - bad < fewest_good"
            )
        support = (col("bad") / total_count).alias("support")
        return materialize(rules_df.select("items", "anchor", support, confidence))


def classify_urls(
    pages: DataFrame,
    prefix_rules: Sequence[UrlPrefixRule],
    mined_rules_df: DataFrame,
    url: str = "url",
) -> DataFrame:
    """Classify URLs, adding `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence`.

    The longest match in `prefix_rules` sets the verdict and is reported in `rule`; block rules win
    ties. Without a prefix match, a URL is blocked if it matches a mined rule and allowed otherwise.
    `mined_rule` is the highest-confidence match, with ties broken by fewest tokens, then by tokens.

    A URL that is null or has no `://` has an empty host and path, and is allowed. Duplicate rows
    are preserved.
    """
    url_text = text_or_empty(url)
    host = extract_host(url_text)
    path = extract_path(url_text)
    tokens = tokenize_url(url_text)
    sort_key = struct(-col("confidence"), size("items"), "items", "confidence")
    best_matches = _match_rules(
        pages.select(tokens.alias("tokens")).distinct(), mined_rules_df
    ).groupBy("tokens")
    best_matches = best_matches.agg(F.min(sort_key).alias("best")).withColumnRenamed(
        "tokens", "key"
    )

    def match_prefix_rule(rule: UrlPrefixRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        rule_fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(is_match, struct(*rule_fields))

    rules_by_priority = sorted(
        prefix_rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )
    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    prefix_match = coalesce(*map(match_prefix_rule, rules_by_priority), null_rule)

    def build_output_columns(mined_match: Column) -> dict[str, Column]:
        return {
            "host": host,
            "path": path,
            "rule": prefix_match["name"],
            "verdict": coalesce(
                prefix_match["verdict"],
                when(mined_match.isNull(), ALLOW).otherwise(BLOCK),
            ),
            "mined_rule": mined_match["best"]["items"],
            "confidence": mined_match["best"]["confidence"],
        }

    return with_lookup_columns(
        pages, tokens, materialize(best_matches), build_output_columns
    )


def _build_baskets(
    uses: DataFrame, max_items: int, min_support_count: int
) -> DataFrame:
    """Build baskets of `items` covering every `max_items`-token combination in each blocked row.

    A typical URL produces one basket. A long URL is split into chunks and produces one basket per
    combination of `max_items` chunks. This can only overcount, and support is recomputed later.
    """
    tokens = sort_array(collect_set("token")).alias("tokens")
    baskets_df = uses.filter("bad > 0").groupBy("example", "bad").agg(tokens)
    baskets_df = baskets_df.withColumns({"items": array(), "run": lit(-1)})
    num_chunks = greatest(
        ceil(size("tokens") / TOKENS_PER_CHUNK).cast("int"), lit(max_items)
    )
    for remaining_chunks in range(max_items, 0, -1):
        next_chunk_indices = sequence(col("run") + 1, num_chunks - remaining_chunks)
        baskets_df = baskets_df.withColumn("run", explode(next_chunk_indices))
        chunk = F.slice("tokens", col("run") * TOKENS_PER_CHUNK + 1, TOKENS_PER_CHUNK)
        baskets_df = baskets_df.withColumn("items", concat("items", chunk))
    # FP-growth does not support weights, so replicate baskets in batches spread across tasks.
    batch_starts = expr(
        f"explode(sequence(least(bad, {min_support_count}), 1, -10000)) AS left"
    )
    batches_df = baskets_df.select("items", batch_starts).hint("rebalance")
    return batches_df.selectExpr(
        "items", "explode(sequence(1, least(left, 10000)))"
    ).select("items")


def _generate_candidate_itemsets(itemsets_df: DataFrame) -> DataFrame:
    """Generate Apriori candidates: (k+1)-itemsets whose k-item subsets are all in `itemsets_df`.

    `fewest_good` is the minimum number of allowed rows matched by any of those subsets.
    """
    split_df = itemsets_df.selectExpr(
        "slice(items, 2, size(items)) AS rest", "items[0] AS first"
    )
    pairs_df = split_df.join(split_df.toDF("rest", "second"), "rest").filter(
        "first < second"
    )
    candidates_df = pairs_df.selectExpr("concat(array(first, second), rest) AS items")
    subsets_df = candidates_df.selectExpr(
        "*", "explode(transform(items, t -> array_remove(items, t))) AS part"
    )
    matched_df = join_lookup(
        subsets_df,
        itemsets_df.selectExpr("items AS part", "rows - bad AS good"),
        ["part"],
    )
    subset_stats_df = matched_df.groupBy("items").agg(F.count("*"), F.min("good"))
    return (
        subset_stats_df.toDF("items", "parts", "fewest_good")
        .filter("parts = size(items)")
        .drop("parts")
    )


def _match_rules(token_sets_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to every rule whose `items` are a subset of the row's `tokens`.

    The inverted index keys each rule by its anchor only, so a row joins to a rule at most once and
    very common tokens yield few candidate rules.
    """
    estimated_bytes = (
        rules_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    index_df = (
        broadcast(rules_df)
        if estimated_bytes <= BROADCAST_BYTES
        else rules_df.hint("merge")
    )
    probe_df = token_sets_df.withColumn("anchor", explode("tokens"))
    has_all_items = forall("items", lambda item: array_contains("tokens", item))
    return probe_df.join(index_df, "anchor").filter(has_all_items)
