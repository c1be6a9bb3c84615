"""Word statistics over answers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    lower,
    pmod,
    split,
    try_add,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from voicetally.functions import text
from voicetally.operators.joins import join_lookup, sum_by
from voicetally.operators.ranking import top_per_group, with_rank
from voicetally.operators.stop_words import StopWords
from voicetally.operators.tagging import DictionaryTagger, map_tags_to_classes
from voicetally.scratch import materialize
from voicetally.sources.inputs import (
    range_repartition_by_input_size,
    repartition_by_input_size,
)


def rank_words(counts: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add `word_rank`, ordered by occurrences descending, then by word."""
    return with_rank(counts, [desc("occurrences"), "word"], "word_rank", partition_cols)


def count_items(
    answers: DataFrame,
    tokenize: Callable[[Column], Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the `occurrences` of each `word` from `tokenize`. A word may have several rows.

    Answers are first split on plain spaces and pre-aggregated, which is cheap. `tokenize` then runs
    once per distinct chunk instead of once per occurrence. Its tokens must not span a space.
    """
    chunks = answers.select(*group_cols, explode(split("response", " ")).alias("piece"))
    counts = chunks.groupBy(*group_cols, "piece").agg(count("*").alias("occurrences"))
    return counts.select(
        *group_cols, explode(tokenize(col("piece"))).alias("word"), "occurrences"
    )


def count_cleaned_tokens(
    answers: DataFrame, stop_words: StopWords, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the `occurrences` of each token (`word`) per group, after removing stop words."""
    filtered = stop_words.drop_rows(count_items(answers, text.words, group_cols))
    return sum_by(
        filtered.withColumn("word", explode(text.tokens("word"))), *group_cols, "word"
    )


def count_word_classes(
    answers: DataFrame,
    stop_words: StopWords,
    tagger: DictionaryTagger,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each noun, verb and adjective. Words are tagged after counting."""
    counts = map_tags_to_classes(
        tagger.tag_words(count_cleaned_tokens(answers, stop_words, group_cols))
    )
    return counts.select(*group_cols, "word_class", "word", "occurrences")


def _count_uses_and_users(occurrences: DataFrame, *keys: str) -> DataFrame:
    per_recipient = (
        repartition_by_input_size(occurrences, *keys, "recipient_id")
        .groupBy(*keys, "recipient_id")
        .count()
    )
    return per_recipient.groupBy(*keys).agg(
        F.sum("count").alias("occurrences"), count("*").alias("recipients")
    )


def count_raw_tokens(responses: DataFrame) -> DataFrame:
    """Count the occurrences and distinct recipients of each token in the raw answers."""
    occurrences = responses.select(
        "recipient_id", explode(text.tokens("response")).alias("word")
    )
    return _count_uses_and_users(occurrences, "word")


def word_index(
    answers: DataFrame, stop_words: StopWords, group_cols: Sequence[str]
) -> DataFrame:
    """Count each cleaned token's occurrences and the answers that contain it, per group.

    Each answer's distinct tokens are appended to its full token array, so a single aggregation
    computes both term and document frequency without needing an answer id.
    """
    answers = range_repartition_by_input_size(
        answers, *group_cols, xxhash64("response")
    )
    tokens = stop_words.clean(answers).select(
        *group_cols, text.tokens("cleaned").alias("tokens")
    )
    exploded = tokens.selectExpr(
        *group_cols,
        "size(tokens) AS size",
        "posexplode(tokens || array_distinct(tokens)) AS (place, word)",
    )
    return exploded.groupBy(*group_cols, "word").agg(
        expr("count_if(place < size) AS occurrences"),
        expr("count_if(place >= size) AS answers"),
    )


def _bucket_start(column: str, width: int) -> Column:
    return try_subtract(column, pmod(column, lit(width)))


def top_nouns_by_bucket(
    answers: DataFrame,
    stop_words: StopWords,
    tagger: DictionaryTagger,
    top_n: int = 20,
    age_width: int = 10,
    amount_width: int = 100,
) -> DataFrame:
    """Return the top nouns by recipient count for each age and dollar amount bucket."""
    buckets = {
        "age_band": _bucket_start("age", age_width),
        "amount_band": _bucket_start("usdollar", amount_width),
    }
    cleaned = stop_words.clean(answers).withColumns(buckets)
    occurrences = cleaned.select(
        *buckets, "recipient_id", explode(text.tokens("cleaned")).alias("word")
    )
    counts = _count_uses_and_users(occurrences, *buckets, "word")
    nouns = map_tags_to_classes(tagger.tag_words(counts)).filter("word_class = 'noun'")
    order_by = [desc("recipients"), desc("occurrences"), "word"]
    noun_counts = nouns.select(*buckets, "word", "recipients", "occurrences")
    return top_per_group(noun_counts, order_by, "word_rank", [*buckets], top_n)


def gender_frequency_ratios(answers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return keyword counts by gender and the female-to-male share ratio, with add-one smoothing."""
    answers_with_gender = answers.filter("gender IN ('female', 'male')")
    token_counts = count_items(
        answers_with_gender, lambda chunk: text.tokens(lower(chunk)), ["gender"]
    )
    gender_aggs = (
        f"sum(if(gender = '{g}', occurrences, 0)) {g}_count" for g in ("female", "male")
    )
    keywords = stop_words.lower_cased().drop_rows(token_counts)
    counts = materialize(keywords.groupBy("word").agg(*map(expr, gender_aggs)))
    female_smoothed = col("female_count") + 1
    male_smoothed = col("male_count") + 1
    normalization_factor = counts.agg(
        F.sum(male_smoothed) / F.sum(female_smoothed)
    ).scalar()
    return counts.withColumn(
        "ratio", female_smoothed / male_smoothed * normalization_factor
    )


def yearly_shares(responses: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return the share of answers containing each keyword per year, and the prior year's share."""
    distinct_tokens = explode(array_distinct(text.tokens(lower("response")))).alias(
        "word"
    )
    keywords = stop_words.lower_cased().drop_rows(
        responses.select("year", distinct_tokens)
    )
    counts = keywords.groupBy("year", "word").agg(count("*").alias("answers"))
    totals = responses.groupBy("year").agg(count("*").alias("total"))
    previous_totals = totals.selectExpr(
        "try_add(year, 1) AS year", "total AS previous_total"
    )
    yearly_totals = totals.join(previous_totals, "year", "left")
    word_window = Window.partitionBy("word").orderBy("year")
    is_consecutive_year = try_add(lag("year").over(word_window), lit(1)) == col("year")
    previous_count = when(
        is_consecutive_year, lag("answers").over(word_window)
    ).otherwise(0)
    return join_lookup(
        counts.withColumn("previous", previous_count), yearly_totals, ["year"]
    ).selectExpr(
        "year",
        "word",
        "answers",
        "answers / total AS share",
        "previous / previous_total AS previous_share",
    )


def compare_with_sample(
    responses: DataFrame, stop_words: StopWords, sample_interval: int = 10
) -> DataFrame:
    """Compare word counts and shares for all recipients with a sample of every n-th one by id."""
    ranked_ids = with_rank(
        responses.select("recipient_id").distinct(), ["recipient_id"], "rank"
    )
    sample_flags = ranked_ids.selectExpr(
        "recipient_id", f"(rank - 1) % {sample_interval} = 0 AS sampled"
    )
    answers = join_lookup(responses, sample_flags, ["recipient_id"])
    counts = materialize(
        count_cleaned_tokens(answers, stop_words, ["sampled"])
        .groupBy("word")
        .agg(
            expr("sum(occurrences) AS full_count"),
            expr("sum(if(sampled, occurrences, 0)) AS sample_count"),
        )
    )
    shares = {
        f"{prefix}_share": try_divide(
            f"{prefix}_count", counts.agg(F.sum(f"{prefix}_count")).scalar()
        )
        for prefix in ("full", "sample")
    }
    return counts.withColumns(shares)
