"""Extract word cloud terms: words normalized for case and plurals, and two-word phrases.

A word and its plural share a stem. Counts are keyed by stem so that they are additive across any
set of texts. The display term is chosen last, based on whether the singular form occurred.
The functions process many clouds at once, each identified by the grouping columns in `by`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    desc,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    when,
)

from voicetally.functions import text
from voicetally.operators.joins import join_lookup, sum_by
from voicetally.operators.ranking import top_per_group
from voicetally.operators.stop_words import StopWords
from voicetally.operators.word_counts import count_items
from voicetally.scratch import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}0-9']+"
# A bigram is a phrase if its log-likelihood ratio (Dunning, 1993) exceeds this threshold.
PHRASE_SCORE_THRESHOLD = 30
DEFAULT_MAX_WORDS = 200


def _tokenize(column: Column | str) -> Column:
    return text.find_all(lower(column), TOKEN_PATTERN)


def _normalize_token(token_col: str) -> Column:
    """Strip outer apostrophes and the possessive suffix. Return null if empty or all digits."""
    trimmed = btrim(token_col, lit("'"))
    word = when(trimmed.endswith("'s"), left(trimmed, length(trimmed) - 2)).otherwise(
        trimmed
    )
    return when(ltrim(word, lit("0123456789")) != "", word)


def _stem(word_col: str) -> Column:
    """Strip a trailing plural "s"."""
    is_plural = f"endswith({word_col}, 's') AND NOT endswith({word_col}, 'ss')"
    return expr(
        f"if({is_plural}, left({word_col}, length({word_col}) - 1), {word_col})"
    )


def _term() -> Column:
    """Return the display term for a `count_stems` row: singular if it occurred, else plural."""
    return expr("if(singulars > 0, stem, stem || 's')")


def count_words(answers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count unigrams in raw answers, using the `count_neighbours` schema with a null `next`."""
    counts = count_items(answers, _tokenize)
    words = counts.withColumns(
        {"word": _normalize_token("word"), "next": lit(None).cast("string")}
    )
    return stop_words.lower_cased().drop_rows(words.dropna(subset="word"))


def count_neighbours(
    texts: DataFrame, column: str, stop_words: StopWords, by: Sequence[str] = ()
) -> DataFrame:
    """Count the `occurrences` of each (word, next) pair, excluding stop words and invalid tokens.

    `next` is null if no eligible word follows. A pair may have several rows. This is the only scan
    of the texts, and its result is materialized. Tokens are normalized once per distinct pair
    rather than once per occurrence.
    """
    stop_words = stop_words.lower_cased()
    tokens = texts.select(*by, _tokenize(column).alias("runs"))
    bigrams = (
        tokens.select(*by, inline(text.zip_with_next("runs")))
        .groupBy(*by, "this", "next")
        .count()
    )
    words = bigrams.select(
        *by,
        _normalize_token("this").alias("word"),
        _normalize_token("next").alias("next"),
        col("count").alias("occurrences"),
    )
    return materialize(
        stop_words.blank(stop_words.drop_rows(words.dropna(subset="word")), "next")
    )


def count_stems(neighbour_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each `stem` in total, in singular form, and as the first and second word of a bigram."""
    stems = neighbour_counts.withColumns(
        {"first": _stem("word"), "second": _stem("next")}
    )
    unpivoted = stems.selectExpr(
        *by,
        """stack(2,
               first, occurrences, if(first = word, occurrences, 0L),
                      if(second IS NULL, 0L, occurrences), 0L,
               second, 0L, 0L, 0L, occurrences
           ) AS (stem, occurrences, singulars, as_first, as_second)""",
    )
    return sum_by(unpivoted.filter("stem IS NOT NULL"), *by, "stem")


def count_pairs(neighbour_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the `occurrences` of each (first, second) bigram of stems."""
    bigrams = neighbour_counts.filter("next IS NOT NULL").select(
        *by, _stem("word").alias("first"), _stem("next").alias("second"), "occurrences"
    )
    return sum_by(bigrams, *by, "first", "second")


def weighted_terms(stems: DataFrame) -> DataFrame:
    """Return the single-word terms of one cloud, weighted relative to the most frequent term."""
    terms = materialize(stems.select(_term().alias("term"), "occurrences"))
    max_occurrences = terms.agg(F.max("occurrences")).scalar()
    return terms.withColumn("weight", col("occurrences") / max_occurrences)


def _log_likelihood_ratio() -> Column:
    """Compute the log-likelihood ratio of a bigram's 2x2 contingency table."""
    contingency_cells = [
        ("occurrences", "as_first", "as_second"),
        ("as_first - occurrences", "as_first", "pairs - as_second"),
        ("as_second - occurrences", "pairs - as_first", "as_second"),
        (
            "pairs - as_first - as_second + occurrences",
            "pairs - as_first",
            "pairs - as_second",
        ),
    ]
    summands = (
        f"if({observed} > 0, ({observed}) * ln(({observed}) / (double({row}) * ({column}) / pairs)), 0)"
        for observed, row, column in contingency_cells
    )
    return 2 * expr(" + ".join(summands))


def _is_phrase_candidate(first_count_col: str) -> Column:
    """Check whether an upper bound on the score exceeds the phrase threshold.

    The bound assumes that the second word occurs only in this bigram.
    """
    return expr(
        f"2 * occurrences * (1 + ln(pairs / {first_count_col})) > {PHRASE_SCORE_THRESHOLD}"
    )


def with_word_totals(
    bigrams: DataFrame, stems: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each bigram's marginal counts: `as_first` for its first stem, `as_second` for its second.

    These may be arrays holding the counters of many clouds, which then share one lookup.
    """
    for position in ("first", "second"):
        totals = stems.select(*by, col("stem").alias(position), f"as_{position}")
        # The on-disk size of counter arrays greatly underestimates their broadcast size.
        bigrams = join_lookup(bigrams, totals.hint("shuffle_hash"), [*by, position])
    return bigrams


def find_collocations(
    stems: DataFrame, bigrams: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Find bigrams that occur significantly more often than expected by chance.

    Most bigrams are too rare to qualify regardless of their marginal counts and are filtered out
    before each join. If `bigrams` comes from `with_word_totals`, only qualifying phrases are joined,
    to look up their display terms. `stems` is scanned three times.
    """
    if by:
        totals = materialize(sum_by(stems.selectExpr(*by, "as_first AS pairs"), *by))
        with_totals = join_lookup(bigrams, totals, by)
    else:
        with_totals = bigrams.withColumn("pairs", stems.agg(F.sum("as_first")).scalar())
    candidates = with_totals.filter(_is_phrase_candidate("occurrences"))
    for position in ("first", "second"):
        missing_cols = {f"as_{position}"} - {*bigrams.columns}
        words = stems.select(
            *by,
            col("stem").alias(position),
            _term().alias(f"{position}_term"),
            *missing_cols,
        )
        candidates = join_lookup(candidates, words, [*by, position])
    return (
        candidates.filter(_is_phrase_candidate("as_first"))
        .filter("double(occurrences) * pairs > double(as_first) * as_second")
        .select(
            *by,
            "first_term",
            "second_term",
            "occurrences",
            _log_likelihood_ratio().alias("score"),
        )
        .filter(col("score") > PHRASE_SCORE_THRESHOLD)
    )


def top_terms(
    stems: DataFrame, bigrams: DataFrame, by: Sequence[str], count: int
) -> DataFrame:
    """Return the `count` most frequent words and phrases per cloud, with rank and weight.

    A phrase's occurrences are subtracted from both of its words to avoid double counting.
    """
    stems = materialize(stems)
    phrase_deltas = find_collocations(stems, bigrams, by).selectExpr(
        *by,
        """stack(3, first_term || ' ' || second_term, occurrences,
                    first_term, -occurrences, second_term, -occurrences) AS (term, occurrences)""",
    )
    words = stems.select(*by, _term().alias("term"), "occurrences")
    counts = sum_by(phrase_deltas.unionByName(words), *by, "term").filter(
        "occurrences >= 1"
    )
    ranked_terms = materialize(
        top_per_group(counts, [desc("occurrences"), "term"], "term_rank", by, count)
    )
    max_occurrences = ranked_terms.filter("term_rank = 1").selectExpr(
        *by, "occurrences AS greatest"
    )
    with_max = join_lookup(ranked_terms, max_occurrences, by)
    return with_max.selectExpr(
        *ranked_terms.columns, "occurrences / greatest AS weight"
    )
