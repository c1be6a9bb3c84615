"""A decision-list part-of-speech tagger (Yarowsky, 1994) trained on tagged sentences.

Training counts tag frequencies for each feature, such as the word, its suffix or its neighbour.
Prediction uses the word's highest-confidence feature. Both run as aggregations and joins, and the
model is a table, so neither the training set nor the model has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_element_at

from voicetally.functions import text
from voicetally.operators.joins import join_lookup, map_words, explode_with_neighbours
from voicetally.operators.stop_words import StopWords
from voicetally.operators.tagging import WORD_CLASSES, word_class
from voicetally.schemas import BIGINT, DOUBLE, STRING, table_schema

RULES_SCHEMA = table_schema(clue=BIGINT, tag=STRING, confidence=DOUBLE)
# Sentences whose id is divisible by this are held out as the test set.
HOLDOUT_MODULUS = 5

# Base features for the templates. Neighbouring sentence boundaries are all normalized to '.'.
FEATURE_EXPRS = {
    "form": "lower(word)",
    "before": "if(previous IS NULL OR previous IN ('!', '?'), '.', lower(previous))",
    "after": "if(next IS NULL OR next IN ('!', '?'), '.', lower(next))",
    "shape": """CASE WHEN word RLIKE '^[0-9]' THEN 'number'
                     WHEN lower(word) = upper(word) THEN 'sign'
                     WHEN word = lower(word) THEN 'lower'
                     WHEN word = upper(word) THEN 'upper'
                     ELSE 'mixed' END""",
}

# Smoothing constant added to each feature's count, by template. Those with the full word are
# smoothed less. The last template matches every word and falls back to the most frequent tag.
FEATURE_TEMPLATES = {
    "form": 0.2,
    "before, form": 0.2,
    "form, after": 0.3,
    "before, right(form, 2)": 0.5,
    "shape, right(form, 3)": 1.0,
    "shape, right(form, 2)": 1.0,
    "before, shape, right(form, 1)": 1.0,
    "before, shape": 1.0,
    "shape": 1.0,
    "right(form, 0)": 1.0,
}


def _with_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in FEATURE_EXPRS.items())
    )


def _feature_hash_exprs() -> dict[str, float]:
    """Map each feature template's SQL hash expression to its smoothing constant."""
    return {
        f"xxhash64({i}, {template})": alpha
        for i, (template, alpha) in enumerate(FEATURE_TEMPLATES.items())
    }


def is_held_out() -> Column:
    return col("sentence_id") % HOLDOUT_MODULUS == 0


def explode_sentences(sentences: DataFrame) -> DataFrame:
    """Explode tagged sentences into one row per word, with its position, tag and neighbours."""
    arrays = sentences.selectExpr(
        "sentence_id", "tokens.word AS words", "tokens.tag AS tags"
    )
    tokens = explode_with_neighbours(
        arrays, "words", "sentence_id", "tags[place] AS tag"
    )
    return tokens.filter("word IS NOT NULL").selectExpr(
        "sentence_id", "place + 1L AS token_no", "word", "tag", "previous", "next"
    )


def learn_rules(sentences: DataFrame) -> DataFrame:
    """Compute the most frequent tag and its smoothed confidence for each observed feature."""
    stack_args = ", ".join(
        f"{expr}, {alpha}D" for expr, alpha in _feature_hash_exprs().items()
    )
    examples = _with_features(explode_sentences(sentences).filter("tag IS NOT NULL"))
    occurrences = examples.selectExpr(
        "tag", f"stack({len(FEATURE_TEMPLATES)}, {stack_args}) AS (clue, doubt)"
    )
    tag_counts = occurrences.groupBy("clue", "doubt", "tag").count()
    return tag_counts.groupBy("clue").agg(
        F.expr("min(struct(-count, tag)).tag AS tag"),
        F.expr("max(count) / (sum(count) + max(doubt)) AS confidence"),
    )


class ContextTagger:
    """Part-of-speech tagger backed by a rule table matching `RULES_SCHEMA`."""

    def __init__(self, rules: DataFrame):
        self.rules = rules.select(*RULES_SCHEMA.names)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` tag to a DataFrame with `previous`, `word` and `next` columns.

        Runs one lookup join per feature template. If the rule table is small enough, all joins
        reuse a single broadcast.
        """
        joined, candidates = _with_features(df), []
        for i, expr in enumerate(_feature_hash_exprs()):
            rules = self.rules.toDF("clue", f"tag_{i}", f"confidence_{i}")
            joined = join_lookup(
                joined.withColumn("clue", F.expr(expr)), rules, ["clue"], "left"
            )
            candidates.append(f"struct(confidence_{i} AS confidence, tag_{i} AS tag)")
        return joined.selectExpr(
            *df.columns, f"greatest({', '.join(candidates)}).tag AS predicted"
        )

    def tag_lists(self, df: DataFrame) -> DataFrame:
        """Add a `tags` array with one tag per element of the `words` array."""
        tagged = map_words(df, "words", "predicted", self.predict)
        return tagged.withColumnRenamed("predicted", "tags")


def _tokens_in_context(responses: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return cleaned tokens with their `previous` and `next` tokens and occurrence count (`uses`).

    Stop words and sentence punctuation are not counted but still serve as context. Stop words are
    matched against the raw words, so they are removed before punctuation is split off.
    """
    word_arrays = responses.select(text.words("response").alias("items"))
    raw_words = stop_words.drop_rows(explode_with_neighbours(word_arrays, "items"))
    tokenized = (
        raw_words.groupBy("previous", "word", "next")
        .agg(count("*").alias("uses"))
        .select(
            "uses",
            text.tokenize_with_punctuation("word").alias("items"),
            try_element_at(text.tokenize_with_punctuation("previous"), lit(-1)).alias(
                "before_word"
            ),
            try_element_at(text.tokenize_with_punctuation("next"), lit(1)).alias(
                "after_word"
            ),
        )
    )
    tokens = explode_with_neighbours(
        tokenized, "items", "uses", "before_word", "after_word"
    )
    return tokens.filter(~col("word").isin(*text.SENTENCE_PUNCTUATION)).selectExpr(
        "coalesce(previous, before_word) AS previous",
        "word",
        "coalesce(next, after_word) AS next",
        "uses",
    )


def count_word_uses(
    responses: DataFrame, stop_words: StopWords, tagger: ContextTagger
) -> DataFrame:
    """Count how often each cleaned token is tagged as a noun, verb, adjective or other.

    Each distinct trigram is tagged once, regardless of how often it occurs.
    """
    tagged = tagger.predict(_tokens_in_context(responses, stop_words))
    classified = tagged.withColumn(
        "kind", coalesce(word_class(col("predicted")), lit("other"))
    )
    return classified.groupBy("word").agg(
        F.sum("uses").alias("occurrences"),
        *(
            F.expr(f"sum(if(kind = '{k}', uses, 0)) AS as_{k}")
            for k in (*WORD_CLASSES, "other")
        ),
    )
