"""Sentiment classification for answers, trained on manual ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    transform,
)

from voicetally.functions import text
from voicetally.models.classifier import Classifier

SENTIMENTS = ("positive", "neutral", "negative")
# Ratings whose id is divisible by this are held out as the test set.
HOLDOUT_MODULUS = 5
REGULARIZATION = 4.0
# Matches a negation and the rest of its clause. The lookahead for "n" speeds up the search.
NEGATION_PATTERN = (
    rf"(?=n)(?:\b(?:no|not|never)|n['’]t)\b[^{text.SENTENCE_PUNCTUATION}]*"
)


def features(response_col: str = "response") -> Column:
    """Extract lowercased tokens, prefixing those in a negated clause such as "not at all happy"."""
    lowercased = lower(response_col)
    non_negated = text.tokens(regexp_replace(lowercased, NEGATION_PATTERN, ""))
    negated = text.tokens(array_join(text.find_all(lowercased, NEGATION_PATTERN), " "))
    return concat(
        non_negated, transform(negated, lambda token: concat(lit("not "), token))
    )


def is_held_out() -> Column:
    return col("rating_id") % HOLDOUT_MODULUS == 0


def train(rated_answers: DataFrame, path: str) -> Classifier:
    """Fit the model on the rated answers that are not held out and save it under `path`."""
    examples = rated_answers.filter(~is_held_out() & col("sentiment").isin(*SENTIMENTS))
    return Classifier.train(examples, features(), "sentiment", REGULARIZATION, path)


def score(answers: DataFrame, model: Classifier) -> DataFrame:
    """Add the `predicted` sentiment of each `response` (null if there was no training data)."""
    return model.predict(answers, features()).drop("probabilities")


def accuracy_per_label(scored: DataFrame) -> dict[str, float]:
    """Return each sentiment's recall: the fraction of its rated answers predicted correctly."""
    rated = scored.filter(col("sentiment").isin(*SENTIMENTS))
    recall = expr("avg(int(sentiment <=> predicted))")
    return dict(rated.groupBy("sentiment").agg(recall).collect())


def summarize(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute label counts and net sentiment per group, treating null predictions as neutral."""
    label = coalesce("predicted", lit("neutral"))
    counts = scored.groupBy(*group_cols).agg(
        count("*").alias("answers"),
        *(count_if(label == s).alias(s) for s in SENTIMENTS),
    )
    return counts.withColumn("net_sentiment", expr("(positive - negative) / answers"))
