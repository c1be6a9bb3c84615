"""Predict gender from a name's spelling, as a fallback when lookup service credits run out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    left,
    lit,
    lower,
    md5,
    right,
    when,
)

from voicetally.functions import text
from voicetally.models.classifier import Classifier

# Labelled names whose MD5 hash starts with one of these digits are held out as the test set.
TEST_SPLIT_DIGITS = ("0", "1", "2")
REGULARIZATION = 2.0


def features() -> Column:
    """Extract the name's suffixes of one to four characters and its two-character prefix."""
    name = array_join(text.words(lower("name")), " ")
    suffixes = (concat(lit("-"), right(name, lit(length))) for length in range(1, 5))
    return array(*suffixes, concat(left(name, lit(2)), lit("-")))


def label_names(name_genders: DataFrame, recipients: DataFrame) -> DataFrame:
    """Assign each distinct name in either table a `split`, and a `label` if its genders agree."""
    label_expr = "if(gender IN ('female', 'male'), gender, NULL) AS label"
    lookup_labels = name_genders.selectExpr("name", label_expr)
    names = lookup_labels.unionByName(
        recipients.select("name"), allowMissingColumns=True
    )
    consensus = expr("if(min(label) = max(label), min(label), NULL) AS label")
    split = (
        when(isnull("label"), "unlabelled")
        .when(md5("name").substr(1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    return (
        names.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(consensus)
        .withColumn("split", split)
    )


def train(names: DataFrame, path: str) -> Classifier:
    """Fit the model on the train split and save it under `path`."""
    return Classifier.train(
        names.filter("split = 'train'"), features(), "label", REGULARIZATION, path
    )


def predict(names: DataFrame, model: Classifier) -> DataFrame:
    """Add the `predicted` gender and `female_probability` (0.5 if there was no training data)."""
    female_prob = coalesce(
        col("probabilities")["female"], lit(0.0 if model.labels else 0.5)
    )
    return model.predict(names, features()).select(
        *names.columns,
        when(female_prob >= 0.5, "female").otherwise("male").alias("predicted"),
        female_prob.alias("female_probability"),
    )
