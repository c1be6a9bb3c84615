"""A classifier over arrays of string features, shared by the sentiment and name-gender models."""

import json
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    avg,
    col,
    get,
    lit,
    map_from_arrays,
)

from voicetally.scratch import materialize
from voicetally.sources.files import HadoopFileSystem

# Feature hashing fixes the size of the model sent to each task, regardless of the training set.
NUM_FEATURES = 2**15
# Convergence tolerance: training stops once the relative improvement in loss falls below this.
TOLERANCE = 1e-4
# Written last, so it also serves as the commit marker for a saved model.
METADATA_FILE = "classifier.json"


def _hash_features(df: DataFrame, features: Column) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=NUM_FEATURES, binary=True)
    hashing_tf.setInputCol("named").setOutputCol("features")
    return hashing_tf.transform(df.withColumn("named", features)).drop("named")


@dataclass(frozen=True)
class Classifier:
    """Logistic regression classifier. `model` is None if there are fewer than two labels to fit."""

    labels: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        features: Column,
        label_col: str,
        l2_penalty: float,
        path: str,
    ) -> "Classifier":
        """Train a model to predict `label_col`, save it under `path`, and return it reloaded.

        `label_col` must have low cardinality. `l2_penalty` is relative to the summed loss, so its
        effect decreases as the training set grows.
        """
        spark = examples.sparkSession
        label_counts = dict(examples.groupBy(label_col).count().collect())
        labels = sorted(label_counts)
        model_dir = uuid.uuid4().hex if len(labels) > 1 else None
        if model_dir:
            index = array_position(lit(labels), col(label_col)) - 1.0
            train_df = _hash_features(examples, features).select(
                "features", index.alias("label")
            )
            estimator = LogisticRegression(
                tol=TOLERANCE, maxIter=2**31 - 1, standardization=False
            )
            estimator.setRegParam(l2_penalty / sum(label_counts.values()))
            estimator.fit(materialize(train_df)).save(f"{path}/{model_dir}")
        metadata_json = json.dumps({"labels": labels, "folder": model_dir})
        HadoopFileSystem(spark, path).publish_text(
            f"{path}/{METADATA_FILE}", metadata_json
        )
        return cls.load(spark, path)

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return HadoopFileSystem(spark, path).exists(f"{path}/{METADATA_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        metadata = json.loads(
            HadoopFileSystem(spark, path).read_text(f"{path}/{METADATA_FILE}")
        )
        model_dir = metadata["folder"]
        model = (
            LogisticRegressionModel.load(f"{path}/{model_dir}") if model_dir else None
        )
        return cls(metadata["labels"], model)

    def predict(self, df: DataFrame, features: Column) -> DataFrame:
        """Add the `predicted` label and a `probabilities` map keyed by label, without a shuffle."""
        labels = lit(self.labels).cast("array<string>")
        if self.model:
            scored = self.model.transform(_hash_features(df, features))
            index = col("prediction").cast("int")
            probs = vector_to_array(col("probability"))
        else:
            scored = df
            index = lit(0)
            probs = array_repeat(lit(1.0), len(self.labels))
        return scored.select(
            *df.columns,
            get(labels, index).alias("predicted"),
            map_from_arrays(labels, probs).alias("probabilities"),
        )


def accuracy(df: DataFrame, label_col: str) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if no rows are labelled."""
    return df.agg(avg((col(label_col) == col("predicted")).cast("double"))).first()[0]
