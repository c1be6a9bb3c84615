"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, of all lengths up to
`MAX_NGRAM_LENGTH`, that two texts share, normalised so that self-similarity is 1.
Nyströ's method approximates the solution using the kernel against a few landmark texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    shiftrightunsigned,
    when,
    xxhash64,
)

from voicetally.llm.columns import with_derived_columns
from voicetally.llm.matrices import iter_chunks, sum_over_batches
from voicetally.llm.words import LETTER_PATTERN
from voicetally.operators.ranking import top_per_group
from voicetally.scratch import interim_tables

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into 2 ** FEATURE_HASH_BITS features, so every text has a fixed-size vector.
FEATURE_HASH_BITS = 16
TEXT_BATCH_SIZE = 32

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def gram_presence(texts: pa.Array) -> np.ndarray:
    """Return n-gram presence [text, feature] for each full, lowercased text. Nulls are all false."""
    presence = np.zeros((len(texts), 2**FEATURE_HASH_BITS), bool)
    for row, text in zip(presence, texts.to_pylist(), strict=True):
        if text is not None:
            code_points = np.frombuffer(
                f" {text.lower()} ".encode("utf-32-le"), np.uint32
            )
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                row[(hashes >> 32 - FEATURE_HASH_BITS).astype(np.intp)] = True
    return presence


def _normalization_factors(presence: np.ndarray) -> np.ndarray:
    """Return the factor that scales each text's presence vector to unit L2 norm."""
    ngram_counts = np.fromiter(map(np.count_nonzero, presence), np.float32)
    return 1 / np.sqrt(ngram_counts.clip(1))[:, None]


def _project_features(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Multiply the normalised presence vectors by `projection` [feature, output] in small batches."""
    feature_batches = map(gram_presence, iter_chunks(texts, TEXT_BATCH_SIZE))
    return np.vstack(
        [
            batch.astype(np.float32) @ projection * _normalization_factors(batch)
            for batch in feature_batches
        ]
    )


def _null_if_no_letters(text: str) -> Column:
    """Return the text as valid UTF-8 if it contains a letter, otherwise null."""
    return when(col(text).rlike(LETTER_PATTERN), make_valid_utf8(text))


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest classifier with one regression per language.

    A text's outputs are (text @ landmarks) @ coefficients. `weights` [feature, language]
    precomputes landmarks @ coefficients, which gives the same outputs at a fraction of the cost.
    """

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        per_language: int = 1_000,
        landmarks: int = 256,
        ridge: float = 0.01,
        text: str = "text",
        language: str = "lang",
    ) -> "LanguageModel":
        """Train on up to `per_language` distinct texts per language, sampled by hash.

        `landmarks` is split evenly across languages, so there must be at least one per language.
        Rows with a null language or no letters are skipped. Duplicate rows count once.
        """
        spark = labelled.sparkSession
        examples = (
            labelled.select(language, _null_if_no_letters(text))
            .toDF("lang", "text")
            .dropna()
        )
        text_counts = examples.groupBy("lang").agg(approx_count_distinct("text"))
        text_counts = dict(text_counts.limit(landmarks + 1).collect())
        if len(text_counts) > landmarks:
            raise ValueError(
                f"{landmarks} landmarks are fewer than there are languages"
            )
        if not text_counts:
            return cls([UNDETERMINED], np.zeros((2**FEATURE_HASH_BITS, 1), np.float32))

        languages = sorted(text_counts)
        with interim_tables(spark) as store:
            sample = store(_sample_per_language(examples, text_counts, per_language))
            packed = _collect_packed_features(
                sample.filter(col("number") <= landmarks // len(text_counts))
            )
            num_landmarks = len(packed)

            def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
                kernel = _project_features(
                    batch["text"], _unpack_features(packed)
                ).astype(np.float64)
                targets = np.asarray(batch["lang"])[:, None] == np.array(
                    languages, object
                )
                return kernel.T @ np.hstack([kernel, targets])

            num_partitions = min(
                spark.sparkContext.defaultParallelism, 2 * len(languages)
            )
            repartitioned = sample.repartition(num_partitions)
            sums = sum_over_batches(
                repartitioned,
                build_normal_equations,
                (num_landmarks, num_landmarks + len(languages)),
            )

        landmark_features = _unpack_features(packed)
        # Diagonal jitter keeps the system non-singular when two landmarks are near-identical.
        penalty = ridge * (
            landmark_features.T @ landmark_features + 1e-4 * np.eye(num_landmarks)
        )
        coefficients = np.linalg.solve(
            sums[:, :num_landmarks] + penalty, sums[:, num_landmarks:]
        )
        return cls(languages, landmark_features @ coefficients.astype(np.float32))

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred` and `score` based only on each row's full text, without a shuffle.

        The score is the highest regression output, clipped to [0, 1]: near 1 for a typical text,
        lower for a short or mixed one, and near 0 for an unknown script. Ties go to the language
        that sorts first. Null texts and texts without letters get `und` with score 0, as does every
        text if the training set was empty. Duplicate rows are preserved.
        """
        return with_derived_columns(
            docs,
            self._guess(text),
            lambda prediction: {
                name: prediction[name] for name in ("lang_pred", "score")
            },
        )

    def keep_known(
        self, docs: DataFrame, min_score: float = 0.15, text: str = "text"
    ) -> DataFrame:
        """Filter to rows whose `identify` score exceeds `min_score`, leaving them unchanged."""
        return docs.filter(self._guess(text)["score"] > min_score)

    def _guess(self, text: str) -> Column:
        languages, weights = self.languages, self.weights

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            outputs = _project_features(texts, weights)
            label_indices = np.where(
                texts.is_valid(), outputs.argmax(axis=1), len(languages)
            )
            labels = pa.array([*languages, UNDETERMINED]).take(label_indices)
            scores = outputs.max(axis=1).clip(0, 1).astype(np.float64)
            return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

        return predict_language(_null_if_no_letters(text))


def _sample_per_language(
    examples: DataFrame, text_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample each language's first texts in hash order, with a 1-based rank in `number`."""
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / float(2**53)
    # Prefilter with a safety margin so that little more than the final sample is shuffled.
    fractions = map_from_arrays(
        lit([*text_counts]),
        lit([(1.5 * per_language + 30) / count for count in text_counts.values()]),
    )
    candidates = examples.filter(uniform_hash < fractions[col("lang")]).distinct()
    return top_per_group(candidates, [uniform_hash], "number", ["lang"], per_language)


def _collect_packed_features(landmarks: DataFrame) -> np.ndarray:
    """Collect the landmarks' bit-packed presence vectors. Their texts stay on the executors."""

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.packbits(gram_presence(batch["text"]), axis=1)
            yield pa.record_batch({"bits": [row.tobytes() for row in bits]})

    packed_rows = sorted(
        row.bits for row in landmarks.mapInArrow(pack_features, "bits binary").collect()
    )
    return np.stack([np.frombuffer(bits, np.uint8) for bits in packed_rows])


def _unpack_features(packed: np.ndarray) -> np.ndarray:
    """Unpack and normalise the landmarks' presence vectors into a [feature, landmark] matrix."""
    presence = np.unpackbits(packed, axis=1)
    return (presence * _normalization_factors(presence)).T
