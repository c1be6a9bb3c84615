"""Test language identification by training on labelled texts and evaluating on held-out ones."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_physical_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    passthrough_columns_unchanged,
    table,
    with_passthrough_columns,
    create_docs_df,
)
from voicetally.llm import queries
from voicetally.llm.language_id import LanguageModel


@pytest.fixture(scope="module")
def stored(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


@pytest.fixture(scope="module")
def model(stored) -> LanguageModel:
    return LanguageModel.train(stored, per_language=60, landmarks=40)


def test_held_out_accuracy(spark, corpus, documents):
    languages = {doc["doc_id"]: doc["lang"] for doc in documents}
    rows = collect_rows(queries.document_languages(spark, corpus))
    assert len(rows) == len(documents) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in rows
    )
    assert (
        np.mean(
            [r["lang_pred"] == languages[r["doc_id"]] for r in rows if r["held_out"]]
        )
        > 0.97
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_data = {
        "the cat sat": "en",
        "on the mat": "en",
        "der hund lief": "de",
        "in den wald": "de",
    }
    test_texts = ["The hat", "den Hunden"]

    def compute_kernel(texts) -> np.ndarray:
        def extract_ngrams(text: str) -> set[str]:
            padded = f" {text.lower()} "
            return {padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded))}

        train_ngrams = [*map(extract_ngrams, train_data)]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in map(extract_ngrams, texts)
            ]
        )

    targets = np.array([*train_data.values()])[:, None] == ["de", "en"]
    expected = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel(train_data) + 0.1 * np.eye(4), targets
    )
    train_df = table(
        spark,
        "documents",
        [{"text": t, "lang": lang} for t, lang in train_data.items()],
    )
    model = LanguageModel.train(train_df.union(train_df), ridge=0.1)
    rows = collect_rows(model.identify(create_docs_df(spark, test_texts)))
    assert [row["lang_pred"] for row in rows] == ["en", "de"]
    assert [row["score"] for row in rows] == pytest.approx(
        expected.max(axis=1), abs=0.02
    )


def test_training_is_independent_of_partitioning(stored, model):
    retrained = LanguageModel.train(
        stored.repartition(5), per_language=60, landmarks=40
    )
    assert retrained.languages == model.languages
    assert np.allclose(retrained.weights, model.weights, atol=1e-3)


def test_long_texts_are_not_truncated(spark, model, documents):
    prefix = next(doc["text"] for doc in documents if doc["lang"] == "en")[:60] * 2_000
    suffix = " ".join(doc["text"] for doc in documents if doc["lang"] == "de")
    rows = collect_rows(
        model.identify(create_docs_df(spark, [prefix, prefix + suffix]))
    )
    assert [row["lang_pred"] for row in rows] == ["en", "de"]


def test_handles_edge_case_texts(spark, model):
    docs_df = with_passthrough_columns(
        create_docs_df(spark, [*EDGE_CASE_TEXTS, "12 + 3 = 🙂"]), "score"
    )
    predictions_df = model.identify(docs_df.union(docs_df))
    rows = collect_rows(predictions_df)
    assert len(rows) == 2 * docs_df.count() and passthrough_columns_unchanged(rows)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_filter_keeps_prose_and_drops_unknown_scripts(spark, model, stored):
    assert model.keep_known(stored).count() >= 0.995 * stored.count()
    unknown_df = create_docs_df(
        spark, [None, "1234", "日本語のテキストです", "Это совсем другой язык"]
    )
    assert model.keep_known(unknown_df).isEmpty()


def test_predicts_undetermined_when_trained_without_labels(stored):
    model = LanguageModel.train(stored.withColumn("lang", lit(None).cast("string")))
    assert model.identify(stored).select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]
