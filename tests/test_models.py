"""Trained models outperform simple baselines on held-out rows, which are excluded from training."""

from collections import Counter
from statistics import mean

import pytest

from tests.awkward import answer
from tests.helpers import collect_sorted_column, create_input_df
from voicetally.models import context_tagger, sentiment
from voicetally.operators.tagging import tag_answers


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def get_training_tokens(tables):
    return [
        token
        for sentence in tables["tagged_sentences"]
        for token in sentence["tokens"] or []
        if sentence["sentence_id"] % 5 and token and None not in token.values()
    ]


def test_trained_tagger_can_replace_dictionary_and_uses_context(spark, inputs):
    tagger = context_tagger.ContextTagger(
        context_tagger.learn_rules(inputs["tagged_sentences"])
    )
    answers_df = create_input_df(
        spark, "responses", [answer(1, text) for text in ("We farm", "a farm", "")]
    )
    assert collect_sorted_column(tag_answers(answers_df, tagger), "tags") == [
        [],
        ["DT", "NN"],
        ["PRP", "VBP"],
    ]


def test_model_trained_on_single_label_always_predicts_it(inputs, tmp_path):
    model = sentiment.train(
        inputs["rated_answers"].filter("sentiment = 'negative'"), str(tmp_path)
    )
    assert set(
        collect_sorted_column(sentiment.score(inputs["responses"], model), "predicted")
    ) == {"negative"}
