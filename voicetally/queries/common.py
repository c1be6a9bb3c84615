"""Views of the input tables shared across queries."""

from pyspark.sql import DataFrame

from voicetally.models import sentiment
from voicetally.models.classifier import Classifier
from voicetally.operators.answers import build_gender_profiles, join_answers_to_profiles
from voicetally.operators.stop_words import StopWords
from voicetally.operators.tagging import DictionaryTagger
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse

BASE_TABLES = ("recipients", "responses", "name_genders")


def stop_words(inputs: Inputs) -> StopWords:
    return StopWords(inputs["stop_words"])


def build_tagger(inputs: Inputs) -> DictionaryTagger:
    return DictionaryTagger(inputs["word_tags"])


def load_or_train_sentiment_model(inputs: Inputs, warehouse: Warehouse) -> Classifier:
    """Load the warehouse's sentiment model, or train one on the rated answers if none exists."""
    path = warehouse.folder("models/sentiment")
    if Classifier.is_stored(inputs.spark, path):
        return Classifier.load(inputs.spark, path)
    return sentiment.train(inputs["rated_answers"], path)


def profiles(inputs: Inputs) -> DataFrame:
    return build_gender_profiles(inputs["recipients"], inputs["name_genders"])


def answers(inputs: Inputs) -> DataFrame:
    """Return answers joined with recipient campaign and gender, for text processing."""
    return join_answers_to_profiles(inputs.spread("responses"), profiles(inputs))
