"""Streaming jobs for answers. Aggregates are stored in tables, so late data is never dropped."""

from pyspark.sql import DataFrame

from voicetally import schemas
from voicetally.models import sentiment
from voicetally.models.classifier import Classifier
from voicetally.operators.joins import sum_by
from voicetally.operators.stop_words import StopWords
from voicetally.operators.tagging import DictionaryTagger
from voicetally.operators.word_counts import count_word_classes
from voicetally.plans import aggregates
from voicetally.schemas import BIGINT, STRING, table_schema
from voicetally.scratch import materialize
from voicetally.sources.tables import WriteId
from voicetally.sources.warehouse import Warehouse
from voicetally.streaming.runner import StreamJob

WORD_CLASS_COUNTS = table_schema(
    year=BIGINT, word_class=STRING, word=STRING, occurrences=BIGINT
)
SCORED_ANSWERS = table_schema(
    response_id=STRING,
    recipient_id=BIGINT,
    payment=BIGINT,
    question=STRING,
    sentiment=STRING,
    optional=("sentiment",),
)


def build_aggregate_refresh_job(
    warehouse: Warehouse, stop_words: StopWords
) -> StreamJob:
    """Build a job that appends incoming answers and merges them into the aggregate.

    Uses a snapshot of recipients and genders taken when the job is built.
    """
    profiles = materialize(aggregates.read_stored_profiles(warehouse))

    def write_batch(responses: DataFrame, write_id: WriteId) -> None:
        warehouse.responses.append(responses, write_id)
        aggregates.refresh_incrementally(warehouse, stop_words, profiles)

    return StreamJob(schemas.RESPONSES, write_batch, warehouse.aggregate.read_groups)


def word_class_counts(
    warehouse: Warehouse, stop_words: StopWords, tagger: DictionaryTagger
) -> StreamJob:
    """Build a job that maintains running counts of nouns, verbs and adjectives per survey year."""
    counts_table = warehouse.keyed_table(
        "live/word_class_counts",
        WORD_CLASS_COUNTS,
        fold=lambda df: sum_by(df, "year", "word_class", "word"),
    )

    def write_batch(responses: DataFrame, write_id: WriteId) -> None:
        counts_table.merge(
            count_word_classes(responses, stop_words, tagger, ["year"]), write_id
        )

    return StreamJob(schemas.RESPONSES, write_batch, counts_table.read)


def build_sentiment_scoring_job(warehouse: Warehouse, model: Classifier) -> StreamJob:
    """Build a job that scores each incoming answer with a sentiment model."""
    scored_table = warehouse.table("live/scored_answers", SCORED_ANSWERS)

    def write_batch(responses: DataFrame, write_id: WriteId) -> None:
        predictions = sentiment.score(responses, model).withColumnRenamed(
            "predicted", "sentiment"
        )
        scored_table.append(predictions, write_id)

    return StreamJob(schemas.RESPONSES, write_batch, scored_table.read)
