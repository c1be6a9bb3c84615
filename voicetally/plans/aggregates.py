"""Keep the aggregate table in sync with the responses table."""

import logging

from pyspark.sql import DataFrame

from voicetally.operators import aggregate
from voicetally.operators.answers import build_gender_profiles, join_answers_to_profiles
from voicetally.operators.legacy_aggregate import build_legacy_chunks
from voicetally.operators.stop_words import StopWords
from voicetally.plans import loads
from voicetally.sources.inputs import spread
from voicetally.sources.tables import TableReplacedError
from voicetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def read_stored_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the campaign and gender of the recipients in the warehouse."""
    return build_gender_profiles(
        warehouse.recipients.read(), warehouse.name_genders.read()
    )


def aggregate_parts(
    responses: DataFrame,
    profiles: DataFrame,
    stop_words: StopWords,
    part_bytes: int = aggregate.PART_BYTES,
) -> DataFrame:
    """Build the aggregate table rows for `responses`."""
    answers = join_answers_to_profiles(spread(responses), profiles)
    return aggregate.build_parts(
        answers, stop_words, aggregate.plan_parts(responses, part_bytes)
    )


def rebuild(warehouse: Warehouse, stop_words: StopWords) -> None:
    """Overwrite the aggregate from the stored answers, recipients and genders."""
    responses, write_id = warehouse.responses.read_marked()
    parts = aggregate_parts(responses, read_stored_profiles(warehouse), stop_words)
    logger.info("aggregate: %d rows", warehouse.aggregate.replace(parts, write_id))


def rebuild_legacy(warehouse: Warehouse, stop_words: StopWords) -> DataFrame:
    """Overwrite and return the legacy export aggregate, in chunks of bounded size."""
    responses = warehouse.responses.read()
    answers = join_answers_to_profiles(
        spread(responses), read_stored_profiles(warehouse)
    )
    chunks = build_legacy_chunks(answers, stop_words, aggregate.plan_parts(responses))
    return warehouse.overwrite("legacy_aggregate", chunks)


def refresh_incrementally(
    warehouse: Warehouse, stop_words: StopWords, profiles: DataFrame | None = None
) -> None:
    """Merge the answers appended since the last rebuild or merge into the aggregate.

    Falls back to a full rebuild if stored answers have since been updated or deleted. Frequent
    callers can pass the result of `read_stored_profiles` as `profiles` to avoid recomputing it.
    """
    try:
        responses, write_id = warehouse.responses.read_new(warehouse.aggregate)
    except TableReplacedError:
        rebuild(warehouse, stop_words)
        return
    if not warehouse.aggregate.has(write_id):
        profiles = read_stored_profiles(warehouse) if profiles is None else profiles
        parts = aggregate_parts(responses, profiles, stop_words)
        logger.info(
            "aggregate: %d rows added", warehouse.aggregate.merge(parts, write_id)
        )


def merge_queued(
    warehouse: Warehouse, queued: DataFrame, stop_words: StopWords
) -> None:
    """Load queued answers and merge them into the aggregate, applying each payload exactly once."""
    loads.load(warehouse, queued, "responses")
    refresh_incrementally(warehouse, stop_words)
