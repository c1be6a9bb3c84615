"""Tables derived from answers, recipients and genders."""

from pyspark.sql import DataFrame, SparkSession

from voicetally.operators import aggregate
from voicetally.operators.answers import build_gender_profiles, join_answers_to_profiles
from voicetally.operators.legacy_aggregate import build_legacy_groups
from voicetally.operators.word_counts import word_index
from voicetally.plans import aggregates
from voicetally.queries import common
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse


def aggregate_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite and return the aggregate: answers concatenated per group, without stop words."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, *common.BASE_TABLES)
    aggregates.rebuild(warehouse, common.stop_words(inputs))
    return warehouse.aggregate.read_groups()


def aggregate_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge queued answers into the stored aggregate and report the outcome for each group."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, *common.BASE_TABLES)
    stop_words = common.stop_words(inputs)
    aggregates.rebuild(warehouse, stop_words)
    before_merge = warehouse.aggregate.read()
    aggregates.merge_queued(warehouse, inputs["load_payloads"], stop_words)
    return aggregate.describe_merge(before_merge, warehouse.aggregate.read())


def aggregate_rebuild_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Build the aggregate, removing stop words after concatenation to match legacy exports."""
    inputs = Inputs(spark, folder)
    plan = aggregate.plan_parts(inputs["responses"])
    return build_legacy_groups(common.answers(inputs), common.stop_words(inputs), plan)


def answers_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite and return a denormalized table of answers with recipient details and gender."""
    inputs = Inputs(spark, folder)
    detail_cols = ("age", "country", "occupation", "campaign")
    profiles = build_gender_profiles(
        inputs["recipients"], inputs["name_genders"], detail_cols
    )
    enriched = join_answers_to_profiles(inputs["responses"], profiles)
    return Warehouse.trial(inputs).overwrite("enriched_answers", enriched)


def group_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite and return per-group word counts, which can be rolled up for any filter."""
    inputs = Inputs(spark, folder)
    index = word_index(
        common.answers(inputs), common.stop_words(inputs), aggregate.GROUP
    )
    return Warehouse.trial(inputs).overwrite("word_index", index)
