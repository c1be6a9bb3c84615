"""Queries for the gender table and the name lookup service's requests and replies."""

from pyspark.sql import DataFrame, SparkSession

from voicetally.operators.genders import (
    make_replay_service,
    parse_replies,
    build_request_batches,
    get_most_likely_genders,
)
from voicetally.operators.recipients import current_names
from voicetally.plans import genders
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse


def gender_request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split distinct recipient names into balanced lookup batches of at most 100."""
    return build_request_batches(current_names(Inputs(spark, folder)["recipients"]))


def gender_replies_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the service's nested replies into typed rows and quarantine malformed replies."""
    inputs = Inputs(spark, folder)
    genders.quarantine_replies(Warehouse.trial(inputs), inputs["gender_replies"])
    return parse_replies(inputs["gender_replies"]).drop("received_at")


def gender_table_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every current name, overwrite the gender table and return it."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients")
    genders.rebuild(warehouse, make_replay_service(inputs["gender_replies"]))
    return warehouse.name_genders.read()


def gender_table_top_up(spark: SparkSession, folder: str) -> DataFrame:
    """Look up only the names without a known gender and report the source of each result."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.trial(inputs, "recipients")
    warehouse.name_genders.replace(get_most_likely_genders(inputs["name_genders"]))
    names = genders.backfill_missing(
        warehouse, make_replay_service(inputs["gender_replies"])
    )
    return names.select("name", "gender", "probability_calibrated", "source")
