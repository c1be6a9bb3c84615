"""Audit reports on the stored answers."""

from pyspark.sql import DataFrame, SparkSession

from voicetally.operators import estimates, warehouse_audits
from voicetally.operators.wordings import cluster_questions
from voicetally.sources.inputs import Inputs


def loaded_survey_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the surveys that are already loaded and are therefore skipped during ingest."""
    return warehouse_audits.loaded_surveys(Inputs(spark, folder)["responses"])


def response_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate response ids caused by reloads or identical answers to different questions."""
    return warehouse_audits.find_duplicate_response_ids(
        Inputs(spark, folder)["responses"]
    )


def payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The recipients whose stored surveys skip a payment number."""
    return warehouse_audits.payment_gaps(Inputs(spark, folder)["responses"])


def campaign_transfer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize recipients, transfers and USD totals per campaign and year."""
    inputs = Inputs(spark, folder)
    return warehouse_audits.transfer_summary(inputs["responses"], inputs["recipients"])


def aggregate_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answers and recipients excluded from the dashboard, by campaign and reason."""
    inputs = Inputs(spark, folder)
    return warehouse_audits.join_losses(
        inputs["responses"], inputs["recipients"], inputs["name_genders"]
    )


def approx_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct recipient and word counts per campaign and question."""
    inputs = Inputs(spark, folder)
    return estimates.estimate_group_sizes(
        inputs.spread("responses"), inputs["recipients"]
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transfer amount quantiles per campaign, for choosing amount filter ranges."""
    inputs = Inputs(spark, folder)
    return estimates.estimate_amount_quantiles(
        inputs["responses"], inputs["recipients"]
    )


def question_wording_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wording variants of each question so that a filter can list it only once."""
    return cluster_questions(Inputs(spark, folder)["responses"])
