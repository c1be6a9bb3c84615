"""Audit reports on warehouse contents, duplicates and missing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
)

from voicetally.functions.page_values import LAST_PAYMENT, survey_id
from voicetally.operators.answers import with_recipient_details
from voicetally.operators.joins import join_lookup
from voicetally.operators.recipients import current_rows
from voicetally.operators.selections import AMOUNT_CAP
from voicetally.scratch import materialize


def loaded_surveys(responses: DataFrame) -> DataFrame:
    """Return the distinct surveys that have stored answers."""
    surveys = responses.select("recipient_id", "payment").distinct()
    return surveys.select(survey_id("recipient_id", "payment").alias("survey_id"), "*")


def find_duplicate_response_ids(responses: DataFrame) -> DataFrame:
    """Find duplicate ids and their cause: a reload, the same text for two questions, or both.

    Most ids are unique, so they are filtered out by id alone before any text is compared.
    """
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().filter("count > 1").drop("count")
    )
    duplicate_rows = join_lookup(responses, duplicate_ids, ["response_id"], "semi")
    row_counts = duplicate_rows.groupBy(*responses.columns).count()
    id_counts = row_counts.groupBy("response_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        count_distinct("question").alias("questions"),
    )
    cause = expr(
        "CASE questions WHEN 1 THEN 'reloaded' WHEN row_count THEN 'shared_text' ELSE 'both' END"
    )
    return id_counts.withColumn("cause", cause)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Count quarantined records per failure type, with the first and last received timestamps."""
    return quarantine.groupBy("source", "target", "reason", "field").agg(
        count("*").alias("records"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def payment_gaps(responses: DataFrame) -> DataFrame:
    """The recipients whose stored surveys skip a payment number, with the numbers they skip."""
    per_recipient = (
        responses.filter(col("payment").between(0, LAST_PAYMENT))
        .groupBy("recipient_id")
        .agg(
            F.max("payment").alias("last_payment"),
            collect_set("payment").alias("stored"),
        )
    )
    return per_recipient.filter("size(stored) <= last_payment").selectExpr(
        "recipient_id",
        "last_payment",
        "bigint(size(stored)) AS surveys",
        "array_except(sequence(0L, last_payment), stored) AS missing",
    )


def transfer_summary(responses: DataFrame, recipients: DataFrame) -> DataFrame:
    """Aggregate recipients, deduplicated transfers and dollars per campaign and year."""
    transfers = (
        responses.filter("payment > 0")
        .groupBy("recipient_id", "payment")
        .agg(F.min("year").alias("year"), F.max("usdollar").alias("amount"))
    )
    return (
        with_recipient_details(transfers, recipients, "campaign", how="left")
        .groupBy("campaign", "year")
        .agg(
            count_distinct("recipient_id").alias("recipients"),
            count("*").alias("transfers"),
            count_if(isnull("amount")).alias("unknown_amounts"),
            coalesce(F.sum("amount"), lit(0)).alias("usd_total"),
        )
    )


def join_losses(
    responses: DataFrame, recipients: DataFrame, name_genders: DataFrame
) -> DataFrame:
    """Count, per campaign, the answers shown on the dashboard and those excluded, by reason."""
    amount_status = expr(f"""CASE WHEN usdollar IS NULL THEN 'no_amount'
                 WHEN usdollar >= {AMOUNT_CAP} THEN 'over_cap' ELSE 'shown' END""")
    counts = responses.groupBy("recipient_id", amount_status.alias("by_amount")).count()
    names_with_gender = (
        name_genders.filter("gender IS NOT NULL")
        .selectExpr("name", "true AS known")
        .distinct()
    )
    profiles = join_lookup(
        current_rows(recipients, "name", "campaign"),
        names_with_gender,
        ["name"],
        "left",
    )
    outcome = expr("""CASE WHEN campaign IS NULL THEN 'no_recipient'
                WHEN known IS NULL THEN 'no_gender' ELSE by_amount END""")
    return (
        join_lookup(counts, profiles, ["recipient_id"], "left")
        .groupBy("campaign", outcome.alias("fate"))
        .agg(
            F.sum("count").alias("answers"),
            count_distinct("recipient_id").alias("recipients"),
        )
    )
