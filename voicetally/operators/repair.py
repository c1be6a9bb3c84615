"""Reconcile stored answers with their source pages and repair them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from voicetally.functions.text import fingerprint
from voicetally.operators.joins import join_lookup
from voicetally.schemas import RESPONSES, SURVEY_KEY
from voicetally.scratch import materialize


def mend_answers(
    stored: DataFrame, extracted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all answers after repair, with their `repair` status, and the replaced stored rows.

    An extracted row replaces all stored rows with the same survey, question and response, which
    removes duplicate loads. It keeps their earliest year, since relative times on a page lose
    precision with age, and falls back to their amounts where its own are null. It is `confirmed`
    if it equals one of them and `corrected` otherwise. Surveys that were never loaded are
    `inserted`; all other stored rows are kept as `unverified`.
    """
    answer_key = fingerprint(*SURVEY_KEY, "question", "response")
    row_hash = fingerprint(*RESPONSES.names)
    extracted = materialize(extracted.withColumn("answer", answer_key))
    extracted_keys = (
        extracted.select("answer").distinct().withColumn("is_shown", lit(True))
    )
    keyed = stored.withColumn("answer", answer_key)
    flagged = materialize(join_lookup(keyed, extracted_keys, ["answer"], "left"))
    replaced = flagged.filter("is_shown")

    stored_values = replaced.groupBy("answer").agg(
        struct(
            F.min("year").alias("year"),
            F.max("usdollar").alias("usdollar"),
            F.max("localfx").alias("localfx"),
        ).alias("known")
    )
    amounts = {
        name: coalesce(name, f"known.{name}") for name in ("usdollar", "localfx")
    }
    replacements = (
        join_lookup(extracted, stored_values, ["answer"])
        .withColumns(amounts | {"year": col("known.year")})
        .withColumn("whole_row", row_hash)
    )
    stored_hashes = replaced.select(
        row_hash.alias("whole_row"), lit("confirmed").alias("repair")
    )
    replacements = join_lookup(
        replacements, stored_hashes.distinct(), ["whole_row"], "left"
    )

    inserts = join_lookup(
        extracted, stored.select(*SURVEY_KEY).distinct(), SURVEY_KEY, "anti"
    )
    repaired = (
        flagged.filter("is_shown IS NULL")
        .withColumn("repair", lit("unverified"))
        .unionByName(
            replacements.fillna("corrected", ["repair"]), allowMissingColumns=True
        )
        .unionByName(
            inserts.withColumn("repair", lit("inserted")), allowMissingColumns=True
        )
    )
    return repaired.select(*stored.drop("repair").columns, "repair"), replaced.select(
        *stored.columns
    )
