"""Validate queued JSON payloads against the schema of their target table."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from voicetally import schemas
from voicetally.functions import json_values
from voicetally.operators.joins import join_lookup
from voicetally.schemas import SURVEY_KEY

TARGET_SCHEMAS = {"responses": schemas.RESPONSES, "recipients": schemas.RECIPIENTS}

# A valid payload stores its typed row in the column named after its target; others keep their body.
# If a payload's status changes later, it is logged again with the next `revision`.
VALIDATED_PAYLOADS_SCHEMA = StructType(
    [
        *schemas.LOAD_PAYLOADS,
        *schemas.table_schema(status=schemas.STRING, revision=schemas.BIGINT),
        *schemas.nullable_schema(field=schemas.STRING, **TARGET_SCHEMAS),
    ]
)


@cache
def _typed_rows() -> dict[str, Column]:
    """Cast `record` to a struct for each target schema, with null for values that fail to cast."""
    structs = {}
    for target, schema in TARGET_SCHEMAS.items():
        values = (
            json_values.try_cast_variant(
                col("record")[field.name], field.dataType
            ).alias(field.name)
            for field in schema
        )
        structs[target] = when(col("target") == target, struct(*values))
    return structs


@cache
def _first_invalid_fields() -> dict[str, Column]:
    """Return expressions for the first `missing` required field and the first `mistyped` field."""
    missing, mistyped = [], []
    for target, schema in TARGET_SCHEMAS.items():
        is_target = col("target") == target
        for field in schema:
            is_null_after_cast = is_target & isnull(f"{target}.{field.name}")
            is_missing = json_values.is_missing_or_null(col("record")[field.name])
            mistyped.append(when(is_null_after_cast & ~is_missing, field.name))
            if not field.nullable:
                missing.append(when(is_null_after_cast & is_missing, field.name))
    return {"missing": coalesce(*missing), "mistyped": coalesce(*mistyped)}


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's `status`, its first invalid `field`, and its typed row if it is valid.

    The status is the first match among bad_target, bad_json, missing_field, bad_type and ok.
    """
    status = (
        when(~col("target").isin(*TARGET_SCHEMAS), "bad_target")
        .when(isnull("record"), "bad_json")
        .when(isnotnull("missing"), "missing_field")
        .when(isnotnull("mistyped"), "bad_type")
        .otherwise("ok")
    )
    return (
        json_values.with_parsed_json(payloads, "body")
        .withColumn("record", json_values.members("document"))
        .withColumns(_typed_rows())
        .withColumns(_first_invalid_fields())
        .withColumn("status", status)
        .selectExpr(
            "payload_id",
            "batch_id",
            "target",
            "queued_at",
            "if(status = 'ok', NULL, body) AS body",
            "status",
            "0L AS revision",
            "if(status = 'bad_json', NULL, coalesce(missing, mistyped)) AS field",
            *(
                f"if(status = 'ok', {target}, NULL) AS {target}"
                for target in TARGET_SCHEMAS
            ),
        )
    )


def get_latest_revisions(entries: DataFrame) -> DataFrame:
    """Return the log entries that are not superseded by a later revision in `entries`."""
    superseded = entries.filter("revision > 0").selectExpr(
        "payload_id", "revision - 1 AS revision"
    )
    return (
        entries
        if superseded.isEmpty()
        else entries.join(superseded, superseded.columns, "anti")
    )


def valid_rows(validated: DataFrame, target: str) -> DataFrame:
    """Return the valid typed rows for `target`, with their payload and batch ids."""
    valid_payloads = validated.filter(
        (col("status") == "ok") & (col("target") == target)
    )
    return valid_payloads.select(f"{target}.*", "payload_id", "batch_id")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return quarantine rows for payloads whose status is not ok."""
    return validated.filter("status != 'ok'").selectExpr(
        "'payload' AS source",
        "payload_id AS record_id",
        "queued_at AS received_at",
        "target",
        "status AS reason",
        "field",
        "body",
    )


def batch_outcomes(validated: DataFrame) -> DataFrame:
    """Return each batch's all-or-nothing load outcome and its payload count per target table."""
    is_invalid = "status NOT IN ('ok', 'held_back')"
    return validated.groupBy("batch_id").agg(
        expr(f"""CASE WHEN NOT any(target = 'responses') THEN 'nothing_to_load'
                     WHEN any(target = 'responses' AND {is_invalid}) THEN 'responses_failed'
                     WHEN any(target = 'recipients' AND {is_invalid}) THEN 'recipients_failed'
                     ELSE 'loaded' END AS outcome"""),
        *(
            count_if(col("target") == name).alias(f"{name}_offered")
            for name in TARGET_SCHEMAS
        ),
    )


def validate_batches(incoming: DataFrame, logged: DataFrame) -> DataFrame:
    """Return the log entries for an all-or-nothing load of the validated `incoming` payloads.

    A batch's outcome depends on all its payloads, including those already `logged`. A valid
    payload is held_back if its batch does not load its target table; its body is then its typed
    row as JSON, ready to requeue. A logged payload whose status changes gets a new revision.
    """
    previous = join_lookup(
        get_latest_revisions(logged),
        incoming.select("batch_id").distinct(),
        ["batch_id"],
        "semi",
    )
    batch_payloads = incoming.unionByName(
        previous.withColumn("revision", col("revision") + 1)
    )
    should_load = (
        "outcome = 'loaded' OR (outcome = 'recipients_failed' AND target = 'responses')"
    )
    new_status = expr(
        f"if(status IN ('ok', 'held_back'), if({should_load}, 'ok', 'held_back'), status)"
    )
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        "timeZone": "UTC",
    }
    row_json = coalesce(*(to_json(target, json_options) for target in TARGET_SCHEMAS))
    body = when(new_status == "held_back", row_json).when(
        new_status != "ok", col("body")
    )
    return (
        join_lookup(batch_payloads, batch_outcomes(batch_payloads), ["batch_id"])
        .filter((col("revision") == 0) | (new_status != col("status")))
        .withColumns({"status": new_status, "body": body})
        .select(*incoming.columns)
    )


def deduplicate_new_surveys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming answers for surveys not yet stored, keeping each survey's earliest batch."""
    earliest_batches = incoming.groupBy(*SURVEY_KEY).agg(
        F.min("batch_id").alias("batch_id")
    )
    new_surveys = earliest_batches.join(
        stored.select(*SURVEY_KEY).distinct(), SURVEY_KEY, "anti"
    )
    return join_lookup(incoming, new_surveys, [*SURVEY_KEY, "batch_id"], "semi")


def describe_survey_merge(
    incoming: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Report each incoming survey's inserted batch and its inserted, ignored and stored row counts."""
    incoming_counts = incoming.groupBy(*SURVEY_KEY).agg(
        F.min("batch_id").alias("first_batch"), count("*").alias("offered")
    )
    before_counts = before.groupBy(*SURVEY_KEY).agg(count("*").alias("earlier"))
    after_counts = after.groupBy(*SURVEY_KEY).agg(count("*").alias("stored"))
    counts = (
        incoming_counts.join(before_counts, SURVEY_KEY, "left")
        .join(after_counts, SURVEY_KEY, "left")
        .fillna(0)
    )
    return counts.selectExpr(
        *SURVEY_KEY,
        "if(stored > earlier, first_batch, NULL) AS batch_id",
        "stored - earlier AS inserted",
        "offered - (stored - earlier) AS ignored",
        "stored",
    )
