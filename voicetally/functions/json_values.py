"""Strict JSON parsing.

`from_json` coerces numbers to strings and accepts trailing text, so it cannot distinguish valid
records from malformed ones. Parsing to VARIANT preserves each value's JSON type.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

INTEGER_PATTERN = r"\A-?[0-9]+\z"
UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z\z"
)


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Add `document`: `json_col` parsed as a VARIANT, or null unless it is exactly one JSON value.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array ending with a random sentinel, which must be parsed as the second element.
    """
    sentinel = uuid.uuid4().hex
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{sentinel}"]')))
    is_single_value = try_variant_get("wrapped", "$[1]", "string") == sentinel
    document = when(is_single_value, try_variant_get("wrapped", "$[0]", "variant"))
    return (
        df.withColumn("wrapped", wrapped)
        .withColumn("document", document)
        .drop("wrapped")
    )


def members(value: Column | str) -> Column:
    """Convert a VARIANT to a map of field name to VARIANT, or null if it is not a JSON object."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_missing_or_null(value: Column) -> Column:
    """Return whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT to `data_type`, returning null if it is missing or incompatible.

    The only coercions allowed are integer strings to bigint and ISO 8601 strings to timestamp.
    """
    json_type = schema_of_variant(value)
    text = value.try_cast("string")
    match data_type.simpleString():
        case "bigint":
            is_compatible = json_type.isin("BIGINT", "STRING") & text.rlike(
                INTEGER_PATTERN
            )
        case "double":
            is_compatible = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        case "timestamp":
            is_compatible = text.rlike(UTC_TIMESTAMP_PATTERN)
        case "string" | "boolean" as type_name:
            is_compatible = json_type == type_name.upper()
        case unsupported_type:
            raise ValueError(f"JSON members cannot be read as {unsupported_type}")
    return when(is_compatible, value.try_cast(data_type))
