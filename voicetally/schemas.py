"""Schema definitions for the input and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def table_schema(optional: tuple[str, ...] = (), **columns: DataType) -> StructType:
    """Build a schema whose columns are non-nullable unless listed in `optional`."""
    return StructType(
        [StructField(name, dtype, name in optional) for name, dtype in columns.items()]
    )


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return table_schema(tuple(columns), **columns)


RAW_PAGES = table_schema(
    rid=BIGINT, fetched_at=TIMESTAMP, html=STRING, optional=("html",)
)

CRAWL_RANGES = table_schema(
    range_id=BIGINT, start_rid=BIGINT, final_rid=BIGINT, step=BIGINT, batch_size=BIGINT
)

LOAD_PAYLOADS = table_schema(
    payload_id=BIGINT,
    batch_id=BIGINT,
    target=STRING,
    queued_at=TIMESTAMP,
    body=STRING,
    optional=("body",),
)

RECIPIENTS = table_schema(
    recipient_id=BIGINT,
    name=STRING,
    age=BIGINT,
    country=STRING,
    occupation=STRING,
    completed=BOOLEAN,
    campaign=STRING,
    last_updated=TIMESTAMP,
    optional=("age", "occupation"),
)

RESPONSES = table_schema(
    response_id=STRING,
    recipient_id=BIGINT,
    year=BIGINT,
    payment=BIGINT,
    usdollar=BIGINT,
    localfx=BIGINT,
    question=STRING,
    response=STRING,
    optional=("usdollar", "localfx"),
)

# Composite key that identifies a survey in the responses table.
SURVEY_KEY = ["recipient_id", "payment"]

NAME_GENDERS = nullable_schema(
    name=STRING,
    gender=STRING,
    gender_scale=DOUBLE,
    score=DOUBLE,
    probability_calibrated=DOUBLE,
)

GENDER_REPLIES = table_schema(
    reply_id=BIGINT, received_at=TIMESTAMP, body=STRING, optional=("body",)
)

DASHBOARD_REQUESTS = table_schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    kind=STRING,
    genders=STRING_ARRAY,
    questions=STRING_ARRAY,
    campaigns=STRING_ARRAY,
    min_amount=BIGINT,
    max_amount=BIGINT,
    max_words=BIGINT,
    max_font=BIGINT,
    random_state=BIGINT,
    optional=("max_words", "max_font", "random_state"),
)

CLASS_ALIASES = table_schema(alias=STRING, standard=STRING)

STOP_WORDS = table_schema(word=STRING, origin=STRING)

WORD_TAGS = table_schema(word=STRING, tag=STRING, weight=BIGINT)

TAGGED_SENTENCES = table_schema(
    sentence_id=BIGINT,
    tokens=ArrayType(nullable_schema(word=STRING, tag=STRING)),
    optional=("tokens",),
)

RATED_ANSWERS = table_schema(
    rating_id=BIGINT, response=STRING, sentiment=STRING, optional=("sentiment",)
)

# A group's text is stored in one row, or split across size-limited rows flagged as `partial`.
AGGREGATE_PARTS = table_schema(
    gender=STRING,
    campaign=STRING,
    payment=BIGINT,
    usdollar=BIGINT,
    question=STRING,
    agg_response=STRING,
    answers=BIGINT,
    words=BIGINT,
    partial=BOOLEAN,
    optional=("usdollar",),
)

# `source` is "payload", "page" or "reply"; `record_id` is the `payload_id`, `rid` or `reply_id`.
QUARANTINE = table_schema(
    source=STRING,
    record_id=BIGINT,
    received_at=TIMESTAMP,
    target=STRING,
    reason=STRING,
    field=STRING,
    body=STRING,
    optional=("field", "body"),
)

# Lineage columns stored with each loaded row to trace it to its source payload or page fetch.
PROVENANCE = nullable_schema(payload_id=BIGINT, batch_id=BIGINT, fetched_at=TIMESTAMP)
# Answers also record their position on the page and the most recent repair action.
ANSWER_PROVENANCE = StructType(
    [*PROVENANCE, *nullable_schema(section=STRING, item_no=BIGINT, repair=STRING)]
)

# Fetched pages that were previously skipped because their recipient was marked completed.
SKIPPED_PAGES = table_schema(rid=BIGINT, page_hash=STRING)
