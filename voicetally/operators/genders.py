"""Requests to the name lookup service, and its replies."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    expr,
    isnan,
    isnull,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
)

from voicetally.functions import json_values
from voicetally.operators.ranking import with_rank
from voicetally.schemas import NAME_GENDERS
from voicetally.scratch import materialize

# The service's message format: the list in requests and replies, its greatest length, and the
# reply field behind each column of the gender table.
NAME_LIST_FIELD = "personalNames"
NAMES_PER_REQUEST = 100
REPLY_FIELDS = {
    "name": "firstName",
    "gender": "likelyGender",
    "gender_scale": "genderScale",
    "score": "score",
    "probability_calibrated": "probabilityCalibrated",
}

# Turns requests (batch_no, names, body) into replies (reply_id, received_at, body).
NameService = Callable[[DataFrame], DataFrame]


class ServiceUnreachable(ConnectionError):
    """Every call to a live name service has failed."""


def make_replay_service(replies: DataFrame) -> NameService:
    """A service that answers with replies received earlier, without any network."""
    return lambda requests: replies


def make_live_service(send: Callable[[str], str], connections: int = 8) -> NameService:
    """A service that has `connections` tasks pass each request's body to `send`.

    A call that fails with an `OSError` gives a reply without body; if all do, `ServiceUnreachable`
    is raised. The replies are written down at once, so that reading them again spends no credits.
    """

    @pandas_udf("string")
    def call(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def attempt(body: str) -> str | None:
            try:
                return send(body)
            except OSError:
                return None

        return (bodies.map(attempt) for bodies in batches)

    def service(requests: DataFrame) -> DataFrame:
        replies = requests.repartition(connections).select(
            col("batch_no").alias("reply_id"),
            current_timestamp().alias("received_at"),
            call.asNondeterministic()("body").alias("body"),
        )
        replies = materialize(replies)
        calls, answered = replies.agg(count("*"), count("body")).first()
        if calls and not answered:
            raise ServiceUnreachable(f"all {calls} calls failed")
        return replies

    return service


def build_request_batches(
    names: DataFrame, limit: int = NAMES_PER_REQUEST
) -> DataFrame:
    """Cut distinct names, in sorted order, into the fewest near-equal requests of up to `limit`."""
    ranked = with_rank(names, ["name"], "rank")
    total = ranked.count()
    size, longer = divmod(total, -(-total // limit)) if total else (1, 0)
    batch_no = (
        f"1 + greatest((rank - 1) DIV {size + 1}, (rank - 1 - {longer}) DIV {size})"
    )
    batches = ranked.groupBy(expr(batch_no).alias("batch_no")).agg(
        count("*").alias("name_count"), sort_array(collect_list("name")).alias("names")
    )
    asked = expr(
        "transform(names, n -> struct(n AS id, n AS firstName, '' AS lastName))"
    )
    return batches.withColumn("body", to_json(struct(asked.alias(NAME_LIST_FIELD))))


def _with_items(replies: DataFrame) -> DataFrame:
    items = try_variant_get("document", f"$.{NAME_LIST_FIELD}", "array<variant>")
    return json_values.with_parsed_json(replies, "body").withColumn("items", items)


def parse_replies(replies: DataFrame) -> DataFrame:
    """One typed row per object in the list of each well-formed reply, with its place in it."""
    listed = posexplode(transform("items", json_values.members)).alias("place", "entry")
    entries = (
        _with_items(replies)
        .select("reply_id", "received_at", listed)
        .dropna(subset="entry")
    )
    verdict = (
        json_values.try_cast_variant(
            col("entry")[field], NAME_GENDERS[column].dataType
        ).alias(column)
        for column, field in REPLY_FIELDS.items()
    )
    return entries.select(
        "reply_id", "received_at", expr("place + 1L AS entry_no"), *verdict
    )


def find_malformed_replies(replies: DataFrame) -> DataFrame:
    """Quarantine rows for the replies without a readable list."""
    return (
        _with_items(replies)
        .where("items IS NULL")
        .selectExpr(
            "'reply' AS source",
            "reply_id AS record_id",
            "received_at",
            "'name_genders' AS target",
            """CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                    WHEN document IS NULL THEN 'bad_json'
                    ELSE 'no_list' END AS reason""",
            "CAST(NULL AS string) AS field",
            "body",
        )
    )


def get_latest_predictions(entries: DataFrame) -> DataFrame:
    """The last entry for each name, even if its values are null."""
    verdict = NAME_GENDERS.names[1:]
    last = F.max(struct("received_at", "reply_id", "entry_no", *verdict)).alias("last")
    return (
        entries.groupBy("name")
        .agg(last)
        .select("name", *(f"last.{c}" for c in verdict))
    )


def gender_pairs(name_genders: DataFrame) -> DataFrame:
    """The distinct (name, gender) with neither null."""
    return name_genders.select("name", "gender").dropna().distinct()


def get_most_likely_genders(name_genders: DataFrame) -> DataFrame:
    """One whole row per name with a gender: the most probable, then the smallest gender."""
    order = struct(
        isnull("probability_calibrated"),
        # Negating the two parts apart also puts NaN, the greatest double, first.
        ~isnan("probability_calibrated"),
        -col("probability_calibrated"),
        struct(*NAME_GENDERS.names[1:]).alias("row"),
    )
    known = name_genders.dropna(subset=["name", "gender"])
    return (
        known.groupBy("name")
        .agg(F.min(order)["row"].alias("row"))
        .select("name", "row.*")
    )
