"""Derive the current state of recipients from their snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from voicetally.schemas import RECIPIENTS

# The current snapshot is the maximum by these columns; nulls sort first.
SNAPSHOT_ORDER = (
    "last_updated",
    "name",
    "campaign",
    "country",
    "completed",
    "age",
    "occupation",
)


def current_rows(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot per `recipient_id`, optionally limited to `columns`.

    Columns after the requested ones in `SNAPSHOT_ORDER` cannot affect the result, so they are
    not read.
    """
    columns = columns or tuple(RECIPIENTS.names[1:])
    sort_cols = SNAPSHOT_ORDER[: max(map(SNAPSHOT_ORDER.index, columns)) + 1]
    latest = snapshots.groupBy("recipient_id").agg(
        F.max(struct(*sort_cols)).alias("newest")
    )
    return latest.select("recipient_id", *(f"newest.{column}" for column in columns))


def current_names(snapshots: DataFrame) -> DataFrame:
    """Return the distinct names in the recipients' latest snapshots."""
    return current_rows(snapshots, "name").select("name").distinct()


def completed_ids(snapshots: DataFrame) -> DataFrame:
    """Return the ids of recipients marked completed in any snapshot, even an outdated one."""
    return snapshots.filter("completed").select("recipient_id").distinct()


def describe_merge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of `after` with its merge `action`: inserted, updated or unchanged."""
    row_struct = struct(*SNAPSHOT_ORDER)
    previous = before.select("recipient_id", row_struct.alias("earlier"))
    action = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") != row_struct, "updated")
        .otherwise("unchanged")
    )
    joined = after.join(previous, "recipient_id", "left")
    return joined.select(*after.columns, action.alias("action"))
