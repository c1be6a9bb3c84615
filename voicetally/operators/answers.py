"""Enrich answers with recipient attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voicetally.operators.genders import gender_pairs
from voicetally.operators.joins import join_lookup
from voicetally.operators.recipients import current_rows
from voicetally.scratch import materialize


def with_recipient_details(
    df: DataFrame, recipients: DataFrame, *detail_cols: str, how: str = "inner"
) -> DataFrame:
    """Add `detail_cols` from the current recipient snapshot, joining on `recipient_id`."""
    return join_lookup(
        df, current_rows(recipients, *detail_cols), ["recipient_id"], how
    )


def build_gender_profiles(
    recipients: DataFrame,
    name_genders: DataFrame,
    detail_cols: Sequence[str] = ("campaign",),
) -> DataFrame:
    """Return each recipient's current `detail_cols`, with one row per gender matching their name.

    Recipients without a gender are dropped. The result is materialized so that Spark has size
    statistics and can broadcast it when it is small, which avoids shuffling the answers.
    """
    current_recipients = current_rows(recipients, "name", *detail_cols)
    profiles = join_lookup(current_recipients, gender_pairs(name_genders), ["name"])
    return materialize(profiles.select("recipient_id", *detail_cols, "gender"))


def join_answers_to_profiles(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join answers to the profiles from `build_gender_profiles`, dropping unmatched answers.

    Genders are joined to recipients first so that the answers, by far the largest input,
    are only joined once.
    """
    joined = join_lookup(responses, profiles, ["recipient_id"])
    return joined.select(*responses.columns, *profiles.drop("recipient_id").columns)
