"""Aggregate the answers in each group into one comma-separated string.

A group can exceed task memory or the maximum string size, so it is built and stored in
size-bounded parts that downstream operators can process directly. A group's parts are only
concatenated when a consumer needs one row per group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from voicetally.operators.joins import join_lookup
from voicetally.operators.stop_words import StopWords
from voicetally.scratch import materialize

GROUP = ["gender", "campaign", "payment", "usdollar", "question"]
SEPARATOR = ","
PART_BYTES = 16 * 1024 * 1024
# Groups affected by a merge are hashed into this many buckets to bound the broadcast size.
TOUCHED_GROUP_BUCKETS = 2**20


def _survey_question_key() -> Column:
    """Build a null-safe struct join key from the group columns available before any join."""
    return struct("payment", "usdollar", "question").alias("survey_question")


def plan_parts(responses: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame | None:
    """Compute the number of `parts` for groups that may exceed `part_bytes`, or None if none can.

    Sizes are computed per payment, amount and question, which gives an upper bound on group size
    without joining gender and campaign. `part_answers` is the number of answers per part.
    """
    sizes = responses.groupBy("payment", "usdollar", "question").agg(
        F.sum(octet_length("response") + 1).alias("bytes"), count("*").alias("answers")
    )
    num_parts = ceil(col("bytes") / part_bytes)
    oversized_groups = materialize(
        sizes.filter(col("bytes") > part_bytes).select(
            _survey_question_key(),
            num_parts.alias("parts"),
            ceil(col("answers") / num_parts).alias("part_answers"),
        )
    )
    return None if oversized_groups.isEmpty() else oversized_groups


def with_plan(answers: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the columns from `plan_parts`, which are null for groups that need no splitting."""
    return join_lookup(
        answers.select("*", _survey_question_key()), plan, ["survey_question"], "left"
    )


def _assign_parts(answers: DataFrame, plan: DataFrame | None) -> DataFrame:
    """Add a `part` salt to each answer, or null if its group is not split.

    The salt is derived from the row's position in its partition, so duplicate texts are also
    distributed. Partitions are sorted first to keep the salt deterministic across task retries.
    """
    if plan is None:
        return answers.withColumn("part", lit(None).cast("bigint"))
    sort_keys = [xxhash64("response", *GROUP), "response", *GROUP]
    salt = pmod(xxhash64(monotonically_increasing_id()), "parts")
    return (
        with_plan(answers, plan)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", salt)
    )


def build_parts(
    answers: DataFrame, stop_words: StopWords, plan: DataFrame | None
) -> DataFrame:
    """Clean joined answers and concatenate them per group, split into parts according to `plan`."""
    cleaned = stop_words.clean(_assign_parts(answers, plan)).selectExpr(
        *GROUP, "part", "cleaned AS agg_response", "1L AS answers", "words"
    )
    return (
        merge_parts(cleaned, "part")
        .withColumn("partial", isnotnull("part"))
        .drop("part")
    )


def merge_parts(parts: DataFrame, *extra_keys: str) -> DataFrame:
    """Concatenate the texts and sum the counts per group and `extra_keys`."""
    return parts.groupBy(*GROUP, *extra_keys).agg(
        array_join(collect_list("agg_response"), SEPARATOR).alias("agg_response"),
        F.sum("answers").alias("answers"),
        F.sum("words").alias("words"),
    )


def mark_partial_groups(parts: DataFrame, new_parts: DataFrame) -> DataFrame:
    """Union both inputs and flag the groups in `new_parts` as `partial`, without shuffling text.

    Hash bucket collisions may also flag unaffected groups. These false positives are harmless.
    """
    bucket = pmod(xxhash64(*GROUP), lit(TOUCHED_GROUP_BUCKETS)).alias("slot")
    affected = broadcast(
        new_parts.select(bucket).distinct().withColumn("touched", lit(True))
    )
    marked = parts.select("*", bucket).join(affected, "slot", "left")
    marked = marked.withColumn("partial", coalesce("touched", "partial")).select(
        *parts.columns
    )
    return marked.unionByName(new_parts.withColumn("partial", lit(True)))


def compact_parts(parts: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Compact each group's small parts to about `part_bytes`, leaving larger parts unchanged."""
    size = octet_length("agg_response")
    group_key = struct(*GROUP).alias("group")
    is_small = size < part_bytes // 8
    small_parts = parts.filter(is_small).select("*", group_key)
    plan = small_parts.groupBy("group").agg(
        (floor(F.sum(size) / part_bytes) + 1).alias("parts")
    )
    planned_parts = join_lookup(small_parts, materialize(plan), ["group"])
    salt = pmod(xxhash64("agg_response"), "parts")
    compacted = merge_parts(planned_parts.withColumn("part", salt), "part").drop("part")
    return parts.filter(~is_small).unionByName(
        compacted.withColumn("partial", lit(True))
    )


def assemble_groups(parts: DataFrame) -> DataFrame:
    """Return one row per group with its full text. Only `partial` rows are shuffled."""
    complete_groups = parts.filter("NOT partial").drop("partial")
    return with_length(
        complete_groups.unionByName(merge_parts(parts.filter("partial")))
    )


def with_length(groups: DataFrame) -> DataFrame:
    """Add `chars`, the length of the text in code points."""
    return groups.withColumn("chars", length("agg_response").cast("bigint"))


def describe_merge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Assemble the groups in `after` and add each one's merge `action` relative to `before`.

    Changes are detected from answer counts alone, so the texts are only joined against the small
    set of changed groups.
    """
    group_key = struct(*GROUP).alias("group")
    old_counts, new_counts = (
        df.groupBy(group_key).agg(F.sum("answers")) for df in (before, after)
    )
    changed_groups = (
        new_counts.toDF("group", "now")
        .join(old_counts.toDF("group", "earlier"), "group", "left")
        .filter("now IS DISTINCT FROM earlier")
        .selectExpr("group", "if(earlier IS NULL, 'inserted', 'updated') AS action")
    )
    keyed_groups = assemble_groups(after).select("*", group_key)
    groups = join_lookup(keyed_groups, materialize(changed_groups), ["group"], "left")
    return groups.drop("group").fillna("unchanged", ["action"])
