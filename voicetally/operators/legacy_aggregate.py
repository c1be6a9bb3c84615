"""Legacy aggregation used by older exports, which concatenates answers before cleaning them.

The comma between two answers merges the adjacent words into one token, so stop words at answer
boundaries are not removed. Answers are concatenated in sorted order for deterministic output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)

from voicetally.functions.text import NOT_SPACE, SPACE
from voicetally.operators.aggregate import GROUP, SEPARATOR, with_plan
from voicetally.operators.ranking import with_rank
from voicetally.operators.stop_words import StopWords
from voicetally.scratch import materialize


def build_legacy_groups(
    answers: DataFrame, stop_words: StopWords, plan: DataFrame | None
) -> DataFrame:
    """Return one row per group. Groups listed in `plan` are sorted and cleaned across tasks."""
    if plan is not None:
        return _concat_chunks(build_legacy_chunks(answers, stop_words, plan))
    concatenated = answers.groupBy(*GROUP).agg(
        array_join(sort_array(collect_list("response")), SEPARATOR).alias("text"),
        count("*").alias("answers"),
    )
    cleaned = stop_words.clean(concatenated, "text")
    return cleaned.selectExpr(*GROUP, "cleaned AS agg_response", "answers", "words")


def build_legacy_chunks(
    answers: DataFrame, stop_words: StopWords, plan: DataFrame | None
) -> DataFrame:
    """Build the legacy aggregate in bounded-size chunks, for groups too large for one string.

    To rebuild a group's text, join its non-empty chunks with spaces in `piece_no` order.
    """
    if plan is None:
        return build_legacy_groups(answers, stop_words, None).withColumn(
            "piece_no", lit(1)
        )
    chunks = _clean_parts(_build_sorted_parts(answers, plan), stop_words)
    # Number the chunks without their text, so the window holds only two small rows per part.
    chunk_key = struct(*GROUP, "part", "answers").alias("place")
    window = Window.partitionBy(*GROUP).orderBy(asc_nulls_last("part"), "answers")
    chunk_numbers = materialize(
        chunks.select(chunk_key, row_number().over(window).alias("piece_no"))
    )
    numbered = chunks.select("*", chunk_key).join(chunk_numbers, "place")
    return numbered.selectExpr(
        *GROUP, "cleaned AS agg_response", "answers", "words", "piece_no"
    )


def _collect_sorted(column: str, *order_by: Column | str) -> Column:
    """Collect a group's `column` values into an array sorted by `order_by`."""
    return sort_array(collect_list(struct(*order_by, column)))[column]


def _build_sorted_parts(answers: DataFrame, plan: DataFrame) -> DataFrame:
    """Split each group's sorted answers into consecutive parts, each concatenated as `text`."""
    # The order of duplicates is irrelevant. Salting them lets the sort spread them across tasks.
    salted = answers.select(*GROUP, "response", spark_partition_id().alias("copy"))
    ranked = with_plan(with_rank(salted, ["response", "copy"], "rank", GROUP), plan)
    part = expr("coalesce(rank DIV part_answers, 0) AS part")
    return ranked.groupBy(*GROUP, part).agg(
        array_join(_collect_sorted("response", "rank"), SEPARATOR).alias("text"),
        count("*").alias("answers"),
    )


def _clean_parts(parts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Clean each part within its partition, except for its first and last words.

    Those merge with the words of adjacent parts into boundary tokens, which are filtered separately.
    Each becomes a chunk with zero answers and the number of the next part, or null at the end.
    """
    edge_words = {
        "head": regexp_extract("text", f"^{NOT_SPACE}*", 0),
        "tail": regexp_extract("text", rf"{SPACE}({NOT_SPACE}*+)\z", 1),
    }
    split_parts = parts.withColumns(edge_words).selectExpr(
        *GROUP,
        "part",
        "answers",
        "if(head = text, head, head || ' ' || tail) AS ends",
        "substr(text, length(head) + 1, length(text) - length(head) - length(tail)) AS middle",
    )
    cleaned_parts = materialize(stop_words.clean(split_parts, "middle").drop("middle"))
    has_middle = col("ends").contains(" ")
    boundary_tokens = (
        cleaned_parts.groupBy(*GROUP)
        .agg(
            split(array_join(_collect_sorted("ends", "part"), SEPARATOR), " ").alias(
                "word"
            ),
            sort_array(collect_list(when(has_middle, col("part")))).alias("part"),
        )
        .select(*GROUP, inline(arrays_zip("word", "part")))
        .filter("word != ''")
    )
    boundary_chunks = stop_words.drop_rows(boundary_tokens).selectExpr(
        *GROUP, "part", "0L AS answers", "word AS cleaned", "1L AS words"
    )
    return cleaned_parts.drop("ends").unionByName(boundary_chunks)


def _concat_chunks(chunks: DataFrame) -> DataFrame:
    texts = _collect_sorted("text", "piece_no")
    return (
        chunks.withColumn("text", nullif("agg_response", lit("")))
        .groupBy(*GROUP)
        .agg(
            array_join(texts, " ").alias("agg_response"),
            F.sum("answers").alias("answers"),
            F.sum("words").alias("words"),
        )
    )
