"""Remove stop words from text columns and word tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    size,
    when,
    xxhash64,
)

from voicetally.functions import text
from voicetally.operators.joins import join_lookup, map_words

# Up to this many words are inlined in an `isin` predicate. A longer list is joined instead.
INLINE_LIMIT = 5_000


class StopWords:
    """Stop words from a table's `word` column. Matching is case- and punctuation-sensitive."""

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT):
        self.table = table.select("word")
        self.inline_limit = inline_limit

    def lower_cased(self) -> "StopWords":
        """Return a lowercased copy for use on lowercased text."""
        return StopWords(
            self.table.select(lower("word").alias("word")), self.inline_limit
        )

    @cached_property
    def digest(self) -> str:
        """A 128-bit fingerprint of the set of words."""
        hashes = (F.hex(bit_xor(xxhash64(lit(salt), "word"))) for salt in (1, 2))
        return self.table.distinct().agg(concat_ws("-", *hashes)).first()[0]

    @cached_property
    def _short_list(self) -> list[str] | None:
        rows = self.table.limit(self.inline_limit + 1).collect()
        return (
            sorted({row.word for row in rows})
            if len(rows) <= self.inline_limit
            else None
        )

    def drop_rows(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Drop the rows whose `column` is a stop word."""
        if self._short_list is None:
            return join_lookup(df, self.table.distinct().toDF(column), [column], "anti")
        return df.filter(~col(column).isin(self._short_list))

    def blank(self, df: DataFrame, column: str) -> DataFrame:
        """Set `column` to null where it is a stop word."""
        if self._short_list is None:
            lookup = self.table.distinct().selectExpr(
                f"word AS {column}", "true AS listed"
            )
            df = join_lookup(df, lookup, [column], "left")
            should_keep = isnull("listed")
        else:
            should_keep = ~col(column).isin(self._short_list)
        return df.withColumn(column, when(should_keep, col(column))).drop("listed")

    def drop_items(self, df: DataFrame, items: Column, output_col: str) -> DataFrame:
        """Remove stop words from the array `items` and add the result as `output_col`."""
        if self._short_list is not None:
            return df.withColumn(
                output_col, F.filter(items, lambda w: ~w.isin(self._short_list))
            )

        def drop_stop_words(words: DataFrame) -> DataFrame:
            return self.drop_rows(words).withColumnRenamed("word", output_col)

        return map_words(
            df.withColumn("unfiltered", items),
            "unfiltered",
            output_col,
            drop_stop_words,
        ).drop("unfiltered")

    def clean(self, df: DataFrame, column: str = "response") -> DataFrame:
        """Add `cleaned`, the text's non-stop words joined by spaces, and their count as `words`."""
        filtered = self.drop_items(df, text.words(column), "kept")
        new_cols = {
            "cleaned": array_join("kept", " "),
            "words": size("kept").cast("bigint"),
        }
        return filtered.withColumns(new_cols).drop("kept")

    def keywords(self, df: DataFrame, column: str = "response") -> DataFrame:
        """Add `keywords`: the lowercased tokens, with stop words removed case-insensitively."""
        return self.lower_cased().drop_items(df, text.tokens(lower(column)), "keywords")


def clean_exact_and_normalized(
    responses: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Remove stop words from each answer in two ways: exactly, and ignoring case and punctuation."""
    with_words = responses.withColumn("all_words", text.words("response"))
    filtered = stop_words.keywords(
        stop_words.drop_items(with_words, col("all_words"), "kept")
    )
    return filtered.select(
        "response_id",
        "question",
        array_join("kept", " ").alias("cleaned"),
        (size("all_words") - size("kept")).cast("bigint").alias("removed"),
        array_join("keywords", " ").alias("normalized"),
    )
