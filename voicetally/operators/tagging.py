"""Dictionary-based part-of-speech tagging, and the word classes that the dashboard counts."""

from collections.abc import Iterable
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    struct,
    transform,
    when,
)

from voicetally.functions import text
from voicetally.operators.joins import join_lookup, map_words

# The Penn Treebank tags of each word class. Plain adjectives (JJ) and plural proper nouns (NNPS)
# are not mapped to any class.
WORD_CLASSES = {
    "noun": ("NN", "NNP", "NNS"),
    "verb": ("VB", "VBD", "VBG", "VBN", "VBP", "VBZ"),
    "adjective": ("JJR", "JJS"),
}

# Out-of-vocabulary words get the tag of the first matching pattern, or the default if none match.
FALLBACK_TAGS = {"^[0-9]": "CD", "ing$": "VBG", "ed$": "VBD", "est$": "JJS"}
DEFAULT_TAG = "NN"

# A dictionary of up to this many words is broadcast to every task. A larger one is joined instead.
MAX_BROADCAST_WORDS = 500_000


class Tagger(Protocol):
    """Interface for part-of-speech tagging of word arrays."""

    def tag_lists(self, df: DataFrame) -> DataFrame:
        """Add `tags`, with one tag for each element of the array column `words`."""


def word_class(tag: Column) -> Column:
    """Map a tag to noun, verb or adjective, or to null if it belongs to no word class."""
    return coalesce(
        *(when(tag.isin(*tags), name) for name, tags in WORD_CLASSES.items())
    )


def map_tags_to_classes(tagged: DataFrame) -> DataFrame:
    """Replace `tag` with `word_class`, dropping rows with unmapped tags."""
    classified = tagged.withColumn("word_class", word_class(col("tag")))
    return classified.filter("word_class IS NOT NULL").drop("tag")


def _lookup_forms(word: Column) -> dict[str, Column]:
    """Return a word's dictionary lookup keys in priority order: exact, then lowercase."""
    return {"exact": word, "lowered": lower(word)}


def _resolve_tag(word: Column, dictionary_tags: Iterable[Column]) -> Column:
    """Return the first non-null tag for the word's `_lookup_forms`, or else its fallback tag."""
    fallback_tags = (
        when(word.rlike(pattern), tag) for pattern, tag in FALLBACK_TAGS.items()
    )
    return coalesce(*dictionary_tags, *fallback_tags, lit(DEFAULT_TAG))


class DictionaryTagger:
    """Assigns the highest-weighted tag of a word or its lowercase form, with a regex fallback."""

    def __init__(
        self, word_tags: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
    ):
        max_weight_tag = F.min(struct(bitwise_not("weight"), "tag"))["tag"]
        self.dictionary = word_tags.groupBy("word").agg(max_weight_tag.alias("tag"))
        self.broadcast_words = broadcast_words

    def tag_words(self, df: DataFrame) -> DataFrame:
        """Add the `tag` of each row's `word`."""
        forms, joined = _lookup_forms(col("word")), df
        for name, form in forms.items():
            entries = self.dictionary.toDF("form", name)
            joined = join_lookup(
                joined.withColumn("form", form), entries, ["form"], "left"
            )
        return joined.select(
            *df.columns, _resolve_tag(col("word"), map(col, forms)).alias("tag")
        )

    def tag_lists(self, df: DataFrame) -> DataFrame:
        """Add `tags` for the array column `words`, avoiding a shuffle for a small dictionary."""
        entries = self.dictionary.limit(self.broadcast_words + 1).toArrow()
        if entries.num_rows > self.broadcast_words:
            return map_words(df, "words", "tag", self.tag_words).withColumnRenamed(
                "tag", "tags"
            )

        # This UDF only replaces the dictionary join. Tagging rules are applied outside it.
        @arrow_udf("array<string>")
        def look_up_tags(word_lists: pa.Array) -> pa.Array:
            tags = entries["tag"].take(
                pc.index_in(word_lists.flatten(), entries["word"])
            )
            offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
            return pa.ListArray.from_arrays(offsets, tags.combine_chunks())

        def get_form_tags(name: str) -> Column:
            return look_up_tags(
                transform("words", lambda word: _lookup_forms(word)[name])
            ).alias(name)

        form_names = [*_lookup_forms(col("word"))]
        zipped = arrays_zip("words", *map(get_form_tags, form_names))
        tags = transform(
            zipped,
            lambda item: _resolve_tag(item["words"], (item[n] for n in form_names)),
        )
        return df.withColumn("tags", tags)


def tag_answers(responses: DataFrame, tagger: Tagger) -> DataFrame:
    """Tokenize each answer into `words` and add their part-of-speech `tags`."""
    tokens = responses.select(
        "response_id", "question", text.tokens("response").alias("words")
    )
    return tagger.tag_lists(tokens).select(*tokens.columns, "tags")
