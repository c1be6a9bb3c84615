"""Monthly dashboard editions: warehouse snapshots, pre-aggregated once to serve all requests."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from voicetally.operators import cloud, selections
from voicetally.operators.aggregate import mark_partial_groups
from voicetally.operators.answers import build_gender_profiles, join_answers_to_profiles
from voicetally.operators.joins import join_lookup
from voicetally.operators.selections import CELL_COLUMNS
from voicetally.operators.stop_words import StopWords
from voicetally.operators.tagging import DictionaryTagger, map_tags_to_classes
from voicetally.operators.word_counts import count_cleaned_tokens
from voicetally.plans.aggregates import aggregate_parts
from voicetally.schemas import AGGREGATE_PARTS, BIGINT, STRING, table_schema
from voicetally.sources.inputs import range_repartition_by_input_size, spread
from voicetally.sources.tables import TableReplacedError
from voicetally.sources.warehouse import Warehouse

SOURCE_TABLES = ("responses", "recipients", "name_genders")
# Maximum number of layers read per edition. Once reached, the next edition is a full rebuild.
MOST_LAYERS = 12

EDITION_SCHEMAS = {
    "dataset": AGGREGATE_PARTS,
    "cells": table_schema(
        cell=BIGINT,
        **dict.fromkeys(selections.FILTERS, STRING),
        **dict.fromkeys(("usdollar", "answers", "groups"), BIGINT),
        optional=("usdollar",),
    ),
    "choices": table_schema(
        control=STRING, choice=STRING, choice_no=BIGINT, answers=BIGINT, tokens=BIGINT
    ),
    "words": table_schema(cell=BIGINT, word=STRING, occurrences=BIGINT),
    "word_classes": table_schema(word=STRING, word_class=STRING),
    "stems": table_schema(
        cell=BIGINT,
        stem=STRING,
        **dict.fromkeys(("occurrences", "singulars", "as_first", "as_second"), BIGINT),
    ),
    "pairs": table_schema(cell=BIGINT, first=STRING, second=STRING, occurrences=BIGINT),
}


@dataclass(frozen=True)
class Edition:
    """A set of tables under `folder`, all derived from the same `versions` of the `SOURCE_TABLES`.

    Each table is materialized on first access and read from storage afterwards. Counts are stored
    per cell and sorted by cell, so a narrow selection scans little data.

    An edition with a `base` is incremental: it stores text and counts only for newly appended
    answers, as a layer on top of the base. A (cell, word) key may thus have several rows to sum.
    """

    warehouse: Warehouse
    folder: str
    versions: dict[str, int]
    stop_words: StopWords
    keep_enrollment: bool
    base: "Edition | None" = None

    @property
    def layers(self) -> int:
        return self.base.layers + 1 if self.base else 1

    def description(self) -> dict:
        """Return the metadata needed to reopen this edition."""
        metadata = {"folder": self.folder, "versions": self.versions}
        return metadata | {"base": self.base.description()} if self.base else metadata

    def can_build_on(self, base: "Edition") -> bool:
        """Check that answers were only appended since `base` and it is below the layer limit."""
        base_version = base.versions["responses"]
        current_version = self.versions["responses"]
        if (
            base_version > current_version
            or base.versions | {"responses": current_version} != self.versions
        ):
            return False
        try:
            self.warehouse.responses.read_version(current_version, after=base_version)
        except TableReplacedError:
            return False
        return base.layers < MOST_LAYERS

    def complete(self, tagger: DictionaryTagger) -> None:
        """Materialize every table so the edition no longer depends on the source tables."""
        for materialize_table in (self.dataset, self.choices, self.stems, self.pairs):
            materialize_table()
        self.word_classes(tagger)

    def dataset(self) -> DataFrame:
        """Return the aggregate groups displayed on the dashboard, in parts of bounded size."""
        layer_df = self._part(
            "dataset",
            lambda: aggregate_parts(self._added, self._profiles, self.stop_words),
        )
        return (
            mark_partial_groups(self.base.dataset(), layer_df)
            if self.base
            else layer_df
        )

    def cells(self) -> DataFrame:
        """Return each cell (combination of filter values) with its size and an id in sort order.

        Cells already in `base` keep their ids, and new cells get higher ones.
        """

        def build() -> DataFrame:
            sizes = selections.count_cells(
                join_answers_to_profiles(self._responses, self._profiles)
            )
            cells = sizes.orderBy(*CELL_COLUMNS).withColumn(
                "cell", monotonically_increasing_id()
            )
            if not self.base:
                return cells
            base_cells = self.base.cells().select(
                _cell_join_key(), col("cell").alias("known")
            )
            id_offset = coalesce(base_cells.agg(F.max("known") + 1).scalar(), lit(0))
            cells = cells.select("*", _cell_join_key()).join(
                base_cells, "values", "left"
            )
            return cells.withColumn("cell", coalesce("known", col("cell") + id_offset))

        return self._part("cells", build)

    def choices(self) -> DataFrame:
        """Return the options for the three filters and the slider, with answer and token counts."""

        def build() -> DataFrame:
            token_counts = (
                self.words().groupBy("cell").agg(F.sum("occurrences").alias("tokens"))
            )
            cells = (
                self.cells().join(token_counts, "cell", "left").fillna(0, ["tokens"])
            )
            return selections.numbered_choices(cells, "answers", "tokens")

        return self._part("choices", build)

    def words(self) -> DataFrame:
        """Return per-cell counts of each token in the cleaned answers."""
        return self._counters(
            "words",
            lambda: count_cleaned_tokens(self._answers, self.stop_words, ["cell"]),
        )

    def word_classes(self, tagger: DictionaryTagger) -> DataFrame:
        """Return the nouns, verbs and adjectives in `words`. Later calls reuse the stored tags."""
        return self._part(
            "word_classes",
            lambda: map_tags_to_classes(
                tagger.tag_words(self.words().select("word").distinct())
            ),
        )

    def stems(self) -> DataFrame:
        """Return the per-cell stem counts used to build word clouds."""
        return self._counters(
            "stems", lambda: cloud.count_stems(self._neighbours, ["cell"])
        )

    def pairs(self) -> DataFrame:
        """Return per-cell counts of stem bigrams."""
        return self._counters(
            "pairs", lambda: cloud.count_pairs(self._neighbours, ["cell"])
        )

    def _part(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = self.warehouse.table(f"{self.folder}/{name}", EDITION_SCHEMAS[name])
        if not table.exists():
            table.replace(build())
        return table.read()

    def _counters(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        layer_df = self._part(name, lambda: build().sortWithinPartitions("cell"))
        return getattr(self.base, name)().union(layer_df) if self.base else layer_df

    def _frozen(self, table_name: str, after: int = 0) -> DataFrame:
        return getattr(self.warehouse, table_name).read_version(
            self.versions[table_name], after
        )

    @cached_property
    def _responses(self) -> DataFrame:
        return selections.filter_below_cap(
            self._frozen("responses"), self.keep_enrollment
        )

    @cached_property
    def _added(self) -> DataFrame:
        """The rows of `_responses` not already included in `base`."""
        base_version = self.base.versions["responses"] if self.base else 0
        return selections.filter_below_cap(
            self._frozen("responses", base_version), self.keep_enrollment
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        return build_gender_profiles(
            self._frozen("recipients"), self._frozen("name_genders")
        )

    @cached_property
    def _answers(self) -> DataFrame:
        """This layer's dashboard answers, as (cell, response) rows."""
        join_key = _cell_join_key()
        answers = join_answers_to_profiles(spread(self._added), self._profiles).select(
            join_key, "response"
        )
        cell_answers = join_lookup(
            answers, self.cells().select(join_key, "cell"), ["values"]
        )
        return range_repartition_by_input_size(
            cell_answers.drop("values"), "cell", xxhash64("response")
        )

    @cached_property
    def _neighbours(self) -> DataFrame:
        cleaned = self.stop_words.clean(self._answers)
        return cloud.count_neighbours(cleaned, "cleaned", self.stop_words, ["cell"])


def _cell_join_key() -> Column:
    """Build a null-safe struct join key, so answers with a null amount still match their cell."""
    return struct(*CELL_COLUMNS).alias("values")
