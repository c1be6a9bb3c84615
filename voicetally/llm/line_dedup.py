"""Remove lines that are exact or near-duplicates of an earlier line in the corpus.

Near-duplicates are found with the partition-based join of Li, Deng, Wang and Feng (2011). A line
is split into `max_edits + 1` segments, so a near-duplicate contains one of them unchanged at
nearly the same position. Lines long enough to allow more edits are handled by `long_lines`.
This module uses only built-in Spark functions.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    posexplode,
    replace,
    reverse,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from voicetally.functions.text import NOT_SPACE
from voicetally.llm.columns import let, with_lookup_columns
from voicetally.llm.edit_distance import (
    common_prefix_length,
    edit_distance,
    bigram_parity_bits,
)
from voicetally.llm.long_lines import find_long_line_duplicates
from voicetally.llm.tiles import assign_tiles, pack_tiles, plan_tiles
from voicetally.operators.joins import join_lookup
from voicetally.scratch import Materializer, interim_tables, materialize

# Approximate number of lines per tile side. A line counts once per LINE_CHARACTERS characters.
TILE_LINES = 256
LINE_CHARACTERS = 2_000
# A bucket is considered skewed and split again if its indexed lines exceed this many tiles.
SKEWED_BUCKET_TILES = 8
# If there is skew, each line is first compared with this many sorted neighbours on each side.
SORTED_NEIGHBOUR_WINDOW = 16


class Probe(NamedTuple):
    """A lookup for one `segment` of a line with `shorter` fewer characters, offset by `shift`."""

    segment: int
    segments: int
    shorter: int = 0
    shift: int = 0

    @classmethod
    def all(cls, max_edits: int) -> list["Probe"]:
        """Return the probes needed to find every near-duplicate of equal or shorter length.

        At least one segment matches with no more edits to its left than there are segments to its
        left, and likewise to its right. This bounds the shift from both ends.
        """
        return [
            cls(segment, max_edits + 1, length_diff, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]

    @property
    def is_own(self) -> bool:
        """Whether this probe is one of the line's own segments, which also serve as its index keys."""
        return self.shorter == self.shift == 0

    def span(self) -> tuple[Column, Column]:
        """Return the probed substring's 1-based position and size, based on the `length` column."""
        start, end = (
            expr(
                f"cast(bigint(length - {self.shorter}) * {n} DIV {self.segments} AS INT)"
            )
            for n in (self.segment, self.segment + 1)
        )
        return start + self.shift + 1, end - start

    def bucket(self, text: str, min_length: int) -> Column:
        """Hash (length, segment, content) to a bucket key, or null if the target line is too short."""
        length = col("length") - self.shorter
        key = xxhash64(length, lit(self.segment), substring(text, *self.span()))
        return when(length >= min_length, key)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    edit_percent: int = 5,
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` and `n_lines_removed`.

    Lines are split on line feeds and ordered by `doc_id`, then position. A line is removed if any
    earlier line, including in the same document, is within `max_edits` insertions, deletions and
    substitutions, or within `edit_percent` of the line's own length if that is greater. A few edits
    can change a short line's meaning, so lines under `min_length` characters require an exact
    match. Blank lines are always kept.

    Null text stays null and, like empty text, has no lines. Null IDs sort first. Different texts
    with the same ID are ordered by hash. Rows with the same ID and text are treated as one
    document and all receive the same result.
    """
    if not 0 <= edit_percent < 100:
        raise ValueError("edit_percent must be between 0 and 99")
    min_fuzzy_length = max(min_length, max_edits + 1)
    # Minimum length at which `edit_percent` allows more than `max_edits`. No string reaches 2**31.
    min_long_length = (
        math.ceil(100 * (max_edits + 1) / edit_percent) if edit_percent else 2**31
    )
    doc_key = struct(col(doc_id).alias("id"), xxhash64(text).alias("text_hash"))
    texts = docs.select(doc_key.alias("key"), col(text).alias("text")).filter(
        "text != ''"
    )
    with interim_tables(docs.sparkSession) as store:
        lines = store(
            _get_distinct_lines(texts, max_edits, min_fuzzy_length, min_long_length)
        )
        entries = _build_bucket_entries(lines, store)
        line_texts = store(_with_line_text(lines.join(entries, "node", "semi"), texts))
        balanced_entries = _split_skewed_buckets(entries, line_texts, max_edits, store)
        known_duplicates = line_texts.select("node").limit(0)
        if balanced_entries is not entries:
            known_duplicates = store(
                _find_sorted_neighbour_duplicates(line_texts, max_edits)
            )
        line_texts = line_texts.join(
            known_duplicates.withColumn("is_known", lit(True)), "node", "left"
        )
        duplicates = known_duplicates.union(
            _near_repeats(balanced_entries.join(line_texts, "node"), max_edits)
        )
        allowed_edits = expr(f"bigint(length) * {edit_percent} DIV 100").alias("edits")
        long_lines = lines.filter("line IS NOT NULL").select(
            "node", "place", "line", "length", allowed_edits
        )
        duplicates = duplicates.union(
            find_long_line_duplicates(long_lines, min_long_length, edit_percent, store)
        )
        retained_lines = materialize(
            lines.join(duplicates, "node", "anti")
            .groupBy("place.key")
            .agg(sort_array(collect_list("place.number")).alias("numbers"))
        )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        line_numbers = coalesce(lookup_row["numbers"], array())
        newline_count = octet_length(text) - octet_length(replace(col(text), lit("\n")))
        line_count = (
            when(col(text) != "", newline_count + 1).otherwise(0).cast("bigint")
        )
        output_lines = let(
            split(text, "\n"),
            lambda all_lines: transform(line_numbers, lambda n: all_lines[n]),
        )
        return {
            "n_lines": line_count,
            "n_lines_removed": line_count - size(line_numbers),
            text: when(col(text).isNotNull(), array_join(output_lines, "\n")),
        }

    return with_lookup_columns(docs, doc_key, retained_lines, build_output_columns)


def _get_distinct_lines(
    texts: DataFrame, max_edits: int, min_fuzzy_length: int, min_long_length: int
) -> DataFrame:
    """Return one `node` per distinct line, with its first occurrence (`place`) and `length`.

    Lines that could match a short line get bucket keys, and those that could match a long line keep
    their text in `line`. Partitions are sorted by length to speed up length range scans.
    """
    # Blank lines are never duplicates: their length is null and their hash includes their position.
    length = when(col("line").rlike(NOT_SPACE), F.length("line")).alias("length")
    blank_position = when(isnull("length"), col("place"))
    occurrences = texts.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    occurrences = occurrences.select(
        struct("key", "number").alias("place"), "line", length
    )
    # Two 64-bit hashes form a 128-bit deduplication key.
    hash_columns = {
        f"hash_{seed}": xxhash64(lit(seed), "line", blank_position) for seed in (1, 2)
    }
    buckets = {"segments": [], "substrings": []}
    for probe in Probe.all(max_edits):
        buckets["segments" if probe.is_own else "substrings"].append(
            probe.bucket("line", min_fuzzy_length)
        )
    bucket_columns = (
        when(col("length") < min_long_length + max_edits, array(*keys))
        .cast("array<bigint>")
        .alias(name)
        for name, keys in buckets.items()
    )
    line = when(
        col("length") >= max(min_fuzzy_length, min_long_length - max_edits - 1),
        col("line"),
    )
    occurrence = struct("place", "length", line.alias("line"), *bucket_columns)
    return (
        occurrences.withColumns(hash_columns | {"use": occurrence})
        .groupBy(*hash_columns)
        .agg(F.min("use").alias("first"))
        .sortWithinPartitions("first.length")
        .select(monotonically_increasing_id().alias("node"), "first.*")
    )


def _build_bucket_entries(lines: DataFrame, store: Materializer) -> DataFrame:
    """Return (bucket, node, indexed) for buckets where a probe matches another line."""

    def explode_buckets(bucket_col: str, indexed: bool) -> DataFrame:
        entries = lines.select(explode(bucket_col).alias("bucket"), "node")
        return entries.filter("bucket IS NOT NULL").withColumn("indexed", lit(indexed))

    index = explode_buckets("segments", True)
    probes = index.union(explode_buckets("substrings", False))
    probes_with_counts = join_lookup(
        probes, index.groupBy("bucket").count(), ["bucket"]
    )
    matched_probes = store(
        probes_with_counts.filter("count > 1 OR NOT indexed").drop("count")
    )
    members = join_lookup(
        index, matched_probes.select("bucket").distinct(), ["bucket"], "semi"
    )
    entries = (
        matched_probes.union(members)
        .groupBy("bucket", "node")
        .agg(F.max("indexed").alias("indexed"))
    )
    return store(entries)


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each line's text in its source document and return (node, place, line, parities)."""
    items = collect_list(struct("node", "place")).alias("items")
    source_docs = join_lookup(texts, lines.groupBy("place.key").agg(items), ["key"])

    def extract_lines(all_lines: Column) -> Column:
        return transform(
            "items",
            lambda item: item.withField("line", all_lines[item["place"]["number"]]),
        )

    line_texts = source_docs.select(inline(let(split("text", "\n"), extract_lines)))
    return line_texts.dropDuplicates(["node"]).withColumn(
        "parities", expr(bigram_parity_bits("line"))
    )


def _split_skewed_buckets(
    entries: DataFrame, line_texts: DataFrame, max_edits: int, store: Materializer
) -> DataFrame:
    """Split skewed buckets into smaller ones that preserve all near-duplicate pairs.

    Templated lines share a segment without being near-duplicates. Near-duplicates still match once
    their shared text is removed, so the join is repeated on the remainder while it is cost-effective.
    If no bucket is skewed, the same `entries` object is returned.
    """
    # Cost is the number of rows a bucket sends to its tiles.
    cost = (count("*") * ceil(count_if("indexed") / TILE_LINES)).alias("work")
    is_skewed = (count_if("indexed") > SKEWED_BUCKET_TILES * TILE_LINES).alias(
        "is_crowded"
    )
    final_entries = []
    remainders = entries.join(line_texts.selectExpr("node", "line AS rest"), "node")
    while True:
        skewed_buckets = store(
            entries.groupBy("bucket").agg(cost, is_skewed).filter("is_crowded")
        )
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.unionByName, final_entries, entries)
        members = store(join_lookup(remainders, skewed_buckets, ["bucket"], "semi"))
        children = store(_rebucket_members(members, max_edits))
        split_costs = (
            children.groupBy("parent", "bucket").agg(cost).groupBy("parent").sum("work")
        )
        # Allow a small cost increase, since a long shared middle takes several splits to remove.
        parents = store(
            skewed_buckets.join(split_costs.toDF("bucket", "work_after"), "bucket")
            .filter("work_after <= 1.25 * work")
            .select("bucket")
        )
        final_entries.append(join_lookup(entries, parents, ["bucket"], "anti"))
        remainders = join_lookup(
            children, parents.toDF("parent"), ["parent"], "semi"
        ).drop("parent")
        entries = remainders.drop("rest")


def _rebucket_members(members: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket members by `rest` after stripping their `parent` bucket's common prefix and suffix."""
    bounds = (
        members.withColumn("back", reverse("rest"))
        .groupBy("bucket")
        .agg(
            *(
                F.min(col_name).alias(f"min_{col_name}")
                for col_name in ("rest", "back")
            ),
            *(
                F.max(col_name).alias(f"max_{col_name}")
                for col_name in ("rest", "back")
            ),
            F.min(F.length("rest")).alias("shortest"),
        )
    )
    # The common prefix of the lexicographic min and max is shared by every string in the bucket.
    affix_lengths = bounds.selectExpr(
        "bucket",
        "shortest",
        f"{common_prefix_length('min_rest', 'max_rest')} AS head",
        f"{common_prefix_length('min_back', 'max_back')} AS tail",
    ).filter(f"shortest - head - tail > {max_edits}")
    stripped = (
        join_lookup(members, affix_lengths, ["bucket"])
        .withColumn("length", expr("length(rest) - head - tail"))
        .withColumn("core", expr("substr(rest, head + 1, length)"))
    )

    def build_entry(probe: Probe) -> Column:
        fields = struct(
            xxhash64("bucket", probe.bucket("core", 0)).alias("bucket"),
            (col("indexed") & probe.is_own).alias("indexed"),
            overlay("core", lit(""), *probe.span()).alias("rest"),
        )
        return when(F.length("rest") - probe.shorter == col("shortest"), fields)

    entries = array_compact(array(*map(build_entry, Probe.all(max_edits))))
    return stripped.select(col("bucket").alias("parent"), "node", inline(entries))


def _has_earlier_duplicate(line: str, others: str, max_edits: int) -> str:
    """Build a short-circuiting SQL predicate that checks `others` for an earlier near-duplicate."""
    return f"""exists({others}, earlier ->
        bit_count(earlier.parities ^ {line}.parities) <= {4 * max_edits}
        AND earlier.place < {line}.place
        AND {edit_distance("earlier.line", f"{line}.line", max_edits)} <= {max_edits}
    )"""


def _find_sorted_neighbour_duplicates(
    line_texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the `node` of each line with an earlier near-duplicate among its sorted neighbours.

    This catches nearly every line in a dense cluster, such as lines that differ only by a counter.
    Those lines can skip probing their many buckets, but remain in them for other lines to match.
    """
    line_struct = struct("place", "parities", "line")
    partitioned = line_texts.repartitionByRange("line").withColumn(
        "slice", spark_partition_id()
    )
    window = Window.partitionBy("slice").orderBy("line")
    neighbours = collect_list(line_struct).over(
        window.rowsBetween(-SORTED_NEIGHBOUR_WINDOW, SORTED_NEIGHBOUR_WINDOW)
    )
    candidates = partitioned.select(
        "node", line_struct.alias("later"), neighbours.alias("others")
    )
    return candidates.filter(
        _has_earlier_duplicate("later", "others", max_edits)
    ).select("node")


def _near_repeats(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the `node` of each line with an earlier near-duplicate, skipping `is_known` lines."""
    entries = entries.withColumns({"probing": lit(True), "shifted": ~col("indexed")})
    plan = plan_tiles(entries, ceil(F.length("line") / LINE_CHARACTERS), TILE_LINES)
    line_struct = struct("node", "place", "shifted", "is_known", "parities", "line")
    tiles = pack_tiles(assign_tiles(entries, plan), line_struct)
    # Lines that share a segment probe for each other. Shifted probes are one-directional, so the
    # later line of the pair may be on the indexed side.
    both_directions_sql = """inline(array(
        struct(probing AS lines, indexed AS others),
        struct(indexed AS lines, filter(probing, probe -> probe.shifted) AS others)
    ))"""
    is_duplicate_sql = _has_earlier_duplicate("later", "others", max_edits)
    duplicates_sql = (
        f"filter(lines, later -> later.is_known IS NULL AND {is_duplicate_sql})"
    )
    return tiles.selectExpr(both_directions_sql).select(
        explode(expr(duplicates_sql)["node"]).alias("node")
    )
