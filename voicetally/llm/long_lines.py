"""Near-duplicate detection for lines whose edit distance threshold grows with their length.

A line is split into `edits` + 1 segments, so any near-duplicate contains one of them unchanged.
Probing every length, segment and shift would be cubic in `edits`. Instead, each line indexes the
q-grams that start at every `stride`-th character, and each segment probes with `stride`
consecutive q-grams. However far the segment has shifted, one of them is in the index.

Q-grams are short, so chance matches grow quadratically with corpus size. However, if the segments
are treated as a ring, some unchanged segment is followed by one with at most one edit (the
pigeonring principle of Qin and Xiao, 2018). Each q-gram therefore carries hashes of the text that
follows it, which filter out chance matches within the join.

That join only keeps q-grams with at least one match. Small buckets are expanded into candidate
pairs; skewed buckets are handled by `line_families`.

Input schema: (node, place, line, length, edits).
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    encode,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    when,
)

from voicetally.llm import line_families
from voicetally.llm.columns import large_literal
from voicetally.llm.edit_distance import is_within
from voicetally.llm.meetings import find_matching_qgrams, join_candidate_pairs
from voicetally.operators.joins import join_lookup
from voicetally.scratch import Materializer, growing_table, interim_tables

# Q-grams are matched within length bands, whose bounds grow by this factor.
BAND_GROWTH = 1.3
# A larger stride gives fewer but shorter q-grams, which produce more chance matches.
MAX_STRIDE = 4
QGRAM_LENGTH = 14
# Only one pass's q-grams are on disk at a time. A pass covers this many characters, or this
# fraction of the total, whichever is larger.
PASS_CHARACTERS = 16_000_000
PASS_FRACTION = 1 / 16
# Equivalent limits for the text of the candidate pairs verified in one batch.
BATCH_CHARACTERS = 100_000_000
BATCH_FRACTION = 1 / 3
# Buckets with up to this many matched q-grams are paired directly: pairs never outnumber q-grams.
PAIRED_PIECES = 4
# Clusters with more than this many lines get a sorted-neighbourhood pass first.
CROWD_LINES = 64
# That pass compares each line with this many neighbours on each side in sort order.
SORTED_NEIGHBOUR_WINDOW = 8

_BANDS_SCHEMA = (
    "array<struct<low: bigint, high: bigint, stride: int, piece: int, half: int>>"
)
_BUCKET_MASK = 2**40 - 1
_MARK_BITS = 12
_MARK_MASK = 2**_MARK_BITS - 1

LengthBand = dict[str, int]


class SearchPass(NamedTuple):
    """A pass over the q-grams of adjacent `bands` that fall in hash partition `part` of `parts`."""

    bands: list[LengthBand]
    part: int = 0
    parts: int = 1


def find_long_line_duplicates(
    lines: DataFrame, min_length: int, percent: int, store: Materializer
) -> DataFrame:
    """Return the `node` of each line of length >= `min_length` with an earlier near-duplicate.

    The `edits` of such a line must be `percent` percent of its length, rounded down.
    """
    total_chars, max_length = (
        lines.agg(F.sum("length"), F.max("length")).fillna(0).first()
    )
    if max_length < min_length:
        return lines.select("node").limit(0)
    probe_lines = lines.filter(col("length") >= min_length)
    pass_capacity = max(PASS_CHARACTERS, total_chars * PASS_FRACTION)
    passes = _plan_passes(
        lines, _build_length_bands(min_length, max_length, percent), pass_capacity
    )
    duplicates, skewed_matches = lines.select("node").limit(0), None
    # All passes share one table and one pair join, so query plans don't grow with the pass count.
    with growing_table(lines.sparkSession) as append:

        def append_and_get_small_buckets(matches: DataFrame) -> DataFrame:
            nonlocal skewed_matches
            bucket_window = Window.partitionBy("bucket")
            is_skewed = count("*").over(bucket_window) > PAIRED_PIECES
            matches = append(
                matches.withColumn(
                    "leader", when(is_skewed, F.min("node").over(bucket_window))
                )
            )
            skewed_matches = matches.filter("leader IS NOT NULL")
            return matches.filter("leader IS NULL")

        for search_pass in passes:
            candidates = _candidates(
                probe_lines, lines, search_pass, percent, append_and_get_small_buckets
            )
        if not skewed_matches.isEmpty():
            duplicates, pairs = _search_skewed_buckets(
                skewed_matches, lines, percent, store
            )
            candidates = candidates.union(pairs)
        unverified_pairs = store(candidates.distinct())
    batch_capacity = max(BATCH_CHARACTERS, total_chars * BATCH_FRACTION)
    return _verify_candidates(
        unverified_pairs, duplicates, lines, batch_capacity, store
    )


def _search_skewed_buckets(
    matches: DataFrame, lines: DataFrame, percent: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the `node` of each within-cluster duplicate, and the (node, other) pairs to verify."""
    with interim_tables(lines.sparkSession) as store_temp:
        members = store_temp(line_families.find_families(matches, lines, store_temp))
        cluster_sizes = members.groupBy("family").agg(count("*").alias("family_lines"))
        clustered = store_temp(
            join_lookup(members, cluster_sizes.filter("family_lines > 1"), ["family"])
        )
        duplicates = store_temp(
            _find_sorted_neighbour_duplicates(
                clustered.filter(col("family_lines") > CROWD_LINES)
            )
        )
        tile_duplicates = line_families.find_duplicates_within_clusters(
            _disable_duplicate_probes(clustered, duplicates)
        )
        duplicates = store(duplicates.union(tile_duplicates).distinct())
        lookback = math.ceil(100 / percent) + MAX_STRIDE - 1
        members = _disable_duplicate_probes(members, duplicates)
        pairs = line_families.find_cross_cluster_candidates(
            matches, members, _qgram_match_condition(percent), lookback, store_temp
        )
        return duplicates, store(pairs.distinct())


def _disable_duplicate_probes(members: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Clear `probing` for known `duplicates`, keeping their rows so other lines can match them."""
    flagged = members.join(duplicates.withColumn("is_known", lit(True)), "node", "left")
    return flagged.withColumn("probing", expr("probing AND is_known IS NULL")).drop(
        "is_known"
    )


def _build_length_bands(
    min_length: int, max_length: int, percent: int
) -> list[LengthBand]:
    """Build length bands whose q-grams fit the segments of any line that could match the band.

    Two substrings of `half` characters also fit in a segment, with two characters to spare.
    """
    bands, low = [], 0
    while low <= max_length:
        high = math.ceil(max(low, min_length) * BAND_GROWTH)
        min_probe_length = max(min_length, low * 100 // (100 + percent))
        segment_length = max(
            1, min_probe_length * 100 // (min_probe_length * percent + 100)
        )
        stride = max(1, min(MAX_STRIDE, segment_length - QGRAM_LENGTH + 1))
        sizes = {
            "stride": stride,
            "piece": segment_length - stride + 1,
            "half": max(0, segment_length // 2 - 1),
        }
        bands.append({"low": low, "high": high} | sizes)
        low = high + 1
    return bands


def _assign_length_bands(
    lines: DataFrame, bands: list[LengthBand], percent: int = 0
) -> DataFrame:
    """Explode each line into one row per band within `percent` percent of its length."""
    tolerance = expr(f"bigint(length) * {percent} DIV 100")
    lower = col("length") - tolerance
    upper = col("length") + tolerance
    matching_bands = F.filter(
        large_literal(bands, _BANDS_SCHEMA),
        lambda b: (b["low"] <= upper) & (b["high"] >= lower),
    )
    # Literal bounds can be pushed down to the scan to skip lines in other bands.
    min_length = bands[0]["low"] * 100 // (100 + percent)
    max_length = bands[-1]["high"] * 100 // (100 - percent)
    return lines.filter(col("length").between(min_length, max_length)).select(
        "*", inline(matching_bands)
    )


def _plan_passes(
    lines: DataFrame, bands: list[LengthBand], capacity: float
) -> Iterator[SearchPass]:
    """Yield passes of up to `capacity` characters, merging small bands and splitting large ones."""
    chars_by_length = lines.groupBy("length").agg(F.sum("length").alias("characters"))
    chars_by_band = dict(
        _assign_length_bands(chars_by_length, bands)
        .groupBy("low")
        .sum("characters")
        .collect()
    )
    pending_bands, pending_chars = [], 0
    for band in (band for band in bands if band["low"] in chars_by_band):
        band_chars = chars_by_band[band["low"]]
        if pending_bands and pending_chars + band_chars > capacity:
            yield SearchPass(pending_bands)
            pending_bands, pending_chars = [], 0
        if band_chars > capacity:
            parts = math.ceil(band_chars / capacity)
            yield from (SearchPass([band], part, parts) for part in range(parts))
        else:
            pending_bands = [*pending_bands, band]
            pending_chars = pending_chars + band_chars
    if pending_bands:
        yield SearchPass(pending_bands)


def _candidates(
    asking: DataFrame,
    offering: DataFrame,
    turn: SearchPass,
    percent: int,
    chosen: Callable[[DataFrame], DataFrame] = lambda matches: matches,
) -> DataFrame:
    """Return (node, other) pairs where `other` contains a q-gram from a segment of `node`.

    `asking` is the probe side, `offering` is the index side, and `chosen` selects the matched
    q-grams to pair. A q-gram's `spot` packs its start offset and the number of characters from
    there to the end of the line.
    """

    def encode_lines(lines: DataFrame, tolerance_percent: int) -> DataFrame:
        # UTF-32 is fixed-width, so a q-gram can be sliced by offset without scanning the line.
        ring = encode(expr("line || left(line, 2 * half + 2)"), "UTF-32")
        return _assign_length_bands(lines, turn.bands, tolerance_percent).withColumn(
            "raw", ring
        )

    def substring_sql(offset: str, length: str) -> str:
        return f"substr(raw, 4 * (start + {offset}) + 1, 4 * ({length}))"

    def extract_qgrams(starts: DataFrame, *shifts: int) -> DataFrame:
        offsets = ["piece", *(f"piece + half + {1 + shift}" for shift in shifts)]
        context_hashes = " | ".join(
            f"shiftleft(xxhash64({substring_sql(offset, 'half')}) & {_MARK_MASK}, {n * _MARK_BITS})"
            for n, offset in enumerate(offsets)
        )
        bucket = f"xxhash64(low, {substring_sql('0', 'piece')}) & {_BUCKET_MASK}"
        if turn.parts > 1:
            # Spark would propagate a filter on `bucket` across the joins, preventing shuffle reuse.
            partition = f"pmod(xxhash64({substring_sql('0', 'piece')}), {turn.parts})"
            starts = starts.filter(f"{partition} = {turn.part}")
        packed_position = "coalesce(shiftleft(start, 32) | (length - start), 0)"
        return starts.selectExpr(
            f"{bucket} AS bucket",
            "node",
            f"{packed_position} AS spot",
            f"{context_hashes} AS marks",
        )

    num_chars = "least(length, octet_length(raw) DIV 4)"
    probe_starts = (
        encode_lines(asking, percent)
        .withColumn(
            "n",
            expr(f"explode(sequence(0, least((edits + 1) * stride, {num_chars}) - 1))"),
        )
        .withColumn(
            "start", expr("(n DIV stride) * length DIV (edits + 1) + n % stride")
        )
    )
    index_starts = (
        encode_lines(offering, 0)
        .filter("length >= piece")
        .withColumn(
            "start", expr(f"explode(sequence(0L, {num_chars} - piece, bigint(stride)))")
        )
    )
    matches = find_matching_qgrams(
        extract_qgrams(probe_starts, -1, 0, 1),
        extract_qgrams(index_starts, 0),
        _qgram_match_condition(percent),
    )
    return join_candidate_pairs(chosen(matches), _qgram_match_condition(percent))


def _qgram_match_condition(percent: int) -> str:
    """Return the SQL position and context filter for equal q-grams from different lines.

    The text after the q-gram may contain one edit, so either its first `half` characters match in
    both lines, or the next `half` do, shifted by at most one position.
    """

    def hashes_match(probe_slot: int, index_slot: int) -> str:
        probe_hash = f"shiftright(marks, {probe_slot * _MARK_BITS})"
        index_hash = f"shiftright(other_marks, {index_slot * _MARK_BITS})"
        return f"(({probe_hash} ^ {index_hash}) & {_MARK_MASK}) = 0"

    prefix_len, other_prefix_len = (
        f"shiftright({column}, 32)" for column in ("spot", "other_spot")
    )
    suffix_len, other_suffix_len = (
        f"({column} & {2**32 - 1})" for column in ("spot", "other_spot")
    )
    # The length differences before and after the q-gram sum to a lower bound on the edit distance.
    min_edits = f"abs({prefix_len} - {other_prefix_len}) + abs({suffix_len} - {other_suffix_len})"
    within_threshold = (
        f"100 * ({min_edits}) <= ({prefix_len} + {suffix_len}) * {percent}"
    )
    context_matches = " OR ".join(
        [hashes_match(0, 0), *(hashes_match(slot, 1) for slot in (1, 2, 3))]
    )
    return f"node != other_node AND ({context_matches}) AND {within_threshold}"


def _verify_candidates(
    pairs: DataFrame,
    duplicates: DataFrame,
    lines: DataFrame,
    capacity: float,
    store: Materializer,
) -> DataFrame:
    """Return the known `duplicates` plus each `node` whose `other` is an earlier near-duplicate.

    Pairs are joined to their text in batches of about `capacity` characters. Confirmed duplicates
    are skipped in later batches, so each line is compared with its earliest candidate first.
    """
    unresolved = lines.select("node", "place", "length").join(
        duplicates, "node", "anti"
    )
    with_positions = join_lookup(pairs, unresolved, ["node"])
    with_positions = join_lookup(
        with_positions, lines.selectExpr("node AS other", "place AS earlier"), ["other"]
    )
    is_fallback = (
        col("earlier") > F.min("earlier").over(Window.partitionBy("node"))
    ).alias("spare")
    pairs = store(
        with_positions.filter("earlier < place").select(
            "node", "other", "length", is_fallback
        )
    )
    batches = []
    for fallback, num_chars in sorted(pairs.groupBy("spare").sum("length").collect()):
        num_batches = math.ceil(num_chars / capacity)
        filter_prefix = (
            f"spare = {fallback} AND pmod(xxhash64(node, other), {num_batches})"
        )
        batches += [
            pairs.filter(f"{filter_prefix} = {n}")["node", "other"]
            for n in range(num_batches)
        ]
    for batch_index, batch in enumerate(batches):
        with interim_tables(lines.sparkSession) as store_temp:
            batch = (
                store_temp(join_lookup(batch, duplicates, ["node"], "anti"))
                if batch_index
                else batch
            )
            duplicates = store(
                duplicates.union(_compared(batch, lines, store_temp)).distinct()
            )
    return duplicates


def _compared(pairs: DataFrame, lines: DataFrame, store: Materializer) -> DataFrame:
    """Return the `node` of each pair whose texts are within the edit distance threshold."""
    candidate_nodes = pairs.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    candidate_lines = store(lines.join(store(candidate_nodes), "node", "semi"))
    other_lines = candidate_lines.selectExpr(
        "node AS other", "struct(place, line) AS earlier"
    )
    text_pairs = join_lookup(
        join_lookup(pairs, candidate_lines, ["node"]), other_lines, ["other"]
    )
    return text_pairs.filter(_is_earlier_duplicate()).select("node")


def _find_sorted_neighbour_duplicates(large_clusters: DataFrame) -> DataFrame:
    """Return the `node` of each line with an earlier near-duplicate nearby in sort order.

    This resolves most of a large near-duplicate cluster, so those lines need not probe its tiles.
    """
    partitioned = large_clusters.repartitionByRange("line").withColumn(
        "slice", spark_partition_id()
    )
    window = Window.partitionBy("slice").orderBy("line")
    window = window.rowsBetween(-SORTED_NEIGHBOUR_WINDOW, SORTED_NEIGHBOUR_WINDOW)
    member = line_families.member_struct()
    with_neighbours = partitioned.withColumns(
        {"later": member, "others": collect_list(member).over(window)}
    )
    is_duplicate = (
        f"if(probing, {line_families.has_earlier_duplicate('others')}, false)"
    )
    return with_neighbours.filter(is_duplicate).select("node")


def _is_earlier_duplicate() -> str:
    return f"if(earlier.place < place, {is_within('earlier.line', 'line', 'edits')}, false)"
