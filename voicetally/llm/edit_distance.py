"""Banded bit-parallel edit distance as a SQL expression (Myers 1999; Hyyrö 2003).

The functions take and return SQL strings, where bit arithmetic is more readable than in Column calls.
"""

# The band of 2 * limit + 1 diagonals must fit in a signed 64-bit integer, with room for a carry.
MAX_EDIT_LIMIT = 30
# Spark's levenshtein rescans the string for every matrix row, which is slow beyond this length.
LONG_STRING_THRESHOLD = 5_000
# Chunk size, anchor length and maximum anchor offset, in characters. Strings spanning several chunks
# are first compared chunk by chunk, split where both contain the same anchor at most DRIFT apart.
STRETCH, ANCHOR, DRIFT = 100, 12, 40


def _let(name: str, value: str, body: str) -> str:
    return f"aggregate(array(), {value}, (bound, none) -> bound, {name} -> {body})"


def edit_distance(a: str, b: str, limit: int) -> str:
    """Compute the Levenshtein distance between two strings in code points, capped at `limit + 1`."""
    if not 0 <= limit <= MAX_EDIT_LIMIT:
        raise ValueError(f"the limit must be between 0 and {MAX_EDIT_LIMIT}")
    char_arrays = ", ".join(
        f"array_remove(split(core.{s}, ''), '') AS {s}" for s in "ab"
    )
    banded = _let(
        "chars",
        f"struct({char_arrays})",
        _banded_edit_distance("chars.a", "chars.b", limit),
    )
    return f"""if(
        abs(length({a}) - length({b})) > {limit},
        {limit + 1},
        {_let("core", _strip_common_affixes(a, b), banded)}
    )"""


def is_within(a: str, b: str, limit: str) -> str:
    """Check whether two strings are at most `limit` edits apart, for an arbitrary per-row `limit`.

    The band may not fit in 64 bits, so Spark's banded `levenshtein` is the fallback. Long strings
    try `is_within_chunked_distance` first, and very long ones also try the widest bit-parallel band.
    """
    banded = edit_distance("core.a", "core.b", MAX_EDIT_LIMIT)
    chunked_match = is_within_chunked_distance("core.a", "core.b", limit)
    within_limit = f"""(length(core.a) > {4 * STRETCH} AND {chunked_match})
        OR (length(core.a) > {LONG_STRING_THRESHOLD} AND {banded} <= least({limit}, {MAX_EDIT_LIMIT}))
        OR levenshtein(core.a, core.b, int({limit})) >= 0"""
    return f"""if(
        abs(length({a}) - length({b})) > {limit},
        false,
        {_let("core", _strip_common_affixes(a, b), within_limit)}
    )"""


def is_within_chunked_distance(a: str, b: str, limit: str) -> str:
    """Check whether the edit distances of the strings' aligned chunks sum to at most `limit`.

    For any split, the sum is an upper bound on the distance, so true is conclusive but false is not.
    """

    def chunk_distance(x: str, y: str) -> str:
        return f"if({x} = {y}, 0, levenshtein({x}, {y}, rest.spare))"

    consume_chunk = _let(
        "edits",
        chunk_distance("left(rest.a, rest.ahead)", "left(rest.b, met - 1)"),
        f"""struct(
            substr(rest.a, rest.ahead + 1) AS a, substr(rest.b, met) AS b,
            if(edits < 0, -1, rest.spare - edits) AS spare, {STRETCH} AS ahead
        )""",
    )
    extend_chunk = (
        f"struct(rest.a, rest.b, rest.spare, rest.ahead + {STRETCH} AS ahead)"
    )
    anchor_pos = f"""locate(
        substr(rest.a, rest.ahead + 1, {ANCHOR}),
        left(rest.b, rest.ahead + {DRIFT + ANCHOR}),
        rest.ahead + 1 - {DRIFT}
    )"""
    should_abort = f"(rest.spare < 0 OR rest.ahead > {LONG_STRING_THRESHOLD})"
    return f"""aggregate(
        array_repeat(0, int((length({a}) - {ANCHOR}) DIV {STRETCH})),
        struct({a} AS a, {b} AS b, int({limit}) AS spare, {STRETCH} AS ahead),
        (rest, step) -> if({should_abort}, rest, {_let("met", anchor_pos, f"if(met = 0, {extend_chunk}, {consume_chunk})")}),
        rest -> if({should_abort}, false, {chunk_distance("rest.a", "rest.b")} >= 0)
    )"""


def bigram_parity_bits(text: str) -> str:
    """Compute a 64-bit signature holding the count parity of each character bigram hash bucket.

    One edit flips at most four bits, so most dissimilar texts can be ruled out cheaply.
    """
    bits = "transform(chars, (c, i) -> shiftleft(1L, hash(c, get(chars, i + 1)) & 63))"
    return _let(
        "chars", f"split({text}, '')", f"aggregate({bits}, 0L, (odd, bit) -> odd ^ bit)"
    )


def common_prefix_length(a: str, b: str) -> str:
    """Find the length in characters of two strings' common prefix by binary search."""
    exponents = f"sequence(cast(log2(octet_length({a}) + 1) AS INT), 0, -1)"
    return f"""aggregate(
        transform({exponents}, power -> shiftleft(1, power)),
        0,
        (n, width) -> if(substr({a}, n + 1, width) = substr({b}, n + 1, width), n + width, n),
        n -> least(n, length({a}))
    )"""


def _strip_common_affixes(a: str, b: str) -> str:
    """Return a struct (a, b) with the common prefix and suffix removed.

    Each of two passes strips the common prefix and reverses the remainder.
    """
    remainders = "struct(reverse(substr(two.a, same + 1)) AS a, reverse(substr(two.b, same + 1)) AS b)"
    strip_and_reverse = _let("same", common_prefix_length("two.a", "two.b"), remainders)
    return f"aggregate(array(1, 2), struct({a} AS a, {b} AS b), (two, turn) -> {strip_and_reverse})"


def _banded_edit_distance(a: str, b: str, limit: int) -> str:
    """Compute the edit distance of two character arrays whose lengths differ by at most `limit`.

    Each column of the DP matrix is stored only within `limit` of the main diagonal, as two bit
    vectors marking vertical deltas of +1 (`more`) and -1 (`less`). `edits` tracks the diagonal that
    ends in the last cell. It never decreases, so updates stop once it exceeds `limit`.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    upper_mask = (1 << limit) - 1
    match_mask = " | ".join(
        f"if(get({a}, i + {bit - limit}) = c, {1 << bit}L, 0L)"
        for bit in range(2 * limit + 1)
    )
    # Bit vectors for cells with a diagonal delta of 0, and with a horizontal delta of +1 or -1.
    diag_zero = (
        f"((((same & s.more) + s.more) ^ s.more) | same | s.less) & {band_mask}L"
    )
    horiz_pos = "(s.less | ~(level | s.more))"
    horiz_neg = "(level & s.more)"
    next_state = f"""struct(
        ({horiz_neg} | ~(shiftright(level, 1) | {horiz_pos})) & {band_mask}L AS more,
        shiftright(level, 1) & {horiz_pos} AS less,
        s.edits + 1 - getbit(level, {limit} + size({a}) - size({b})) AS edits
    )"""
    return f"""aggregate(
        transform({b}, (c, i) -> {match_mask}),
        struct({band_mask ^ upper_mask}L AS more, {upper_mask}L AS less, abs(size({a}) - size({b})) AS edits),
        (s, same) -> if(s.edits > {limit}, s, {_let("level", diag_zero, next_state)}),
        s -> s.edits
    )"""
