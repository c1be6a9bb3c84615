"""Count byte-level BPE tokens without generating token ids."""

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, flatten, size, split, transform

from voicetally.llm.words import split_for_bpe, text_or_empty

# Limits for the per-task LRU cache of token counts. Longer words bypass the cache.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64

PairRanks = dict[tuple[bytes, bytes], int]


class MergeTable(NamedTuple):
    """BPE merge ranks, plus the special tokens that always count as a single token."""

    ranks: PairRanks
    special_tokens: tuple[str, ...] = ()


def read_merges(path: str) -> MergeTable:
    """Load the merge table of a byte-level BPE tokenizer from a `tokenizer.json` file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = not (pre_tokenizer.get("add_prefix_space") or config["normalizer"])
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The format maps printable non-space bytes to themselves and the rest to U+0100 onwards.
    placeholder_chars = map(chr, count(0x100))
    char_to_byte = {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 0x20
            else next(placeholder_chars)
        ): byte
        for byte in range(256)
    }
    ranks = {}
    for rank, merge in enumerate(config["model"]["merges"]):
        pair = merge.split(" ") if isinstance(merge, str) else merge
        ranks[tuple(bytes(map(char_to_byte.get, symbol)) for symbol in pair)] = rank
    return MergeTable(
        ranks, tuple(token["content"] for token in config["added_tokens"])
    )


def tokens_in_word(word: bytes, ranks: PairRanks) -> int:
    """Count the BPE tokens in `word` (byte length minus number of merges) in O(n log n).

    Symbols are stored in a doubly linked list. A min-heap orders the mergeable adjacent pairs by
    rank, then position. Entries made stale by an earlier merge are skipped when popped.
    """
    # The empty symbol never merges, so it serves as a sentinel at both ends and in deleted slots.
    symbols = [b"", *(word[i : i + 1] for i in range(len(word))), b""]
    prev_pos = list(range(-1, len(word) + 1))
    next_pos = list(range(1, len(word) + 3))
    heap = [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_pos[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        symbols[left], symbols[right] = symbols[left] + symbols[right], b""
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        for pos in (prev_pos[left], left):
            if (rank := ranks.get((symbols[pos], symbols[next_pos[pos]]))) is not None:
                heappush(heap, (rank, pos))
    return len(word) - num_merges


def count_tokens(
    docs: DataFrame, merge_table: MergeTable, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each text, without a shuffle.

    Pre-tokenization runs in Spark, and BPE is applied once per distinct word in a batch. Special
    tokens in the text count as one token each; none are inserted. Null or empty texts have 0
    tokens. Rows are processed independently, so duplicates are preserved.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(merge_table.ranks)

    @arrow_udf("bigint")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_uncached = partial(tokens_in_word, ranks=broadcast_ranks.value)
        count_cached = lru_cache(MAX_CACHED_WORDS)(count_uncached)
        for word_lists in batches:
            encoded = word_lists.flatten().dictionary_encode()
            counts = [
                (
                    count_cached
                    if len(word) <= MAX_CACHED_WORD_BYTES
                    else count_uncached
                )(word)
                for word in encoded.dictionary.cast(pa.large_binary()).to_numpy(
                    zero_copy_only=False
                )
            ]
            prefix_sums = np.cumulative_sum(
                np.int64(counts)[encoded.indices], include_initial=True
            )
            offsets = np.cumulative_sum(
                word_lists.value_lengths(), include_initial=True
            )
            yield pa.array(np.diff(prefix_sums[offsets]))

    segments = _split_on_special_tokens(text_or_empty(text), merge_table.special_tokens)
    words = flatten(transform(segments, lambda segment: split_for_bpe(segment)))
    return docs.withColumn("n_tokens", token_count_udf(words) + size(segments) - 1)


def _split_on_special_tokens(text: Column, special_tokens: tuple[str, ...]) -> Column:
    """Split `text` into the segments before, between and after its special tokens."""
    if not special_tokens:
        return array(text)
    return split(
        text, "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
