"""Byte-level BPE that applies ranked merges to distinct words with Spark higher-order functions.

During encoding, each token is represented by a one-character symbol whose code point is its rank
plus `_FIRST_SYMBOL`. Symbols are always four bytes long and sort by rank, and a single `replace`
merges every occurrence of a pair from left to right.

Only the dictionary lookup runs in Python. A second Python UDF after the merges would keep a second
worker process alive per core, outside the executor heap.
"""

import base64
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrow_udf,
    call_function,
    coalesce,
    col,
    crc32,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from voicetally.llm.columns import let, large_literal, with_derived_columns
from voicetally.llm.words import SPLIT_PATTERN, split_for_bpe, text_or_empty
from voicetally.scratch import interim_tables, new_scratch_path
from voicetally.sources.files import HadoopFileSystem, resolve_arrow_filesystem

# Every task loads the dictionary of encoded words. These limits cap it at about 35 MB in practice,
# and at 170 MB in the worst case, where every word has the maximum length and no merges.
MAX_DICTIONARY_WORDS = 1_000_000
MAX_DICTIONARY_WORD_BYTES = 32

_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
_BUCKETS = 2**17


def read_ranks(path: str) -> list[bytes]:
    """Read a rank file into a token list indexed by rank. Each line is a base64 token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


class BytePairCodec:
    """Encodes and decodes text using `tokens`, a trained BPE vocabulary ordered by rank."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        symbols = {
            token: chr(_FIRST_SYMBOL + rank) for rank, token in enumerate(tokens)
        }
        self._byte_symbols = "".join(symbols[bytes([byte])] for byte in range(256))
        self._rank_map = _rank_map(symbols)

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        dictionary_words: int = MAX_DICTIONARY_WORDS,
    ) -> DataFrame:
        """Add `token_ids`, the encoding of the full text without special tokens.

        Up to `dictionary_words` of the most frequent words are encoded once and stored in a
        dictionary. Documents look their words up in it, which avoids shuffling the text. Words
        missing from the dictionary are encoded inline with the same merges.

        Null or empty text produces no IDs. Rows are encoded independently, preserving duplicates.
        """
        words = split_for_bpe(text_or_empty(text_col), self.pattern)
        words_df = docs.select(explode(words).alias("word"))
        fs, path = resolve_arrow_filesystem(
            self._write_dictionary(words_df, dictionary_words)
        )

        @arrow_udf("array<struct<ids: array<int>, rare: string>>")
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dictionary = pq.read_table(path, filesystem=fs, use_threads=False)
            for word_lists in batches:
                # Arrow's pool would otherwise retain memory freed by the read and earlier batches.
                pa.default_memory_pool().release_unused()
                yield _split_into_runs(word_lists, dictionary)

        def encode_rare_words(rank_map: Column, runs: Column) -> Column:
            return transform(
                runs,
                lambda run: array(
                    run["ids"], _symbols_to_ids(self._fold(rank_map, run["rare"]))
                ),
            )

        # The UDF is deterministic, but marking it otherwise avoids re-encoding on each use of the IDs.
        runs = look_up.asNondeterministic()(words)
        encoded_df = self._with_rank_map(docs, "token_ids", encode_rare_words, runs)
        return encoded_df.withColumn("token_ids", flatten(flatten("token_ids")))

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes, skipping null and unknown IDs. A null array returns null."""
        vocab = large_literal(
            [token.decode("latin-1") for token in self.tokens], "array<string>"
        )
        token_strings = transform(ids, lambda rank: get(vocab, rank.try_cast("int")))
        # Without an alias, the generated column name would contain the entire vocabulary.
        return F.encode(array_join(token_strings, ""), "ISO-8859-1").alias("decoded")

    def _with_rank_map(
        self,
        df: DataFrame,
        name: str,
        func: Callable[[Column, Column], Column],
        value: Column,
    ) -> DataFrame:
        """Add `func(rank_map, value)` as the column `name`.

        The rank map is passed as a scalar subquery, which the optimizer inlines. Embedding it as a
        literal would add megabytes to every query plan string that Spark retains.
        """

        def apply(rank_map: Column) -> dict[str, Column]:
            return {name: element_at(zip_with(array(rank_map), array(value), func), 1)}

        return with_derived_columns(
            df, df.sparkSession.createDataFrame(self._rank_map).scalar(), apply
        )

    def _fold(self, rank_map: Column, word: Column) -> Column:
        """Encode a word's bytes as symbols, merging the lowest-ranked pair until no merge applies."""
        latin1_word = F.decode(word.cast("binary"), "ISO-8859-1")
        symbols = translate(
            latin1_word, bytes(range(256)).decode("latin-1"), self._byte_symbols
        )

        def make_state(symbols: Column, done: bool) -> Column:
            return struct(symbols.alias("symbols"), lit(done).alias("done"))

        def look_up_merge(pair: Column) -> Column:
            """Return the bucket text after the pair, starting at "=", or the whole bucket on a miss."""
            bucket = get(rank_map, (crc32(pair) % _BUCKETS).cast("int"))
            return call_function("substring_index", bucket, pair, lit(-1))

        def merge_step(acc: Column, _: Column) -> Column:
            def apply_best_merge(pairs: Column, merges: Column) -> Column:
                best = array_min(merges)
                pair = element_at(pairs, array_position(merges, best).cast("int"))
                merged = replace(acc["symbols"], pair, substring(best, 2, 1))
                is_done = ~best.startswith("=")
                return when(is_done, make_state(acc["symbols"], True)).otherwise(
                    make_state(merged, False)
                )

            next_state = let(
                _neighbours(acc["symbols"]),
                lambda pairs: let(
                    transform(pairs, look_up_merge), partial(apply_best_merge, pairs)
                ),
            )
            return when(acc["done"], acc).otherwise(next_state)

        steps = array_repeat(lit(0), octet_length(word) - 1)
        return aggregate(
            steps, make_state(symbols, False), merge_step, lambda acc: acc["symbols"]
        )

    def _write_dictionary(self, words_df: DataFrame, capacity: int) -> str:
        """Write (word, symbols) for up to `capacity` of the most frequent words and return the path."""
        spark = words_df.sparkSession
        path = new_scratch_path(spark, "dictionary")
        counts = (
            words_df.filter(octet_length("word") <= MAX_DICTIONARY_WORD_BYTES)
            .groupBy("word")
            .count()
        )
        with interim_tables(spark) as store:
            # On this log scale, even the largest corpus has only a few hundred frequency levels.
            word_levels = store(
                counts.select("word", floor(8 * log2("count")).alias("level"))
            )
            levels = []
            for level, num_words in sorted(
                word_levels.groupBy("level").count().collect(), reverse=True
            ):
                capacity -= num_words
                if capacity >= 0:
                    levels.append(level)
            frequent_df = word_levels.filter(col("level").isin(levels))
            repartitioned_df = frequent_df.repartition(
                spark.sparkContext.defaultParallelism
            )
            encoded_df = self._with_rank_map(
                repartitioned_df, "symbols", self._fold, col("word")
            )
            encoded_df.select("word", "symbols").write.parquet(path)
        return HadoopFileSystem(spark, path).qualified(path)


def pack_token_ids(ids: Column) -> Column:
    """Pack token IDs as little-endian uint32 bytes, the format that training jobs read."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<u4")
        return pa.array(
            [part.tobytes() for part in np.split(flat_ids, _offsets(id_lists)[1:-1])]
        )

    return pack(ids)


def _neighbours(symbols: Column) -> Column:
    """Return all adjacent symbol pairs, or the symbol itself if there is only one."""

    def extract_pairs(raw: Column) -> Column:
        last = greatest(octet_length(raw) - _SYMBOL_BYTES, lit(1))
        starts = sequence(lit(1), last, lit(_SYMBOL_BYTES))
        return transform(starts, lambda start: substring(raw, start, 2 * _SYMBOL_BYTES))

    return let(symbols.cast("binary"), extract_pairs).cast("array<string>")


def _symbols_to_ids(symbols: Column) -> Column:
    """Convert a symbol string to an array of token IDs. Null becomes an empty array."""
    chars = array_remove(split(coalesce(symbols, lit("")), ""), "")
    return transform(chars, lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL)


def _symbols_to_id_lists(strings: pa.Array) -> pa.Array:
    """Convert each symbol string in an Arrow array to a list of token IDs."""
    code_points = np.frombuffer("".join(strings.to_pylist()).encode("utf-32-le"), "<i4")
    offsets = np.cumulative_sum(pc.binary_length(strings), include_initial=True)
    return pa.ListArray.from_arrays(
        offsets // _SYMBOL_BYTES, code_points - _FIRST_SYMBOL
    )


def _offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return np.cumulative_sum(lists.value_lengths().fill_null(0), include_initial=True)


def _split_into_runs(word_lists: pa.Array, dictionary: pa.Table) -> pa.Array:
    """Split each text into runs: the `ids` of dictionary words, then an optional `rare` word."""
    words = word_lists.flatten()
    text_offsets = _offsets(word_lists)
    dict_encoded = words.dictionary_encode()
    matched = dictionary.filter(pc.is_in(dictionary["word"], dict_encoded.dictionary))
    indices = pc.index_in(dict_encoded.dictionary, matched["word"]).take(
        dict_encoded.indices
    )
    is_rare = indices.is_null().to_numpy(zero_copy_only=False)
    run_offsets = np.union1d(text_offsets, np.flatnonzero(is_rare) + 1)
    symbols = matched["symbols"].combine_chunks().take(indices).fill_null("")
    run_symbols = pc.binary_join(pa.ListArray.from_arrays(run_offsets, symbols), "")
    last_indices = run_offsets[1:] - 1
    rare_words = words.take(pa.array(last_indices, mask=~is_rare[last_indices]))
    runs = pa.StructArray.from_arrays(
        [_symbols_to_id_lists(run_symbols), rare_words], ["ids", "rare"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(run_offsets, text_offsets), runs)


def _rank_map(symbols: dict[bytes, str]) -> pa.Table:
    """Build hash buckets with a "pair=merged;" entry for each pair that forms a later-ranked token.

    A native Spark map would need a linear scan per lookup. Each bucket starts with "~" so that
    lookup misses sort after all hits.
    """
    buckets = [b"~"] * _BUCKETS
    for token, merged in symbols.items():
        for split_at in range(1, len(token)):
            pair = symbols.get(token[:split_at], merged) + symbols.get(
                token[split_at:], merged
            )
            if max(pair) < merged:
                buckets[
                    zlib.crc32(pair.encode()) % _BUCKETS
                ] += f"{pair}={merged};".encode()
    return pa.table({"rank_map": pa.array([buckets], pa.list_(pa.string()))})
