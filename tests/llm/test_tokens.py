"""Test token counts, encoding and decoding against the reference tokenizer libraries."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col
from tokenizers import Tokenizer

from tests.helpers import get_physical_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    passthrough_columns_unchanged,
    with_passthrough_columns,
    create_docs_df,
)
from voicetally.llm import queries
from voicetally.llm.bpe import BytePairCodec, read_ranks
from voicetally.llm.corpus import get_tokenizer_path
from voicetally.llm.token_counts import count_tokens, read_merges, tokens_in_word
from voicetally.llm.words import split_for_bpe
from voicetally.scratch import materialize

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def build_tiktoken_encoding(
    tokens: list[bytes], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(queries.MERGES_FILE))


@pytest.fixture(scope="module")
def merges():
    return read_merges(get_tokenizer_path(queries.MERGES_FILE))


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(read_ranks(get_tokenizer_path(queries.RANKS_FILE)))


@pytest.fixture(scope="module")
def encoding(codec) -> tiktoken.Encoding:
    return build_tiktoken_encoding(codec.tokens)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(spark, pattern):
    all_chars = "".join(chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000)
    byte_encoding = build_tiktoken_encoding(
        [bytes([byte]) for byte in range(256)], pattern
    )
    matches = split_for_bpe(col("text"), pattern)
    matched_df = create_docs_df(spark, [all_chars]).select(array_join(matches, ""))
    assert (
        matched_df.first()[0]
        == bytes(byte_encoding.encode_ordinary(all_chars)).decode()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(word=st.text("aenst é", max_size=40).map(str.encode) | st.binary(max_size=20))
def test_heap_merge_token_count_matches_tiktoken(merges, encoding, word):
    expected = len(encoding._encode_single_piece(word)) if word else 0
    assert tokens_in_word(word, merges.ranks) == expected


def test_sample_corpus_token_counts_match_tokenizer(
    spark, corpus, documents, tokenizer
):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.document_token_counts(spark, corpus))
    }
    assert len(rows_by_id) == len(documents)
    for doc in documents:
        count = len(tokenizer.encode(doc["text"], add_special_tokens=False))
        expected = [doc["doc_id"], len(doc["text"].encode()), count, count > 512]
        assert [*rows_by_id[doc["doc_id"]].values()] == expected


def test_edge_case_token_counts_match_tokenizer(spark, merges, tokenizer):
    docs_df = with_passthrough_columns(
        create_docs_df(spark, EDGE_CASE_TEXTS), "n_tokens"
    )
    counts_df = count_tokens(docs_df.union(docs_df), merges)
    rows = collect_rows(counts_df)
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and passthrough_columns_unchanged(rows)
    for row in rows:
        assert row["n_tokens"] == len(
            tokenizer.encode(row["text"] or "", add_special_tokens=False)
        )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and counts_df.filter("n_tokens = 0").count() == 4
    )


def test_read_merges_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(get_tokenizer_path("word_bpe_49k.json"))


def test_sample_corpus_digests_match_tiktoken(spark, corpus, documents, encoding):
    digests_df = queries.encoded_document_digests(spark, corpus)
    assert get_physical_plan(digests_df).count(") ArrowEvalPython") == 2
    # The fold expression references the rank map as a subquery, so it is not copied into each row.
    assert "zip_with(array(Subquery" in get_physical_plan(digests_df)
    rows_by_id = {row["doc_id"]: row for row in collect_rows(digests_df)}
    assert len(rows_by_id) == len(documents)
    for doc in documents:
        token_ids = encoding.encode_ordinary(doc["text"])
        assert rows_by_id[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }


@pytest.mark.parametrize("dictionary_words", [0, 900])
def test_edge_case_texts_round_trip_at_any_dictionary_size(
    spark, codec, encoding, dictionary_words
):
    docs_df = with_passthrough_columns(
        create_docs_df(spark, [*EDGE_CASE_TEXTS, "x"]), "token_ids"
    )
    encoded_df = codec.encode(materialize(docs_df), dictionary_words=dictionary_words)
    rows = collect_rows(
        encoded_df.withColumn("decoded", codec.decode(col("token_ids")))
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and passthrough_columns_unchanged(rows)
    for row in rows:
        assert row["token_ids"] == encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_alternate_vocabulary_entries_encode_to_their_own_rank(spark):
    tokens = read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    vocab_df = spark.createDataFrame(list(enumerate(tokens)), "rank int, token binary")
    words_df = vocab_df.selectExpr("rank", "string(token) AS text").filter(
        "is_valid_utf8(text)"
    )
    encoded_df = BytePairCodec(tokens, pattern="(?s).+").encode(words_df)
    assert (
        encoded_df.filter("token_ids = array(rank)").count()
        == words_df.count()
        > 45_000
    )


def test_decode_skips_null_and_unknown_ids(spark, codec):
    ids_df = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), ([],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(codec.decode(col("ids"))).collect()
    assert [row[0] for row in decoded] == [b"ab", b"", None]
