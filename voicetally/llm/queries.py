"""Entry points that run each corpus operator with production settings, given ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    reverse,
    sha2,
)

from voicetally.llm.bpe import BytePairCodec, pack_token_ids, read_ranks
from voicetally.llm.corpus import read_table, get_tokenizer_path
from voicetally.llm.embedding_dedup import find_near_duplicate_vectors
from voicetally.llm.language_id import LanguageModel
from voicetally.llm.licenses import scan_licenses
from voicetally.llm.line_dedup import dedup_lines
from voicetally.llm.mixing import assign_copies, assign_round_robin_weights
from voicetally.llm.neighbours import find_nearest_neighbours
from voicetally.llm.simhash import near_duplicate_groups
from voicetally.llm.token_counts import count_tokens, read_merges
from voicetally.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlPrefixRule,
    classify_urls,
    mine_block_rules,
    extract_path,
)
from voicetally.llm.words import text_or_empty, word_count
from voicetally.operators.joins import join_lookup
from voicetally.scratch import materialize
from voicetally.sources.inputs import spread

MERGES_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512

SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}

SOURCE_WEIGHTS = (5, 2, 1)
MIX_PARAMS = {"total": 1.5, "max_rate": 2.0}

URL_RULES = (
    UrlPrefixRule(ALLOW, "org", "/"),
    UrlPrefixRule(BLOCK, "example.org", "/es/"),
    UrlPrefixRule(BLOCK, "example.org", "/en/1"),
    UrlPrefixRule(ALLOW, "com", "/fr/"),
    UrlPrefixRule(BLOCK, "com", "/de/"),
)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and the ids of the matching sentences."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "sentence_ids")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    docs = spread(read_table(spark, folder, "documents"))
    return count_tokens(docs, read_merges(get_tokenizer_path(MERGES_FILE))).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    components = find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.9
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate document lines, dropping any within 5% or two edits of an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether to keep each page, using `URL_RULES` and block rules mined from the labels."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    mined_rules = mine_block_rules(
        _labelled_urls(pages, read_table(spark, folder, "labels"))
    )
    return classify_urls(pages, URL_RULES, mined_rules).drop("url")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, is_query=col("vec_id") % 20 == 0, count=20
    )


def encoded_document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 checksums of each document's token ids and of the decoded bytes."""
    codec = BytePairCodec(read_ranks(get_tokenizer_path(RANKS_FILE)))
    encoded = codec.encode(spread(read_table(spark, folder, "documents")))
    packed_ids = pack_token_ids(col("token_ids"))
    decoded = codec.decode(col("token_ids"))
    return encoded.select(
        "doc_id",
        (octet_length(packed_ids) / 4).cast("bigint").alias("n_tokens"),
        sha2(packed_ids, 256).alias("ids_sha256"),
        sha2(decoded, 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    docs = spread(read_table(spark, folder, "documents"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    with_copies = assign_copies(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        col("size"),
        **MIX_PARAMS
    )
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, holding out 20% of documents from training."""
    docs = read_table(spark, folder, "documents")
    model = LanguageModel.train(docs.filter(~is_held_out()))
    return model.identify(spread(docs)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        spread(read_table(spark, folder, "documents")), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from all training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each `url` to its `blocked` label, using the last number in its path as the `doc_id`."""
    reversed_id = regexp_extract(reverse(extract_path(col("url"))), "[0-9]+", 0)
    should_block = expr("quality = 0 OR toxic = 1")
    doc_labels = labels.groupBy("doc_id").agg(F.max(should_block).alias("blocked"))
    urls = pages.select("url", reverse(reversed_id).try_cast("bigint").alias("doc_id"))
    return join_lookup(urls, doc_labels, ["doc_id"])
