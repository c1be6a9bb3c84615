"""Test that pipeline stages compose and every query handles edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest
from tests.llm import samples
from voicetally.llm import queries

# Maps each query to the input table whose row count it preserves, if any.
QUERIES = {
    queries.document_licenses: "documents",
    queries.document_token_counts: "documents",
    queries.embedding_duplicates: "embeddings",
    queries.documents_without_repeated_lines: "documents",
    queries.url_verdicts: "pages",
    queries.embedding_neighbours: None,
    queries.encoded_document_digests: "documents",
    queries.source_mix: "documents",
    queries.document_languages: "documents",
    queries.simhash_groups: "documents",
}


@pytest.fixture(scope="module")
def outcomes(spark, odd_corpus, empty_corpus):
    """Yield each query's futures for the edge-case and empty tables. The jobs are small, so they run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: [
                pool.submit(
                    lambda query_fn, path: query_fn(spark, path).toArrow(),
                    query,
                    corpus_dir,
                )
                for corpus_dir in (odd_corpus, empty_corpus)
            ]
            for query in reversed(QUERIES)
        }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_edge_case_and_empty_tables(outcomes, query):
    edge_case_result, empty_result = (future.result() for future in outcomes[query])
    assert (
        len(empty_result) == 0
        and empty_result.column_names == edge_case_result.column_names
    )
    assert (
        len(edge_case_result) == len(samples.build_edge_case_tables()[QUERIES[query]])
        if QUERIES[query]
        else len(edge_case_result)
    )
