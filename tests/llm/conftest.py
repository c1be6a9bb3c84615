"""Fixtures for the sample, edge-case and empty corpora."""

import pyarrow.parquet as pq
import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return samples.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), samples.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return samples.write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})
