"""The session and the input folders. TEST_DATA_DIR holds the folders sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tests.helpers import read_tables, write_tables
from voicetally import build_session
from voicetally.operators.stop_words import StopWords
from voicetally.operators.tagging import DictionaryTagger
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.build_edge_case_tables()
    )


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def folder(request, awkward_folder, data_dir) -> str:
    """Return each input directory that the queries are tested against."""
    return (
        awkward_folder if request.param == "awkward" else str(data_dir / request.param)
    )


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[Callable, Future]]:
    """Map each `query` parameter in the test module to a future for its result as an Arrow table.

    Queries run concurrently because each one uses only a few cores on small tables.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    queries = (
        test.callspec.params["query"]
        for test in tests
        if "results" in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, folder).toArrow(), query)
        for query in dict.fromkeys(queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def inputs(spark, awkward_folder) -> Inputs:
    return Inputs(spark, awkward_folder)


@pytest.fixture(scope="session")
def tables(awkward_folder) -> dict[str, list[dict]]:
    """Return the rows of `inputs` as lists of dicts, keyed by table name."""
    return read_tables(awkward_folder)


@pytest.fixture(scope="session")
def stop_words(inputs) -> StopWords:
    return StopWords(inputs["stop_words"])


@pytest.fixture(scope="session")
def tagger(inputs) -> DictionaryTagger:
    return DictionaryTagger(inputs["word_tags"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def filled(warehouse, inputs) -> Warehouse:
    """Return a warehouse seeded with the edge-case recipients, responses and name genders."""
    for table in (warehouse.recipients, warehouse.responses, warehouse.name_genders):
        table.create(inputs.path(table.name))
    return warehouse
