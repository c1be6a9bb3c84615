"""Small test corpora and helpers. All texts, vectors and URLs are synthetic."""

import math
import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "embeddings": pa.schema(
        dict(vec_id="int64", embedding=pa.list_(pa.float32()), label="int32")
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
}

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    *"key KEY_ fact value node id bucket tile line length place number word ids vector".split(),
    *"tokens items count rank row size pos col a.b".split(),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n \x0b\x0c",
    "x",
    "It's what we'd've DONE, isn't it?  I'LL see\n\n\n  2 + 20 = 22 ",
    "no\xa0break wide　space\x85next line \x1c\x1f\x00 zero​width",
    "ÉCOLE École école İstanbul STRAßE ΟΔΟΣ",
    "日本語のテキスト 한국어 текст عربى 🙂👩‍👩‍👧 \U0010ffff",
    "aꟋ's \U00031350b 1\U00011f50 \U000323b0's ½²Ⅷ",
    "<|endoftext|>one <|endoftext|> two<|endoftext|><|endoftext|> <|endoftext",
    "aaaaaaa bbbbbbbb !!!!!!!!! ........... 0000000000000",
    "a" * 20_001 + " " * 3_001 + "ab" * 4_000,
    "".join(random.Random(1).choices("etaoinshrdlu", k=1_500)),
    " ".join(f"word{i % 977} and" for i in range(40_000)),
]


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return table(spark, "documents", rows).select("doc_id", "text")


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[name]))


def with_passthrough_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns whose names collide with intermediate columns and `output_columns`."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def passthrough_columns_unchanged(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def find_connected_components(adjacency: dict[Hashable, Iterable]) -> dict:
    """Map each node of an undirected graph to the smallest node in its connected component."""
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack.extend(adjacency[node])
    return components


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build corpus tables with nulls in every column, duplicate rows and duplicate IDs."""
    prose = [
        "the quick brown fox jumps over the dog",
        "der schnelle braune fuchs springt hoch",
    ]
    documents = [
        {
            "doc_id": n,
            "text": text,
            "lang": ("en", "de", None)[n % 3],
            "source": ("a", None)[n % 2],
        }
        for n, text in enumerate([*prose, *EDGE_CASE_TEXTS, *prose])
    ]
    vectors = [
        [1, 0],
        [1, 0.1],
        [0, 1],
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, 2, 3],
    ]
    tables = {
        "documents": [
            *documents,
            {"doc_id": 0, "text": "another text"},
            {"text": "no id"},
        ],
        "embeddings": [
            {"vec_id": 20 * n, "embedding": v} for n, v in enumerate(vectors)
        ],
        "pages": [
            {"page_id": n, "url": u}
            for n, u in enumerate(["http://a.org/0", "", "a/1"])
        ],
        "labels": [{"doc_id": 0, "quality": 0, "toxic": 1}, {"doc_id": 1}],
    }
    return {name: [*rows, rows[0], {}] for name, rows in tables.items()}


def write_corpus(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
