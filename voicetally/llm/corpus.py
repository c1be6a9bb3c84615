"""Read the corpus tables, each stored as a Parquet dataset in a shared directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from voicetally.session import configure

CORPUS_SETTINGS = {
    # Each step is materialized before the next starts, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the Spark settings for corpus jobs without overriding any the caller has set."""
    for key, value in CORPUS_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `embeddings`, `pages` or `labels`."""
    return prepare(spark).read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
