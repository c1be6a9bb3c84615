"""A cache of analysis results that persists across Spark sessions."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.types import StructType

from voicetally.operators.joins import join_lookup
from voicetally.schemas import BIGINT, STRING, table_schema
from voicetally.scratch import materialize
from voicetally.sources.tables import Table, Transform

# A result is identified by the `fill` call that wrote it and the request it was computed for.
RESULT_ID = table_schema(fill=STRING, computed_for=BIGINT)
ENTRIES = StructType([*table_schema(cache_key=STRING), *RESULT_ID])


class ResultCache:
    """A table-backed cache in which `entries` maps each cache key to its rows in `results`.

    Entries are written after their results, so a partially written result has no entry and is a
    cache miss, while an empty result has an entry and is a cache hit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.entries = Table(spark, f"{path}/entries", ENTRIES)
        self.results = Table(
            spark, f"{path}/results", StructType([*RESULT_ID, *schema])
        )

    def fill(self, requests: DataFrame, compute: Transform) -> int:
        """Compute and store results for cache misses, and return the number of new entries.

        Each request has a `request_id`, a `cache_key`, and an `analysis` shared by requests with
        the same result. `compute` receives one request per missing analysis and returns result
        rows tagged with that `request_id`. It is not called if there are no cache misses.
        """
        cache_misses = materialize(
            join_lookup(requests, self.entries.read(), ["cache_key"], "anti")
        )
        if cache_misses.isEmpty():
            return 0
        first_request = min_by(struct(*cache_misses.columns), "request_id").alias(
            "first"
        )
        unique_requests = materialize(
            cache_misses.groupBy("analysis").agg(first_request).select("first.*")
        )
        result_id = {"fill": lit(uuid.uuid4().hex), "computed_for": col("request_id")}
        self.results.append(compute(unique_requests).withColumns(result_id))
        keys = cache_misses.select("cache_key", "analysis").distinct()
        entries = join_lookup(
            keys, unique_requests.select("analysis", "request_id"), ["analysis"]
        )
        return self.entries.append(entries.withColumns(result_id))

    def locate(self, requests: DataFrame) -> DataFrame:
        """Return the requests that have a cache entry, with their result id columns."""
        return join_lookup(requests, self.entries.read(), ["cache_key"])

    def serve(self, requests: DataFrame) -> DataFrame:
        """Return the cached result rows for each request, tagged with its `request_id`."""
        cache_hits = self.locate(requests).select("request_id", *RESULT_ID.names)
        results = self.results.read()
        matched_results = join_lookup(results, cache_hits, RESULT_ID.names)
        return matched_results.select(
            "request_id", *results.drop(*RESULT_ID.names).columns
        )
