"""Serve the dashboard's dataset, filters, word counts and word clouds from monthly editions."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, map_from_arrays, struct
from pyspark.sql.types import StructType

from voicetally import schemas
from voicetally.functions.text import fingerprint
from voicetally.functions.times import collect_distinct_months, utc_month
from voicetally.operators import cloud
from voicetally.operators.aggregate import GROUP, assemble_groups
from voicetally.operators.audiences import Audiences
from voicetally.operators.joins import join_lookup
from voicetally.operators.ranking import WINDOW_LIMIT
from voicetally.operators.requests import (
    cache_key,
    selection_key,
    with_earliest_request_id,
)
from voicetally.operators.selections import AMOUNT_CAP, match_cells, selection_sizes
from voicetally.operators.stop_words import StopWords
from voicetally.operators.tagging import WORD_CLASSES, DictionaryTagger
from voicetally.operators.word_counts import rank_words
from voicetally.plans.editions import SOURCE_TABLES, Edition
from voicetally.schemas import BIGINT, DOUBLE, STRING, table_schema
from voicetally.scratch import materialize
from voicetally.sources.exports import NumberedTsv
from voicetally.sources.files import HadoopFileSystem
from voicetally.sources.result_cache import RESULT_ID, ResultCache
from voicetally.sources.warehouse import Warehouse

WORD_TABLES_SCHEMA = table_schema(
    word_class=STRING, word=STRING, occurrences=BIGINT, word_rank=BIGINT
)
CLOUD_SCHEMA = table_schema(
    term=STRING, occurrences=BIGINT, term_rank=BIGINT, weight=DOUBLE
)
DOWNLOAD_SCHEMA = StructType(
    [
        *table_schema(row_no=BIGINT),
        *(schemas.AGGREGATE_PARTS[c] for c in (*GROUP, "agg_response")),
    ]
)


def single_request(
    spark: SparkSession,
    kind: str,
    *,
    genders: Sequence[str] = (),
    questions: Sequence[str] = (),
    campaigns: Sequence[str] = (),
    dollars: tuple[int, int] = (1, AMOUNT_CAP),
    max_words: int | None = None,
) -> DataFrame:
    """Build a one-row "count" or "cloud" request timestamped now. Empty filters match any value."""
    request = {
        "request_id": 0,
        "requested_at": datetime.now(UTC),
        "kind": kind,
        "genders": list(genders),
        "questions": list(questions),
        "campaigns": list(campaigns),
        "min_amount": dollars[0],
        "max_amount": dollars[1],
        "max_words": max_words,
    }
    return spark.createDataFrame([request], schemas.DASHBOARD_REQUESTS)


class RequestProcessor:
    """Processes requests for all `editions` in one pass, using only precomputed counts.

    A request's `edition` column is an index into `editions`.
    """

    def __init__(self, editions: Sequence[Edition]):
        self.editions = editions

    def sizes(self, requests: DataFrame) -> DataFrame:
        """Return the size of each request's selection and whether it is too narrow."""
        return self._for_requests(selection_sizes, requests).drop("edition")

    def word_tables(self, selections: DataFrame, tagger: DictionaryTagger) -> DataFrame:
        """Rank the nouns, verbs and adjectives of each selection, keyed by `request_id`."""
        audiences = Audiences.of(self._for_requests(match_cells, selections))
        tagged_words = self._of_all(
            lambda edition, _: join_lookup(
                edition.words(), edition.word_classes(tagger), ["word"]
            )
        )
        totals = audiences.add_up(tagged_words, "word_class", "word")
        return rank_words(materialize(totals), ["request_id", "word_class"])

    def clouds(self, requests: DataFrame) -> DataFrame:
        """Return the `max_words` most frequent words and phrases for each `request_id`.

        Very large clouds are processed separately so that only they require a full sort.
        """
        is_large = col("max_words") > WINDOW_LIMIT
        limits = requests.groupBy(is_large).agg(F.max("max_words")).collect()
        dfs = (
            self._clouds(requests.filter(is_large == large), max_terms)
            for large, max_terms in limits
        )
        return reduce(DataFrame.union, dfs)

    def _clouds(self, requests: DataFrame, max_terms: int) -> DataFrame:
        """Rank terms once per edition and selection, then apply each request's `max_words`."""
        keyed = requests.withColumn("key", fingerprint("edition", selection_key()))
        mapped_requests = materialize(
            with_earliest_request_id(keyed, "key", "counted_for")
        )
        unique_requests = mapped_requests.filter("request_id = counted_for")
        audiences = Audiences.of(self._for_requests(match_cells, unique_requests))
        stems = materialize(
            audiences.per_panel(self._of_all(lambda e, _: e.stems()), "stem")
        )
        pairs = audiences.per_panel(
            self._of_all(lambda e, _: e.pairs()), "first", "second"
        )
        terms = cloud.top_terms(
            audiences.per_request(stems),
            audiences.per_request(cloud.with_word_totals(pairs, stems, ["panel"])),
            by=["request_id"],
            count=max_terms,
        )
        limits = mapped_requests.select("counted_for", "request_id", "max_words")
        return (
            join_lookup(
                terms.withColumnRenamed("request_id", "counted_for"),
                limits,
                ["counted_for"],
            )
            .filter("term_rank <= max_words")
            .select("request_id", *CLOUD_SCHEMA.names)
        )

    def _for_requests(
        self,
        transform: Callable[[DataFrame, DataFrame], DataFrame],
        requests: DataFrame,
    ) -> DataFrame:
        """Apply `transform` to each edition's cells and requests, and union the results."""
        return self._of_all(
            lambda e, i: transform(e.cells(), requests.filter(col("edition") == i))
        )

    def _of_all(self, build_df: Callable[[Edition, int], DataFrame]) -> DataFrame:
        dfs = (
            build_df(e, i).withColumn("edition", lit(i))
            for i, e in enumerate(self.editions)
        )
        return reduce(DataFrame.union, dfs)


class Dashboard:
    """Serves analyses of a warehouse, routing each request to its month's edition (snapshot).

    Requesting an unpublished month pins the source table versions immediately, and each table of
    its edition is materialized on first use. Either way, later loads never change a month.

    Enrollment answers have no amount and are excluded unless `keep_enrollment` is set, in which
    case they are included in every selection that does not restrict the dollar range.
    """

    def __init__(
        self, warehouse: Warehouse, stop_words: StopWords, keep_enrollment: bool = False
    ):
        self.warehouse = warehouse
        self.stop_words = stop_words
        self.keep_enrollment = keep_enrollment
        self.name = "dashboard/all" if keep_enrollment else "dashboard/paid"
        self.folder = warehouse.folder(self.name)
        self.files = HadoopFileSystem(warehouse.spark, self.folder)
        self.word_cache = ResultCache(
            warehouse.spark, f"{self.folder}/word_tables", WORD_TABLES_SCHEMA
        )
        self.cloud_cache = ResultCache(
            warehouse.spark, f"{self.folder}/clouds", CLOUD_SCHEMA
        )

    def publish(self, tagger: DictionaryTagger, month: str | None = None) -> Edition:
        """Fully materialize and then publish the edition for a YYYYMM month (default: current).

        If changes since the last published month were append-only, only new answers are counted.
        """
        month = month or _current_month()
        edition = self._stored_edition(month) or self._next_edition()
        edition.complete(tagger)
        return self._stored_edition(month) or self._announce(
            edition, month, self.stop_words.digest
        )

    def edition(self, month: str | None = None) -> Edition:
        """Get or create the edition for a YYYYMM month (default: current)."""
        month = month or _current_month()
        return self._stored_edition(month) or self._announce(self._new_edition(), month)

    def dataset(self, month: str | None = None) -> DataFrame:
        """Return the aggregate groups displayed for a month, each with its full text."""
        return assemble_groups(self.edition(month).dataset())

    def export(self, month: str | None = None, in_parts: bool = False) -> NumberedTsv:
        """Overwrite the TSV download with a month's `dataset`.

        With `in_parts`, large groups span several bounded-size lines, so group size is unlimited.
        """
        download = NumberedTsv(
            self.warehouse.spark, f"{self.folder}/download", DOWNLOAD_SCHEMA
        )
        download.replace(
            self.edition(month).dataset() if in_parts else self.dataset(month)
        )
        return download

    def analyst_for(self, requests: DataFrame) -> tuple[RequestProcessor, DataFrame]:
        """Return a processor for the requests' months and the requests with an `edition` index."""
        months = collect_distinct_months(requests, "requested_at")
        unpublished = self._new_edition()
        monthly_editions = [
            self._stored_edition(m) or self._announce(unpublished, m) for m in months
        ]
        editions = [
            *{
                edition.folder: edition for edition in monthly_editions or [unpublished]
            }.values()
        ]
        index_by_month = map_from_arrays(
            lit(months).cast("array<string>"),
            lit([*map(editions.index, monthly_editions)]).cast("array<int>"),
        )
        return RequestProcessor(editions), requests.withColumn(
            "edition", index_by_month[utc_month("requested_at")]
        )

    def sizes(self, requests: DataFrame) -> DataFrame:
        """Return each request's answer count, group count and `too_narrow` flag."""
        processor, routed_requests = self.analyst_for(requests)
        return processor.sizes(routed_requests)

    def clouds(self, requests: DataFrame) -> DataFrame:
        """Serve each distinct word cloud through the cache, keyed by its lowest request id."""
        return self.cloud_cache.serve(_first_per_analysis(self._cache_clouds(requests)))

    def word_tables(self, requests: DataFrame, tagger: DictionaryTagger) -> DataFrame:
        """Serve each distinct word count through the cache, keyed by its lowest request id."""
        return self.word_cache.serve(
            _first_per_analysis(self._cache_counts(requests, tagger))
        )

    def word_totals(self, requests: DataFrame, tagger: DictionaryTagger) -> DataFrame:
        """Summarize the word tables of each count request and flag cache hits in `hit`."""
        cached_keys = self.word_cache.entries.read().selectExpr(
            "cache_key", "true AS known"
        )
        count_requests = with_earliest_request_id(
            self._cache_counts(requests, tagger), "cache_key", "first"
        )
        cache_status = join_lookup(
            count_requests, cached_keys, ["cache_key"], "left"
        ).selectExpr(
            "request_id", "cache_key", "known IS NOT NULL OR first != request_id AS hit"
        )
        totals = _summarize_word_tables(self.word_cache.results.read())
        summaries = join_lookup(
            self.word_cache.locate(cache_status), totals, RESULT_ID.names, "left"
        )
        return summaries.drop("cache_key", *RESULT_ID.names).fillna(0)

    def serve(self, requests: DataFrame, tagger: DictionaryTagger) -> DataFrame:
        """Cache the result of every count and cloud request and return a summary of each."""
        counts = _summarize_cached_results(
            self.word_cache, self._cache_counts(requests, tagger), "word"
        )
        clouds = _summarize_cached_results(
            self.cloud_cache, self._cache_clouds(requests), "term"
        )
        summaries = (
            counts.union(clouds).join(self.sizes(requests), "request_id").fillna(0)
        )
        return summaries.select(
            *("request_id", "month", "kind", "answers", "too_narrow"),
            *("terms", "occurrences", "top_term"),
        )

    def _cache_counts(self, requests: DataFrame, tagger: DictionaryTagger) -> DataFrame:
        """Populate missing cache entries and return the count requests with their cache keys."""
        processor, count_requests = self.analyst_for(requests.filter("kind = 'count'"))
        analysis_key = fingerprint("edition", selection_key())
        count_requests = count_requests.withColumns(
            {"cache_key": cache_key(), "analysis": analysis_key}
        )
        self.word_cache.fill(
            count_requests, lambda misses: processor.word_tables(misses, tagger)
        )
        return count_requests

    def _cache_clouds(self, requests: DataFrame) -> DataFrame:
        """Populate missing cache entries and return the cloud requests with their cache keys."""
        processor, cloud_requests = self.analyst_for(requests.filter("kind = 'cloud'"))
        cloud_requests = (
            cloud_requests.withColumn("cache_key", cache_key())
            .fillna(cloud.DEFAULT_MAX_WORDS, ["max_words"])
            .withColumn(
                "analysis", fingerprint("edition", selection_key(), "max_words")
            )
        )
        self.cloud_cache.fill(cloud_requests, processor.clouds)
        return cloud_requests

    def _new_edition(self) -> Edition:
        versions = {
            name: getattr(self.warehouse, name).version().number
            for name in SOURCE_TABLES
        }
        folder = f"{self.name}/editions/{uuid.uuid4().hex}"
        return self._open_edition({"folder": folder, "versions": versions})

    def _next_edition(self) -> Edition:
        """Create an edition, building incrementally on the latest month's where possible.

        The base must have been fully materialized with the same stop words.
        """
        edition = self._new_edition()
        month_files = self.files.names(f"{self.folder}/months")
        latest_metadata = (
            self._description(month_files[-1].removesuffix(".json"))
            if month_files
            else None
        )
        if (
            not latest_metadata
            or latest_metadata.get("completed_with") != self.stop_words.digest
        ):
            return edition
        base = self._open_edition(latest_metadata)
        return replace(edition, base=base) if edition.can_build_on(base) else edition

    def _open_edition(self, metadata: dict) -> Edition:
        base = self._open_edition(metadata["base"]) if "base" in metadata else None
        state = metadata["folder"], metadata["versions"]
        return Edition(
            self.warehouse, *state, self.stop_words, self.keep_enrollment, base
        )

    def _description(self, month: str) -> dict | None:
        path = self._month_file(month)
        return (
            json.loads(self.files.read_text(path)) if self.files.exists(path) else None
        )

    def _stored_edition(self, month: str) -> Edition | None:
        metadata = self._description(month)
        return self._open_edition(metadata) if metadata else None

    def _announce(
        self, edition: Edition, month: str, stop_words_digest: str | None = None
    ) -> Edition:
        """Publish an edition's metadata, with the stop words digest if it is fully materialized."""
        metadata_json = json.dumps(
            edition.description() | {"completed_with": stop_words_digest}
        )
        self.files.publish_text(self._month_file(month), metadata_json)
        return edition

    def _month_file(self, month: str) -> str:
        return f"{self.folder}/months/{month}.json"


def _current_month() -> str:
    return f"{datetime.now(UTC):%Y%m}"


def _summarize_cached_results(
    cache: ResultCache, requests: DataFrame, term_col: str
) -> DataFrame:
    """Return the term count, total occurrences and top term of each request's cached result."""
    totals = (
        cache.results.read()
        .groupBy(*RESULT_ID.names)
        .agg(
            count("*").alias("terms"),
            F.sum("occurrences").alias("occurrences"),
            F.min(struct(-col("occurrences"), term_col))[term_col].alias("top_term"),
        )
    )
    month = utc_month("requested_at").alias("month")
    request_keys = requests.select("request_id", month, "kind", "cache_key")
    return join_lookup(cache.locate(request_keys), totals, RESULT_ID.names, "left")


def _first_per_analysis(requests: DataFrame) -> DataFrame:
    first_request = F.min(struct("request_id", "cache_key")).alias("first")
    return requests.groupBy("analysis").agg(first_request).select("first.*")


def _summarize_word_tables(results: DataFrame) -> DataFrame:
    return results.groupBy(*RESULT_ID.names).agg(
        *(
            expr(f"sum(if(word_class = '{c}', occurrences, 0)) AS {c}s")
            for c in WORD_CLASSES
        ),
        count("*").alias("distinct_words"),
        expr(
            "min(word) FILTER (WHERE word_class = 'noun' AND word_rank = 1) AS top_noun"
        ),
    )
