"""Load downloaded pages into the warehouse."""

import logging
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from voicetally.functions.times import utc_month
from voicetally.operators import pages, routing
from voicetally.operators.frontier import batch_ids
from voicetally.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    nullable_schema,
    table_schema,
)
from voicetally.sources.files import HadoopFileSystem
from voicetally.sources.page_archive import PageArchive
from voicetally.sources.tables import WriteId
from voicetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

BATCH_IDS_SCHEMA = table_schema(range_id=BIGINT, batch_no=BIGINT, rid=BIGINT)
PAGE_DETAILS_SCHEMA = nullable_schema(
    rid=BIGINT,
    fetched_at=TIMESTAMP,
    **dict.fromkeys(("name", *pages.FACTS), STRING),
    completed=BOOLEAN,
)
SPANS_TYPE = ArrayType(nullable_schema(offset=IntegerType(), size=IntegerType()))
SECTION_SCHEMA = nullable_schema(
    section=STRING,
    payment=BIGINT,
    has_container=BOOLEAN,
    **dict.fromkeys(pages.SECTION_ITEMS, SPANS_TYPE),
    outcome=STRING,
)
ROUTED_PAGES_SCHEMA = StructType(
    [
        *PAGE_DETAILS_SCHEMA,
        *nullable_schema(outcome=STRING, fault=STRING, page_hash=STRING),
        *nullable_schema(sections=ArrayType(SECTION_SCHEMA), text=BinaryType()),
    ]
)


@dataclass(frozen=True)
class Settings:
    """Configuration for an ingest or a monthly update.

    Attributes:
        run_id: Run identifier. Reusing an id resumes that run.
        only_update: Skip completed recipients and surveys that are already loaded.
        dry_run: Compute what would be loaded without writing anything.
        details_need_answers: Skip loading details for batches with no new answers.
        refresh_genders: Repeat the name lookups instead of reusing the gender table.
    """

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    only_update: bool = True
    dry_run: bool = False
    details_need_answers: bool = True
    refresh_genders: bool = True


@dataclass(frozen=True)
class IngestResult:
    """The output of an ingest run.

    Attributes:
        routed: Every id with its page-level and section-level outcomes.
        details: The pages whose recipient details are submitted for loading.
    """

    routed: DataFrame
    details: DataFrame

    def answers(self) -> DataFrame:
        """Return the rows that the ingest appends to the responses table."""
        return pages.answers(pages.sections(routing.keep_parsed_sections(self.routed)))

    def outcome_counts(self) -> DataFrame:
        """Count `ids` per outcome, omitting any of the eight outcomes that do not occur."""
        return self.routed.groupBy("outcome").agg(count("*").alias("ids"))

    def payloads(self) -> DataFrame:
        """Return candidate details and answers, labeled by `target`, before load rules apply."""
        candidates = routing.pages_with_details(self.routed)
        return pages.details_and_answers(routing.keep_parsed_sections(candidates))


class IngestRun:
    """The idempotent steps of one ingest, which any process can retry given the `run_id`.

    A run stages its data before loading it. Otherwise, a restart would find the answers already
    loaded, treat their pages as processed and never load their details. The staged data is
    retained in the warehouse, so any run can be reported on later without its source pages.
    """

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.run_id = run_id
        self.mark = WriteId(f"ingest {run_id}")
        self.batches = warehouse.table(f"runs/{run_id}/batches", BATCH_IDS_SCHEMA)
        self.routed = warehouse.table(f"runs/{run_id}/routed", ROUTED_PAGES_SCHEMA)
        self.details = warehouse.table(f"runs/{run_id}/details", PAGE_DETAILS_SCHEMA)

    def prepare(
        self, ranges: DataFrame, raw_pages: DataFrame, settings: Settings
    ) -> None:
        """Route the ids in `ranges` and stage the result, unless it is already staged."""
        if not self.is_prepared():
            self.batches.replace(batch_ids(ranges))
            batches = self.batches.read()
            routed = route(self.warehouse, batches, raw_pages, settings.only_update)
            self.write_down(routed, batches if settings.details_need_answers else None)

    def write_down(self, routed: DataFrame, batches: DataFrame | None = None) -> None:
        """Stage the routed pages. Given `batches`, skip details for batches with no answers."""
        self.warehouse.create_tables()
        self.routed.replace(routing.drop_unused_text(routed))
        self.details.replace(routing.pages_with_details(self.routed.read(), batches))

    def is_prepared(self) -> bool:
        return self.details.exists()

    def is_finished(self) -> bool:
        """Return whether the run has committed its final write, to the quarantine table."""
        return self.warehouse.quarantine.has(self.mark)

    def prepared(self) -> IngestResult:
        """Read the data staged by `prepare`."""
        if not self.is_prepared():
            raise RuntimeError(
                f"{self.mark.writer} has not been prepared; start it with its pages"
            )
        return IngestResult(self.routed.read(), self.details.read())

    def page_report(self) -> DataFrame:
        """Report the outcome, loaded data and failed surveys for each id."""
        return routing.page_report(self.routed.read(), self.details.read())

    def batch_report(self) -> DataFrame:
        """Report ids and survey totals per batch and outcome."""
        return routing.batch_report(self.routed.read(), self.batches.read())

    def load_answers(self) -> None:
        self.warehouse.responses.append(self.prepared().answers(), self.mark)

    def finish(self) -> IngestResult:
        """Complete any pending writes, always loading answers before details."""
        self.load_answers()
        result = self.prepared()
        loadable = pages.details(result.details).filter("loadable")
        self.warehouse.recipients.append(loadable, self.mark)
        self.warehouse.skipped_pages.append(
            result.routed.dropna(subset="page_hash"), self.mark
        )
        self.warehouse.quarantine.append(
            pages.find_invalid_details(result.details), self.mark
        )
        counts = dict(result.outcome_counts().collect())
        logger.info("%s: ids per outcome %s", self.mark.writer, counts)
        return result


def list_recorded_runs(warehouse: Warehouse) -> list[IngestRun]:
    """Return the runs that have staged their data, ordered by run id."""
    run_ids = HadoopFileSystem(warehouse.spark, warehouse.path).names(
        warehouse.folder("runs")
    )
    return [
        run for run_id in run_ids if (run := IngestRun(warehouse, run_id)).is_prepared()
    ]


def resume_interrupted_runs(warehouse: Warehouse) -> None:
    """Finish any staged but incomplete runs so the next run starts from a consistent state."""
    for run in list_recorded_runs(warehouse):
        if not run.is_finished():
            run.finish()


def describe_runs(warehouse: Warehouse) -> DataFrame:
    """Union the `page_report` of every finished run, adding a `run_id` column."""
    finished_runs = [run for run in list_recorded_runs(warehouse) if run.is_finished()]
    # With no finished runs, use a placeholder run whose empty report provides the schema.
    runs = finished_runs or [IngestRun(warehouse, uuid.uuid4().hex)]
    reports = (
        run.page_report().select(lit(run.run_id).alias("run_id"), "*") for run in runs
    )
    return reduce(DataFrame.union, reports)


def route(
    warehouse: Warehouse,
    batches: DataFrame,
    raw_pages: DataFrame,
    only_update: bool = True,
) -> DataFrame:
    """Assign an outcome to each id in `batches` based on the current warehouse state."""
    ids = batches.select("rid").distinct()
    recipients = warehouse.recipients.read()
    responses = warehouse.responses.read()
    if not only_update:
        return routing.route_frontier(
            ids, raw_pages, recipients.limit(0), responses.limit(0)
        )
    skipped_pages = warehouse.skipped_pages.read()
    return routing.route_frontier(ids, raw_pages, recipients, responses, skipped_pages)


def ingest(
    warehouse: Warehouse,
    ranges: DataFrame,
    raw_pages: DataFrame,
    settings: Settings | None = None,
) -> IngestResult:
    """Append new surveys and current details from the latest page of each id in `ranges`."""
    settings = settings or Settings()
    if settings.dry_run:
        batches = batch_ids(ranges)
        routed = route(warehouse, batches, raw_pages, settings.only_update)
        batches_to_check = batches if settings.details_need_answers else None
        return IngestResult(
            routed, routing.pages_with_details(routed, batches_to_check)
        )
    resume_interrupted_runs(warehouse)
    run = IngestRun(warehouse, settings.run_id)
    run.prepare(ranges, raw_pages, settings)
    return run.finish()


def replay(warehouse: Warehouse, archive: PageArchive) -> IngestResult:
    """Rebuild an empty warehouse as the archived months, ingested in order, would have left it."""
    run = IngestRun(warehouse, "replay")
    has_data = warehouse.recipients.locations() or warehouse.responses.locations()
    if has_data and not run.routed.exists():
        raise ValueError(
            f"a replay needs an empty warehouse, but {warehouse.path} holds rows"
        )
    if not run.is_prepared():
        run.write_down(routing.route_history(archive.read()))
    return run.finish()


def describe_load(warehouse: Warehouse, result: IngestResult) -> DataFrame:
    """Report load status and new and total counts for each recipient with submitted details."""
    load_status = pages.details(result.details).selectExpr(
        "recipient_id", "if(loadable, 'appended', 'quarantined') AS details"
    )
    answers = result.answers()
    new_counts = answers.groupBy("recipient_id").agg(
        count_distinct("payment").alias("new_surveys"), count("*").alias("new_answers")
    )
    report = load_status.join(new_counts, "recipient_id", "left")
    tables = {
        "stored_answers": warehouse.responses,
        "stored_snapshots": warehouse.recipients,
    }
    for count_col, table in tables.items():
        counts = table.read().groupBy("recipient_id").agg(count("*").alias(count_col))
        report = report.join(counts, "recipient_id", "left")
    return report.fillna(0)


def describe_history(warehouse: Warehouse) -> DataFrame:
    """Report each stored survey's fetch month and its recipient's completion month."""
    surveys = (
        warehouse.responses.read_with_provenance()
        .groupBy("recipient_id", "payment")
        .agg(
            utc_month(F.min("fetched_at")).alias("loaded_month"),
            count("*").alias("answers"),
            F.min("year").alias("year"),
        )
    )
    completions = (
        warehouse.recipients.read()
        .filter("completed")
        .groupBy("recipient_id")
        .agg(utc_month(F.min("last_updated")).alias("completed_month"))
    )
    return surveys.join(completions, "recipient_id", "left")
