"""Keep a warehouse of recipients and their survey answers, and count the answers' words."""

import argparse
import logging
import pkgutil
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, size

from voicetally.operators import frontier, payloads
from voicetally.operators.genders import (
    NameService,
    make_live_service,
    make_replay_service,
)
from voicetally.operators.selections import AMOUNT_CAP
from voicetally.plans import aggregates, downloads, ingest, loads, monthly, repair
from voicetally.plans.dashboard import Dashboard, single_request
from voicetally.queries import common
from voicetally.queries.catalog import all_queries
from voicetally.session import build_session
from voicetally.sources.inputs import Inputs
from voicetally.sources.page_archive import PageArchive
from voicetally.sources.page_folder import read_page_files
from voicetally.sources.warehouse import Warehouse
from voicetally.streaming import answers, pages, records

logger = logging.getLogger(__name__)

NO_MATCHES_MESSAGE = (
    "The selection is too narrow: no answer matches it. See `voicetally choices`."
)

STREAMS = {
    "pages": lambda warehouse, _: pages.build_page_ingest_job(warehouse),
    "fetch-health": lambda warehouse, _: pages.fetch_health(warehouse),
    "payloads": lambda warehouse, _: records.build_payload_load_job(warehouse),
    "recipients": lambda warehouse, _: records.build_recipient_upsert_job(warehouse),
    "aggregate": lambda warehouse, inputs: answers.build_aggregate_refresh_job(
        warehouse, common.stop_words(inputs)
    ),
    "word-classes": lambda warehouse, inputs: answers.word_class_counts(
        warehouse, common.stop_words(inputs), common.build_tagger(inputs)
    ),
    "sentiment": lambda warehouse, inputs: answers.build_sentiment_scoring_job(
        warehouse, common.load_or_train_sentiment_model(inputs, warehouse)
    ),
}


def _open_warehouse_and_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[Warehouse, Inputs]:
    return Warehouse(spark, options.warehouse), Inputs(spark, options.inputs)


def _get_crawl_ranges(inputs: Inputs, options: Namespace) -> DataFrame:
    if options.ids is None:
        return inputs["crawl_ranges"]
    return frontier.single_range(
        inputs.spark, *options.ids, options.step, options.batch_size
    )


def _create_name_service(inputs: Inputs, options: Namespace) -> NameService | None:
    if options.keep_genders:
        return None
    if options.name_service:
        return make_live_service(pkgutil.resolve_name(options.name_service))
    return make_replay_service(inputs["gender_replies"])


def update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest the downloaded pages, then rebuild recipients, genders and the aggregate."""
    warehouse, inputs = _open_warehouse_and_inputs(spark, options)
    ranges = _get_crawl_ranges(inputs, options)
    if options.page_folder:
        # The archive takes every page of the folder, also those outside the ranges.
        ids = None if options.archive else frontier.frontier_ids(ranges)
        files = read_page_files(spark, options.page_folder, ids)
        raw_pages = files.withColumn("fetched_at", current_timestamp())
    else:
        raw_pages = inputs["raw_pages"]
    settings = ingest.Settings(
        run_id=options.run_id or uuid.uuid4().hex,
        only_update=not options.full_reload,
        dry_run=options.dry_run,
        refresh_genders=not options.keep_genders,
    )
    logger.info("run id: %s", settings.run_id)
    job = monthly.month_end if options.archive else monthly.update
    ingested = job(
        warehouse,
        ranges,
        raw_pages,
        common.stop_words(inputs),
        _create_name_service(inputs, options),
        settings,
    )
    return ingested.payloads() if options.dry_run else ingested.outcome_counts()


def runs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report on the ingests so far: their totals, or one run's ids, outcomes and failed surveys."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.run_id is None:
        totals = ingest.describe_runs(warehouse).groupBy("run_id", "outcome")
        return totals.agg(
            count("*").alias("ids"),
            F.sum("new_answers").alias("new_answers"),
            F.sum(size("failed_surveys")).alias("failed_surveys"),
        ).orderBy("run_id", "outcome")
    run = ingest.IngestRun(warehouse, options.run_id)
    if not run.is_prepared():
        raise SystemExit(f"{warehouse.path} has no run {options.run_id}")
    return run.batch_report() if options.by_batch else run.page_report()


def repair_answers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Mend the stored answers from the newest pages, and rebuild the aggregate."""
    warehouse, inputs = _open_warehouse_and_inputs(spark, options)
    repaired = repair.repair_answers(warehouse, inputs["raw_pages"])
    aggregates.rebuild(warehouse, common.stop_words(inputs))
    return repaired.groupBy("action").count()


def fetch_list(spark: SparkSession, options: Namespace) -> list[str]:
    """Write the addresses to download and the ids to skip, and print where they are."""
    warehouse, inputs = _open_warehouse_and_inputs(spark, options)
    addresses = downloads.export_fetch_list(
        warehouse, _get_crawl_ranges(inputs, options), options.prefix
    )
    return addresses.locations() + downloads.export_completed_ids(warehouse).locations()


def replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fill an empty warehouse from an archive of monthly page bundles."""
    archive = PageArchive(spark, options.archive)
    return ingest.replay(Warehouse(spark, options.warehouse), archive).outcome_counts()


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the queued JSON records, and merge their answers into the aggregate."""
    warehouse, inputs = _open_warehouse_and_inputs(spark, options)
    log = loads.record(warehouse, inputs["load_payloads"], options.all_or_nothing)
    loads.append_valid_payloads(warehouse, log)
    aggregates.refresh_incrementally(warehouse, common.stop_words(inputs))
    return payloads.get_latest_revisions(log.read()).groupBy("target", "status").count()


def _open_dashboard(
    spark: SparkSession, options: Namespace
) -> tuple[Dashboard, Inputs]:
    warehouse, inputs = _open_warehouse_and_inputs(spark, options)
    return Dashboard(warehouse, common.stop_words(inputs), options.enrollment), inputs


def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Freeze a month's edition of the dashboard, and count its words for all later requests."""
    dashboard, inputs = _open_dashboard(spark, options)
    edition = dashboard.publish(common.build_tagger(inputs), options.month)
    return edition.choices().groupBy("control").agg(count("*").alias("choices"))


def choices(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the genders, questions, campaigns and amounts that a month's edition offers."""
    dashboard, _ = _open_dashboard(spark, options)
    return dashboard.edition(options.month).choices().orderBy("control", "choice_no")


def analyse(spark: SparkSession, options: Namespace) -> DataFrame | list[str]:
    """Count the words of the selected answers, or weigh the terms of their cloud."""
    dashboard, inputs = _open_dashboard(spark, options)
    request = single_request(
        spark,
        options.kind,
        genders=options.gender,
        questions=options.question,
        campaigns=options.campaign,
        dollars=tuple(options.dollars),
        max_words=options.max_words,
    )
    if dashboard.sizes(request).first()["too_narrow"]:
        return [NO_MATCHES_MESSAGE]
    if options.kind == "cloud":
        return dashboard.clouds(request).drop("request_id").orderBy("term_rank")
    tables = dashboard.word_tables(request, common.build_tagger(inputs))
    return tables.drop("request_id").orderBy("word_rank", "word_class")


def export(spark: SparkSession, options: Namespace) -> list[str]:
    """Write the dashboard's dataset as tab-separated text, and print where it is."""
    dashboard, _ = _open_dashboard(spark, options)
    return dashboard.export(options.month, options.in_parts).locations()


def legacy_aggregate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the aggregate as older exports had it, in pieces of bounded size."""
    warehouse, inputs = _open_warehouse_and_inputs(spark, options)
    return aggregates.rebuild_legacy(warehouse, common.stop_words(inputs))


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Work off the Parquet files that have arrived in a folder since the last time."""
    warehouse, inputs = _open_warehouse_and_inputs(spark, options)
    job = STREAMS[options.job](warehouse, inputs)
    checkpoint = warehouse.folder(f"checkpoints/{options.job}")
    job.start(spark, options.inbox, checkpoint, every=options.every).awaitTermination()
    return job.finish()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one named query over the input tables. No existing warehouse is changed."""
    return all_queries()[options.name](spark, options.inputs)


def _add_range_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--ids",
        nargs=2,
        type=int,
        metavar=("START", "END"),
        help="instead of crawl_ranges",
    )
    add(
        "--step",
        type=int,
        default=10,
        help="take every n-th of --ids (default: %(default)s)",
    )
    add(
        "--batch-size",
        type=int,
        default=100,
        help="--ids per batch (default: %(default)s)",
    )


def _add_update_options(parser: ArgumentParser) -> None:
    _add_range_options(parser)
    add = parser.add_argument
    add(
        "--page-folder",
        help="read one file per id from this folder instead of raw_pages",
    )
    add("--run-id", help="give a stopped run's id to finish it")
    add(
        "--full-reload", action="store_true", help="skip nothing that is stored already"
    )
    add("--keep-genders", action="store_true", help="look up no names")
    add(
        "--name-service",
        metavar="MODULE:FUNCTION",
        help="posts one request and returns the reply",
    )
    either = parser.add_mutually_exclusive_group().add_argument
    either(
        "--dry-run",
        action="store_true",
        help="show what would be loaded and write nothing",
    )
    either(
        "--archive",
        action="store_true",
        help="archive the pages and load their latest month",
    )


def _add_analysis_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("kind", choices=("count", "cloud"))
    for name in ("gender", "question", "campaign"):
        add(
            f"--{name}",
            action="append",
            default=[],
            help="may be repeated (default: any)",
        )
    add("--dollars", nargs=2, type=int, default=(1, AMOUNT_CAP), metavar=("FROM", "TO"))
    add("--max-words", type=int, help="the size of a cloud")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="voicetally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, warehouse: bool = True, inputs: bool = True
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(run=job)
        if warehouse:
            added.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
        if inputs:
            added.add_argument(
                "--inputs", required=True, help="the folder of input tables"
            )
        added.add_argument(
            "--output", help="write all result rows to this new Parquet folder"
        )
        added.add_argument(
            "--master", help="where Spark runs, if not started by spark-submit"
        )
        return added

    _add_update_options(command(update))
    command(repair_answers)
    command(legacy_aggregate)

    reports = command(runs, inputs=False)
    reports.add_argument(
        "--run-id", help="list this run's ids instead of all runs' totals"
    )
    reports.add_argument(
        "--by-batch", action="store_true", help="group them by batch and outcome"
    )

    shown = {job: command(job) for job in (publish, choices, analyse, export)}
    for job, added in shown.items():
        added.add_argument(
            "--enrollment",
            action="store_true",
            help="also take the answers without an amount",
        )
        if job is not analyse:
            added.add_argument("--month", metavar="YYYYMM", help="default: this month")
    _add_analysis_options(shown[analyse])
    shown[export].add_argument(
        "--in-parts",
        action="store_true",
        help="give a large group several lines of bounded size",
    )

    lists = command(fetch_list)
    _add_range_options(lists)
    lists.add_argument(
        "--prefix", default=frontier.PROFILE_URL, help="an address without its id"
    )

    command(replay, inputs=False).add_argument(
        "archive", help="a warehouse's page_archive folder"
    )
    command(load).add_argument(
        "--all-or-nothing",
        action="store_true",
        help="a bad record holds back its batch",
    )

    streams = command(stream)
    streams.add_argument("job", choices=STREAMS)
    streams.add_argument("inbox", help="the folder in which files arrive")
    streams.add_argument(
        "--every", help='keep running, and look this often, as "1 minute"'
    )

    queries = command(query, warehouse=False)
    queries.add_argument("name", choices=all_queries(), metavar="NAME")
    queries.formatter_class = argparse.RawDescriptionHelpFormatter
    queries.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in all_queries().items()
    )
    return parser


def output_result(result: DataFrame | list[str], output: str | None = None) -> None:
    """Print the lines of a command, or preview or store the rows that it returned."""
    if isinstance(result, list):
        print("\n".join(result))
    elif output:
        result.write.parquet(output)
    else:
        result.show(30, truncate=60)


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("voicetally").setLevel(logging.INFO)
    with build_session(options.master) as spark:
        output_result(options.run(spark, options), options.output)
