"""Queries for dashboard data and result caching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from voicetally.functions.times import month_start, collect_distinct_months
from voicetally.operators import requests, selections
from voicetally.operators.aggregate import with_length
from voicetally.operators.answers import join_answers_to_profiles
from voicetally.plans import loads
from voicetally.plans.dashboard import RequestProcessor, Dashboard
from voicetally.plans.editions import EDITION_SCHEMAS
from voicetally.queries import common
from voicetally.scratch import materialize
from voicetally.sources.inputs import Inputs
from voicetally.sources.warehouse import Warehouse


def _build_dashboard(inputs: Inputs) -> Dashboard:
    return Dashboard(
        Warehouse.trial(inputs, *common.BASE_TABLES), common.stop_words(inputs)
    )


def _get_dashboard_answers(inputs: Inputs) -> DataFrame:
    return join_answers_to_profiles(
        selections.filter_below_cap(inputs["responses"]), common.profiles(inputs)
    )


def _publish_monthly_datasets(inputs: Inputs) -> tuple[Dashboard, list[str]]:
    """For each month with requests, load the answers queued before it and publish its edition."""
    dashboard = _build_dashboard(inputs)
    queued = inputs["load_payloads"]
    months = collect_distinct_months(inputs["dashboard_requests"], "requested_at")
    for month in months:
        queued_before_month = queued.filter(col("queued_at") < month_start(month))
        loads.load(dashboard.warehouse, queued_before_month, "responses")
        dashboard.publish(common.build_tagger(inputs), month)
    loads.load(dashboard.warehouse, queued, "responses")
    return dashboard, months


def dashboard_monthly_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load and publish each monthly edition, and list its filter options."""
    dashboard, months = _publish_monthly_datasets(Inputs(spark, folder))
    options = spark.createDataFrame([], EDITION_SCHEMAS["choices"]).selectExpr(
        "'' AS month", "*"
    )
    for month in months:
        options = options.union(
            dashboard.edition(month).choices().select(lit(month), "*")
        )
    return options


def dashboard_monthly_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Serve every request from its month's edition and summarize each result."""
    inputs = Inputs(spark, folder)
    dashboard, _ = _publish_monthly_datasets(inputs)
    return dashboard.serve(inputs["dashboard_requests"], common.build_tagger(inputs))


def dashboard_dataset(
    spark: SparkSession, folder: str, month: str | None = None
) -> DataFrame:
    """Return the aggregate rows below 1,000 USD from the snapshot for `month` (YYYYMM)."""
    return _build_dashboard(Inputs(spark, folder)).dataset(month)


def dashboard_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dataset as TSV and read it back."""
    return with_length(_build_dashboard(Inputs(spark, folder)).export().read())


def dashboard_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """List the options for the gender, question and campaign filters."""
    return selections.filter_options(_get_dashboard_answers(Inputs(spark, folder)))


def dashboard_amount_slider(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount slider's ordered USD values and its upper bound."""
    return selections.amount_steps(_get_dashboard_answers(Inputs(spark, folder)))


def filter_facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count answers and recipients per filter combination, to warn about small samples."""
    return selections.facet_counts(_get_dashboard_answers(Inputs(spark, folder)))


def dashboard_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Report each request's selection size and whether its filter is too restrictive."""
    inputs = Inputs(spark, folder)
    cell_counts = materialize(selections.count_cells(_get_dashboard_answers(inputs)))
    return selections.selection_sizes(cell_counts, inputs["dashboard_requests"])


def dashboard_selected_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct filters that match each aggregate group."""
    inputs = Inputs(spark, folder)
    return selections.selected_groups(
        _get_dashboard_answers(inputs), inputs["dashboard_requests"]
    )


def dashboard_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the nouns, verbs and adjectives for each distinct selection in the count requests."""
    inputs = Inputs(spark, folder)
    dashboard = _build_dashboard(inputs)
    filters = requests.distinct_selections(
        inputs["dashboard_requests"].filter("kind = 'count'")
    )
    processor = RequestProcessor([dashboard.edition()])
    return processor.word_tables(
        filters.withColumn("edition", lit(0)), common.build_tagger(inputs)
    )


def dashboard_cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Serve every count request through the monthly cache and summarize each result."""
    inputs = Inputs(spark, folder)
    return _build_dashboard(inputs).word_totals(
        inputs["dashboard_requests"], common.build_tagger(inputs)
    )


def dashboard_word_cloud(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted words and phrases for each requested word cloud."""
    inputs = Inputs(spark, folder)
    return _build_dashboard(inputs).clouds(inputs["dashboard_requests"])


def result_cache_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign monthly cache keys that match if and only if the requested analyses are equal."""
    return requests.assign_cache_keys(Inputs(spark, folder)["dashboard_requests"])


def legacy_cache_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests for which the legacy cache keys caused false hits or unnecessary misses."""
    return requests.audit_legacy_keys(Inputs(spark, folder)["dashboard_requests"])
