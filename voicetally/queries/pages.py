"""Queries that extract and audit data from fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from voicetally.operators import page_audits, pages
from voicetally.operators.restyled import read_pages_with_aliases
from voicetally.operators.salvage import salvage
from voicetally.sources.inputs import Inputs


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return pages.deduplicate_profiles(
        pages.read_pages(Inputs(spark, folder).spread("raw_pages"))
    )


def page_details_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract recipient details from each profile page and flag missing fields."""
    parsed_pages = pages.read_details(Inputs(spark, folder).spread("raw_pages"))
    return pages.details(pages.deduplicate_profiles(parsed_pages))


def page_sections_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each profile page's survey sections and the text in their containers."""
    return pages.section_items(_profiles(spark, folder))


def section_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each section's transfer amount in US dollars and local currency."""
    return pages.section_amounts(_profiles(spark, folder))


def section_years(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each section's calendar year from its relative time and the fetch timestamp."""
    return pages.section_years(_profiles(spark, folder))


def page_answers_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each profile page's question-answer rows, with amounts, year and content ID."""
    return pages.answers(pages.sections(_profiles(spark, folder)))


def legacy_answers_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract answers with the legacy parsing rules to explain rows loaded under those rules."""
    return pages.legacy_answers(Inputs(spark, folder).spread("raw_pages"))


def page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the details and sections that changed between consecutive fetches of a profile."""
    return page_audits.diff_successive_fetches(_profiles(spark, folder))


def missing_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the latest pages with a missing age, country or occupation, per campaign."""
    latest_pages = pages.read_details(
        pages.get_latest_fetches(Inputs(spark, folder)["raw_pages"])
    )
    return page_audits.missing_details(pages.filter_profiles(latest_pages))


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored surveys with the latest pages to find missing, misparsed or edited ones."""
    inputs = Inputs(spark, folder)
    latest_pages = pages.read_pages(pages.get_latest_fetches(inputs["raw_pages"]))
    return page_audits.reconcile(
        pages.filter_profiles(latest_pages), inputs["responses"]
    )


def damaged_page_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Extract recoverable details and answers from truncated, restyled or rejected pages."""
    return salvage(Inputs(spark, folder).spread("raw_pages"))


def restored_page_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract complete answers from pages in the site's new markup using CSS class aliases."""
    inputs = Inputs(spark, folder)
    parsed_pages = read_pages_with_aliases(
        inputs.spread("restyled_pages"), inputs["class_aliases"]
    )
    return pages.answers(pages.sections(pages.deduplicate_profiles(parsed_pages)))
