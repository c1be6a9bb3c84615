"""Each exact query without a SQL equivalent matches its pure-Python reference implementation."""

import pytest

from tests.by_hand import basics, records, texts
from tests.by_hand import pages as pages_by_hand
from tests.by_hand import updates as updates_by_hand
from tests.helpers import assert_same_rows, read_tables
from voicetally.queries import (
    aggregates,
    audits,
    crawl,
    dashboard,
    genders,
    loads,
    pages,
    streams,
    updates,
    words,
)

QUERIES_BY_REFERENCE_MODULE = {
    basics: [aggregates.aggregate_rebuild, streams.stream_aggregate_refresh],
    pages_by_hand: [
        pages.page_details_extract,
        pages.page_sections_extract,
        pages.section_amounts,
        pages.section_years,
        pages.page_answers_extract,
        pages.legacy_answers_extract,
        pages.page_changes,
        pages.missing_detail_report,
        pages.warehouse_reconciliation,
        crawl.page_folder_restore,
        streams.stream_page_ingest,
        streams.stream_fetch_health,
    ],
    updates_by_hand: [
        crawl.page_outcomes,
        crawl.section_outcomes,
        crawl.page_survey_metrics,
        crawl.batch_run_report,
        updates.ingest_incremental,
        updates.ingest_full_reload,
        updates.ingest_dry_run,
        updates.ingest_run_history,
        updates.warehouse_repair,
        updates.quarantine_report,
        updates.archive_replay,
        updates.monthly_update,
        updates.monthly_update_keep_genders,
        updates.monthly_update_resume,
        updates.scheduled_monthly_run,
    ],
    records: [
        loads.warehouse_bootstrap,
        loads.payload_validation,
        loads.recipient_payload_load,
        loads.response_payload_load,
        loads.ordered_batch_load,
        loads.recipients_upsert,
        loads.responses_merge_new_surveys,
        aggregates.aggregate_incremental_merge,
        genders.gender_replies_flatten,
        genders.gender_table_rebuild,
        genders.gender_table_top_up,
        streams.stream_payload_load,
    ],
    texts: [
        words.answer_tagging,
        words.cloud_terms,
        words.cloud_phrases,
        words.keyword_centrality,
        dashboard.dashboard_monthly_serve,
        dashboard.dashboard_monthly_publish,
        dashboard.dashboard_dataset,
        dashboard.dashboard_word_cloud,
        audits.question_wording_families,
    ],
}


@pytest.mark.parametrize(
    ("query", "brute_force"),
    [
        pytest.param(query, getattr(module, query.__name__), id=query.__name__)
        for module, queries in reversed(QUERIES_BY_REFERENCE_MODULE.items())
        for query in queries
    ],
)
def test_query_matches_brute_force(results, folder, query, brute_force):
    expected = list(brute_force(read_tables(folder)))
    assert expected
    assert_same_rows(results[query].result(), expected)
