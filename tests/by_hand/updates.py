"""Pure-Python reference implementations of the ingestion and monthly update queries."""

import calendar
from collections import Counter, defaultdict
from datetime import UTC, datetime

from tests.by_hand import basics, pages, records
from tests.by_hand.basics import (
    RECIPIENT_COLUMNS,
    RESPONSE_COLUMNS,
    current_rows,
    group,
    select_columns,
)

FAILURE_OUTCOMES = ("no_container", "time_error", "no_questions", "unknown")


def batches(tables):
    """Map each (range_id, batch_no) to its recipient IDs."""
    ids_by_batch = {}
    for row in tables["crawl_ranges"]:
        if row["step"] >= 1 and row["batch_size"] >= 1:
            for index, rid in enumerate(
                range(row["start_rid"], row["final_rid"], row["step"])
            ):
                ids_by_batch.setdefault(
                    (row["range_id"], index // row["batch_size"]), []
                ).append(rid)
    return ids_by_batch


def get_stored_survey_keys(tables):
    return set(group(tables["responses"], "recipient_id", "payment"))


def classify_sections(raw_page, stored):
    for section in pages.sections(raw_page):
        checks = {
            "skipped": (raw_page["rid"], section["payment"]) in stored,
            "no_container": not section["has_container"],
            "time_error": section["year"] is None,
            "no_questions": not section["prompts"],
            "unknown": not section["answers"],
        }
        outcome = next(filter(checks.get, checks), "parsed")
        rows = pages.answers([section]) if outcome == "parsed" else []
        yield section | {"outcome": outcome, "rows": rows, "new_answers": len(rows)}


def classify_page(rid, raw_page, completed, stored):
    sections = []
    if rid in completed:
        outcome = "skipped"
    elif raw_page is None:
        outcome = "no_file"
    elif (outcome := pages.kind(raw_page["html"])) == "profile":
        sections = list(classify_sections(raw_page, stored))
        outcomes = {section["outcome"] for section in sections}
        outcome = (
            "no_updates"
            if outcomes == {"skipped"}
            else "parsed" if "parsed" in outcomes else "empty"
        )
    return (raw_page or {"rid": rid, "fetched_at": None}) | {
        "outcome": outcome,
        "sections": sections,
        "rows": [row for section in sections for row in section["rows"]],
    }


def page_outcomes(tables):
    completed = {
        row["recipient_id"] for row in tables["recipients"] if row["completed"]
    }
    latest_pages = pages.newest(tables)
    stored = get_stored_survey_keys(tables)
    frontier = {rid for ids in batches(tables).values() for rid in ids}
    return [
        classify_page(rid, latest_pages.get(rid), completed, stored) for rid in frontier
    ]


def section_outcomes(tables):
    stored = get_stored_survey_keys(tables)
    for raw_page in pages.profiles(pages.newest(tables).values()):
        yield from classify_sections(raw_page, stored)


def page_survey_metrics(tables):
    for rid, sections in group(section_outcomes(tables), "rid").items():
        by_outcome = group(sections, "outcome")
        yield {
            outcome: len(by_outcome[outcome])
            for outcome in ("parsed", "skipped", *FAILURE_OUTCOMES)
        } | {
            "rid": rid,
            "sections": len(sections),
            "parsed_sections": sorted(s["section"] for s in by_outcome["parsed"]),
            "failed_sections": sorted(
                s["section"]
                for failure in FAILURE_OUTCOMES
                for s in by_outcome[failure]
            ),
        }


def batch_run_report(tables):
    pages_by_rid = {page["rid"]: page for page in page_outcomes(tables)}
    for (range_id, batch_no), ids in batches(tables).items():
        for outcome, outcome_pages in group(
            map(pages_by_rid.get, ids), "outcome"
        ).items():
            counts = Counter(
                s["outcome"] for page in outcome_pages for s in page["sections"]
            )
            yield {
                "range_id": range_id,
                "batch_no": batch_no,
                "outcome": outcome,
                "pages": len(outcome_pages),
                "rids": [page["rid"] for page in outcome_pages],
                "parsed_surveys": counts["parsed"],
                "skipped_surveys": counts["skipped"],
                "failed_surveys": sum(counts[failure] for failure in FAILURE_OUTCOMES),
            }


def get_submitted_pages(tables):
    pages_by_rid = {page["rid"]: page for page in page_outcomes(tables)}
    submitted = {}
    for ids in batches(tables).values():
        by_outcome = group(map(pages_by_rid.get, ids), "outcome")
        if by_outcome["parsed"]:
            submitted |= {
                page["rid"]: page for page in by_outcome["parsed"] + by_outcome["empty"]
            }
    return list(submitted.values())


def loaded(tables, submitted):
    """Return the tables with the submitted pages' valid recipient details and answers appended."""
    details = [
        select_columns(row, *RECIPIENT_COLUMNS)
        for row in map(pages.details, submitted)
        if row["loadable"]
    ]
    answers = [row for page in submitted for row in page["rows"]]
    return tables | {
        "recipients": tables["recipients"] + details,
        "responses": tables["responses"] + answers,
    }


def simulate_ingest(tables):
    return loaded(tables, get_submitted_pages(tables))


def ingest_incremental(tables):
    updated_tables = simulate_ingest(tables)
    answers, snapshots = (
        group(updated_tables[t], "recipient_id") for t in ("responses", "recipients")
    )
    for page in get_submitted_pages(tables):
        yield {
            "recipient_id": page["rid"],
            "details": "appended" if pages.details(page)["loadable"] else "quarantined",
            "new_surveys": len(group(page["rows"], "payment")),
            "new_answers": len(page["rows"]),
            "stored_answers": len(answers[page["rid"]]),
            "stored_snapshots": len(snapshots[page["rid"]]),
        }


def ingest_run_history(tables):
    state, raw_pages = tables, tables["raw_pages"]
    for month in sorted({basics.month(row["fetched_at"]) for row in raw_pages}):
        month_pages = [
            row for row in raw_pages if basics.month(row["fetched_at"]) == month
        ]
        state = state | {"raw_pages": month_pages}
        loadable_by_rid = {
            page["rid"]: pages.details(page)["loadable"]
            for page in get_submitted_pages(state)
        }
        for page in page_outcomes(state):
            by_outcome = group(page["sections"], "outcome")
            yield page | {
                "run_month": month,
                "details": {True: "appended", False: "quarantined"}.get(
                    loadable_by_rid.get(page["rid"])
                ),
                "new_answers": len(page["rows"]),
                "parsed_surveys": len(by_outcome["parsed"]),
                "skipped_surveys": len(by_outcome["skipped"]),
                "failed_surveys": sorted(
                    f"{s['section']}:{f}"
                    for f in FAILURE_OUTCOMES
                    for s in by_outcome[f]
                ),
            }
        state = simulate_ingest(state)


def warehouse_repair(tables):
    key_columns = ("recipient_id", "payment", "question", "response")
    latest_tables = tables | {"raw_pages": list(pages.newest(tables).values())}
    extracted = group(pages.page_answers_extract(latest_tables), *key_columns)
    stored = group(tables["responses"], *key_columns)
    survey_keys = get_stored_survey_keys(tables)
    for key in stored.keys() - extracted.keys():
        yield from (row | {"action": "unverified"} for row in stored[key])
    for key, row in ((key, row) for key, rows in extracted.items() for row in rows):
        if matches := stored[key]:
            row = select_columns(row, *RESPONSE_COLUMNS) | {
                "year": min(match["year"] for match in matches)
            }
            for column in ("usdollar", "localfx"):
                if row[column] is None:
                    row[column] = max(
                        {match[column] for match in matches} - {None}, default=None
                    )
            yield row | {"action": "confirmed" if row in matches else "corrected"}
        elif key[:2] not in survey_keys:
            yield row | {"action": "inserted"}


def ingest_full_reload(tables):
    return simulate_ingest(tables | {"recipients": [], "responses": []})["responses"]


def ingest_dry_run(tables):
    null_row = dict.fromkeys(
        (*RECIPIENT_COLUMNS, *RESPONSE_COLUMNS, "section", "item_no")
    )
    for page in page_outcomes(tables):
        if page["outcome"] in ("parsed", "empty"):
            yield null_row | select_columns(pages.details(page), *RECIPIENT_COLUMNS) | {
                "target": "recipients"
            }
        for row in page["rows"]:
            yield null_row | select_columns(
                row, *RESPONSE_COLUMNS, "section", "item_no"
            ) | {"target": "responses"}


def quarantine_report(tables):
    timestamps_by_key = defaultdict(list)
    for row in map(pages.details, get_submitted_pages(tables)):
        if not row["loadable"]:
            error = (
                ("missing_field", "country")
                if row["no_country"]
                else ("bad_type", "age")
            )
            timestamps_by_key["page", "recipients", *error].append(row["last_updated"])
    for row in records.payload_validation(tables):
        if row["status"] != "ok":
            timestamps_by_key[
                "payload", row["target"], row["status"], row["field"]
            ].append(row["queued_at"])
    for row in tables["gender_replies"]:
        if reason := records.get_reply_error(row["body"]):
            timestamps_by_key["reply", "name_genders", reason, None].append(
                row["received_at"]
            )
    for key, timestamps in timestamps_by_key.items():
        stats = {
            "records": len(timestamps),
            "first_received": min(timestamps),
            "last_received": max(timestamps),
        }
        yield dict(
            zip(("source", "target", "reason", "field"), key, strict=True)
        ) | stats


def archive_replay(tables):
    state = {"recipients": [], "responses": []}
    completed = {}
    for month, month_pages in pages.get_archived_pages(tables).items():
        stored = get_stored_survey_keys(state)
        classified = [
            classify_page(rid, raw_page, completed, stored)
            for rid, raw_page in month_pages.items()
        ]
        state = loaded(
            state,
            [page for page in classified if page["outcome"] in ("parsed", "empty")],
        )
        for row in state["recipients"]:
            if row["completed"]:
                completed.setdefault(row["recipient_id"], month)
    for (rid, payment), rows in group(state["responses"], "rid", "payment").items():
        yield {
            "recipient_id": rid,
            "payment": payment,
            "loaded_month": basics.month(rows[0]["fetched_at"]),
            "answers": len(rows),
            "year": min(row["year"] for row in rows),
            "completed_month": completed.get(rid),
        }


def with_rebuilt_genders(tables):
    return tables | {"name_genders": records.gender_table_rebuild(tables)}


def monthly_update(tables):
    return basics.aggregate_rebuild(with_rebuilt_genders(simulate_ingest(tables)))


def monthly_update_keep_genders(tables):
    return basics.aggregate_rebuild(simulate_ingest(tables))


def build_recipient_overview(tables):
    current = current_rows(tables["recipients"])
    answers = group(tables["responses"], "recipient_id")
    genders = {row["name"]: row["gender"] for row in tables["name_genders"]}
    for rid in {*current, *answers}:
        row = current.get(rid, dict.fromkeys(RECIPIENT_COLUMNS))
        yield row | {
            "recipient_id": rid,
            "gender": genders.get(row["name"]),
            "surveys": len(group(answers[rid], "payment")),
            "answers": len(answers[rid]),
            "last_year": max((answer["year"] for answer in answers[rid]), default=None),
        }


def monthly_update_resume(tables):
    return build_recipient_overview(simulate_ingest(tables))


def scheduled_monthly_run(tables):
    pages_by_month = pages.get_archived_pages(tables)
    raw_pages = []
    if pages_by_month:
        year, month = divmod(int(max(pages_by_month)), 100)
        run_date = datetime(
            year, month, calendar.monthrange(year, month)[1], tzinfo=UTC
        )
        raw_pages = [
            page | {"fetched_at": run_date}
            for page in pages_by_month[max(pages_by_month)].values()
        ]
    updated_tables = with_rebuilt_genders(
        simulate_ingest(tables | {"raw_pages": raw_pages})
    )
    return [
        row
        for row in build_recipient_overview(updated_tables)
        if row["name"] is not None
    ]
