"""Reference queries for queued payloads and gender lookups, using the standard library's JSON parser."""

import json
import re
from collections import Counter
from datetime import datetime

from tests.by_hand.basics import (
    GROUP,
    RECIPIENT_COLUMNS,
    RESPONSE_COLUMNS,
    aggregate_rebuild,
    current_rows,
    group,
)

TABLE_COLUMNS = {"recipients": RECIPIENT_COLUMNS, "responses": RESPONSE_COLUMNS}
OPTIONAL_COLUMNS = ("age", "occupation", "usdollar", "localfx")
NUMERIC_COLUMNS = ("recipient_id", "age", "year", "payment", "usdollar", "localfx")
COLUMN_TYPES = dict.fromkeys(NUMERIC_COLUMNS, "bigint") | {
    "completed": "boolean",
    "last_updated": "timestamp",
}
INVALID_JSON = object()


def parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def parse_json_object(body):
    value = parse_json(body)
    return value if isinstance(value, dict) else None


def get_reply_error(body):
    if parse_json(body) is INVALID_JSON:
        return "bad_json" if body else "no_body"
    return (
        None
        if isinstance((parse_json_object(body) or {}).get("personalNames"), list)
        else "no_list"
    )


def try_cast(value, column):
    """Cast the value to the column's data type, or return None if the cast is invalid."""
    match COLUMN_TYPES.get(column, "string"), value:
        case ("string", str()) | ("boolean", bool()):
            return value
        case "bigint", int() | str() if re.fullmatch("-?[0-9]+", str(value)):
            return int(value) if -(2**63) <= int(value) < 2**63 else None
        case "timestamp", str() if (
            re.sub("[0-9]", "0", value) == "0000-00-00T00:00:00.000000Z"
        ):
            try:
                return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%f%z")
            except ValueError:
                return None
    return None


def validate_payload(payload):
    if payload["target"] not in TABLE_COLUMNS:
        return "bad_target", None, None
    record = parse_json_object(payload["body"])
    if record is None:
        return "bad_json", None, None
    row = {
        column: try_cast(record.get(column), column)
        for column in TABLE_COLUMNS[payload["target"]]
    }
    for column in row:
        if record.get(column) is None and column not in OPTIONAL_COLUMNS:
            return "missing_field", column, None
    for column, value in row.items():
        if record.get(column) is not None and value is None:
            return "bad_type", column, None
    return "ok", None, row


def payload_validation(tables):
    deduplicated = (
        rows[0] for rows in group(tables["load_payloads"], "payload_id").values()
    )
    return [
        p | dict(zip(("status", "field", "row"), validate_payload(p), strict=True))
        for p in deduplicated
    ]


def get_valid_rows(tables, target):
    validation_results = payload_validation(tables)
    return [
        p["row"]
        for p in validation_results
        if p["target"] == target and p["status"] == "ok"
    ]


def recipient_payload_load(tables):
    return tables["recipients"] + get_valid_rows(tables, "recipients")


def response_payload_load(tables):
    return get_valid_rows(tables, "responses")


def stream_payload_load(tables):
    for payload in payload_validation(tables):
        yield payload | {
            "destination": payload["target"] if payload["row"] else "quarantine",
            "recipient_id": payload["row"] and payload["row"]["recipient_id"],
        }


def ordered_batch_load(tables):
    for batch_id, payloads in group(payload_validation(tables), "batch_id").items():
        responses, recipients = (
            group(payloads, "target")[t] for t in ("responses", "recipients")
        )
        if not responses:
            outcome, stored_counts = "nothing_to_load", (0, 0)
        elif not all(payload["row"] for payload in responses):
            outcome = "responses_failed"
            stored_counts = (0, 0)
        elif not all(payload["row"] for payload in recipients):
            outcome = "recipients_failed"
            stored_counts = (len(responses), 0)
        else:
            outcome = "loaded"
            stored_counts = (len(responses), len(recipients))
        yield {
            "batch_id": batch_id,
            "outcome": outcome,
            "responses_offered": len(responses),
            "recipients_offered": len(recipients),
            "responses_stored": stored_counts[0],
            "recipients_stored": stored_counts[1],
        }


def action(before, after):
    return (
        "inserted" if before is None else "unchanged" if before == after else "updated"
    )


def recipients_upsert(tables):
    before = current_rows(tables["recipients"])
    for rid, row in current_rows(recipient_payload_load(tables)).items():
        yield row | {"action": action(before.get(rid), row)}


def responses_merge_new_surveys(tables):
    existing = group(tables["responses"], "recipient_id", "payment")
    validation_results = payload_validation(tables)
    incoming = [
        p | p["row"]
        for p in validation_results
        if p["target"] == "responses" and p["row"]
    ]
    for survey_key, rows in group(incoming, "recipient_id", "payment").items():
        batch_sizes = Counter(row["batch_id"] for row in rows)
        batch_id = None if existing[survey_key] else min(batch_sizes)
        yield rows[0] | {
            "batch_id": batch_id,
            "inserted": batch_sizes[batch_id],
            "ignored": len(rows) - batch_sizes[batch_id],
            "stored": len(existing[survey_key]) + batch_sizes[batch_id],
        }


def aggregate_incremental_merge(tables):
    before = group(aggregate_rebuild(tables), *GROUP)
    updated_tables = tables | {
        "responses": tables["responses"] + get_valid_rows(tables, "responses")
    }
    for key, rows in group(aggregate_rebuild(updated_tables), *GROUP).items():
        yield rows[0] | {"action": action(before.get(key), rows)}


def warehouse_bootstrap(tables):
    for table, columns in TABLE_COLUMNS.items():
        for column in columns:
            yield {
                "table_name": table,
                "column_name": column,
                "data_type": COLUMN_TYPES.get(column, "string"),
                "required": column not in OPTIONAL_COLUMNS,
                "null_count": sum(row[column] is None for row in tables[table]),
                "row_count": len(tables[table]),
                "column_count": len(columns),
            }


def gender_replies_flatten(tables):
    def as_string(value):
        return value if isinstance(value, str) else None

    def as_float(value):
        return float(value) if type(value) in (int, float) else None

    for reply in sorted(
        tables["gender_replies"], key=lambda r: (r["received_at"], r["reply_id"])
    ):
        entries = (parse_json_object(reply["body"]) or {}).get("personalNames")
        for entry_no, entry in enumerate(
            entries if isinstance(entries, list) else [], 1
        ):
            if isinstance(entry, dict):
                yield {
                    "reply_id": reply["reply_id"],
                    "entry_no": entry_no,
                    "name": as_string(entry.get("firstName")),
                    "gender": as_string(entry.get("likelyGender")),
                    "gender_scale": as_float(entry.get("genderScale")),
                    "score": as_float(entry.get("score")),
                    "probability_calibrated": as_float(
                        entry.get("probabilityCalibrated")
                    ),
                }


def get_current_names(tables):
    return {row["name"] for row in current_rows(tables["recipients"]).values()}


def gender_table_rebuild(tables):
    latest_by_name = {entry["name"]: entry for entry in gender_replies_flatten(tables)}
    return [
        latest_by_name[name]
        for name in get_current_names(tables)
        if name in latest_by_name
    ]


def gender_table_top_up(tables):
    def confidence_sort_key(row):
        probability = row["probability_calibrated"]
        return probability is None, -(probability or 0), row["gender"]

    resolved_rows = [
        row
        for row in tables["name_genders"]
        if None not in (row["name"], row["gender"])
    ]
    unresolved = {
        "gender": None,
        "probability_calibrated": None,
        "source": "unresolved",
    }
    rows_by_name = {
        name: unresolved | {"name": name} for name in get_current_names(tables)
    }
    for row in gender_table_rebuild(tables):
        if row["gender"] is not None:
            rows_by_name[row["name"]] = row | {"source": "added"}
    for name, rows in group(resolved_rows, "name").items():
        rows_by_name[name] = min(rows, key=confidence_sort_key) | {"source": "kept"}
    return rows_by_name.values()
