"""Gender lookups request each name once, in batches that the service accepts."""

import json

import pytest

from tests.awkward import make_recipient_snapshot
from tests.by_hand import records
from tests.helpers import (
    collect_sorted_column,
    create_input_df,
    read_tables,
    collect_rows,
)
from voicetally.operators.genders import (
    make_live_service,
    make_replay_service,
    build_request_batches,
)
from voicetally.plans import genders
from voicetally.queries.genders import gender_request_batches


@pytest.mark.parametrize(
    ("names", "sizes"),
    [(0, []), (1, [1]), (100, [100]), (101, [51, 50]), (302, [76, 76, 75, 75])],
)
def test_names_are_split_evenly_into_fewest_batches(spark, names, sizes):
    batches_df = build_request_batches(
        spark.range(names).selectExpr("string(id) AS name")
    )
    assert sorted(batches_df.select("batch_no", "name_count").collect()) == list(
        enumerate(sizes, 1)
    )


def test_request_batches_contain_current_names_in_order(spark, folder):
    batches = collect_rows(gender_request_batches(spark, folder).orderBy("batch_no"))
    requested_names = [name for batch in batches for name in batch["names"]]
    assert requested_names == sorted(records.get_current_names(read_tables(folder)))
    for batch in batches:
        people = [
            {"id": name, "firstName": name, "lastName": ""} for name in batch["names"]
        ]
        assert json.loads(batch["body"]) == {"personalNames": people}


def test_failed_request_does_not_affect_other_batches(spark, warehouse, tmp_path):
    call_log_path = tmp_path / "calls"

    # Stub service that times out on one of the requests.
    def send(body):
        people = json.loads(body)["personalNames"]
        with call_log_path.open("a") as log:
            log.write(f"{len(people)}\n")
        if people[0]["firstName"] == "N000":
            raise TimeoutError
        return json.dumps(
            {
                "personalNames": [
                    person | {"likelyGender": "female"} for person in people
                ]
            }
        )

    recipients = [make_recipient_snapshot(n, f"N{n % 150:03}") for n in range(300)]
    warehouse.recipients.append(create_input_df(spark, "recipients", recipients))
    genders.rebuild(warehouse, make_live_service(send, connections=2))
    assert call_log_path.read_text().split() == ["75", "75"]
    assert collect_sorted_column(warehouse.name_genders.read(), "name") == [
        f"N{n:03}" for n in range(75, 150)
    ]
    assert collect_sorted_column(warehouse.quarantine.read(), "reason") == ["no_body"]


def test_unreachable_service_leaves_gender_table_unchanged(filled, tables):
    def send(body):
        raise TimeoutError

    genders.rebuild(filled, make_live_service(send, connections=1))
    assert filled.name_genders.read().count() == len(tables["name_genders"])


def test_backfill_skips_known_names(filled, inputs):
    requested_names = []

    def recording_service(requests_df):
        requested_names.append(
            [
                name
                for names in collect_sorted_column(requests_df, "names")
                for name in names
            ]
        )
        return make_replay_service(inputs["gender_replies"])(requests_df)

    genders.backfill_missing(filled, recording_service)
    row_counts = filled.name_genders.read().count(), filled.quarantine.read().count()
    assert "added" not in collect_sorted_column(
        genders.backfill_missing(filled, recording_service), "source"
    )
    assert requested_names == [["Future", "Nobody", "amara"], ["Future", "Nobody"]]
    assert (
        filled.name_genders.read().count(),
        filled.quarantine.read().count(),
    ) == row_counts
