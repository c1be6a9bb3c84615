"""Estimates stay within their error bounds, even when the input exceeds sketch capacity."""

import random
from collections import Counter
from statistics import mean

import pytest

from tests.awkward import answer, make_recipient_snapshot
from tests.by_hand import basics
from tests.helpers import read_tables, collect_rows, write_tables
from voicetally.queries import audits, words


@pytest.fixture(scope="module", params=["awkward", "sf0.01", "varied"])
def folder(request, awkward_folder, data_dir, tmp_path_factory) -> str:
    if request.param != "varied":
        return (
            awkward_folder
            if request.param == "awkward"
            else str(data_dir / request.param)
        )
    rng = random.Random(3)

    def generate_text():
        return " ".join(f"w{int(rng.paretovariate(0.1))}" for _ in range(6))

    answers = [
        answer(n, generate_text(), usdollar=rng.randrange(10**6)) for n in range(40_000)
    ]
    tables = {
        "responses": answers,
        "recipients": [make_recipient_snapshot(n) for n in range(40_000)],
    }
    return write_tables(tmp_path_factory.mktemp("varied"), tables)


def with_campaigns(tables):
    current_recipients = basics.current_rows(tables["recipients"])
    matched_responses = (
        row for row in tables["responses"] if row["recipient_id"] in current_recipients
    )
    return [
        row | {"campaign": current_recipients[row["recipient_id"]]["campaign"]}
        for row in matched_responses
    ]


def test_approx_group_sizes_are_within_tolerance(spark, folder):
    groups = basics.group(with_campaigns(read_tables(folder)), "campaign", "question")
    estimates = collect_rows(audits.approx_group_sizes(spark, folder))
    assert len(estimates) == len(groups)
    within_tolerance = []
    for row in estimates:
        answers = groups[row["campaign"], row["question"]]
        assert row["answers"] == len(answers)
        distinct_values = {
            "recipients": {answer["recipient_id"] for answer in answers},
            "vocabulary": {
                token
                for answer in answers
                for token in basics.tokens(answer["response"])
            },
        }
        for name, values in distinct_values.items():
            assert row[f"{name}_estimate"] == pytest.approx(len(values), rel=0.1, abs=2)
            within_tolerance.append(
                row[f"{name}_estimate"] == pytest.approx(len(values), rel=0.05, abs=2)
            )
    assert mean(within_tolerance) >= 0.975


def test_approx_frequent_words_includes_frequent_and_excludes_rare_words(spark, folder):
    tables = read_tables(folder)
    stop_words = basics.get_stop_words(tables)
    estimates_by_question = basics.group(
        collect_rows(words.approx_frequent_words(spark, folder)), "question"
    )
    for question, answers in basics.group(tables["responses"], "question").items():
        cleaned_texts = (basics.clean(row["response"], stop_words) for row in answers)
        counts = Counter(
            token for text in cleaned_texts for token in basics.tokens(text)
        )
        total = counts.total()
        frequent_words = {
            word for word, count in counts.items() if count >= 0.005 * total
        }
        assert frequent_words <= {
            row["word"] for row in estimates_by_question[question]
        }
        for row in estimates_by_question[question]:
            assert row["total_tokens"] == total
            assert counts[row["word"]] >= 0.003 * total
            assert abs(row["estimate"] - counts[row["word"]]) <= 0.001 * total


def test_approx_quantiles_are_observed_amounts_within_one_percent_rank_error(
    spark, folder
):
    rows_with_amount = [
        row
        for row in with_campaigns(read_tables(folder))
        if row["usdollar"] is not None
    ]
    deduplicated_rows = (
        rows[0]
        for rows in basics.group(
            rows_with_amount, "recipient_id", "payment", "usdollar"
        ).values()
    )
    transfers = basics.group(deduplicated_rows, "campaign")
    estimates = collect_rows(audits.approx_amount_quantiles(spark, folder))
    assert len(estimates) == len(transfers)
    for row in estimates:
        amounts = [transfer["usdollar"] for transfer in transfers[row["campaign"]]]
        assert row["transfers"] == len(amounts)
        assert row["p10"] <= row["p50"] <= row["p90"]
        for percentile in (10, 50, 90):
            value = row[f"p{percentile}"]
            assert value in amounts
            assert 100 * mean(amount < value for amount in amounts) <= percentile + 1
            assert 100 * mean(amount <= value for amount in amounts) >= percentile - 1
