"""Test listed and mined URL rules. All URLs and labels are synthetic."""

import random
from collections import Counter
from itertools import combinations

from tests.helpers import collect_sorted_column, collect_rows
from tests.llm.samples import (
    passthrough_columns_unchanged,
    table,
    with_passthrough_columns,
    write_corpus,
)
from voicetally.llm import queries, url_filter
from voicetally.llm.url_filter import (
    MINED_RULES_SCHEMA,
    classify_urls,
    mine_block_rules,
)

LISTED_CASES = [
    (
        "https://M.Example.ORG/es/1?x=/de/#y",
        "m.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://É.com?/de/", "É.com", "", None, "allow"),
    ("://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    (
        "http://a.com/de/\n" + "x/" * 50_000,
        "a.com",
        "/de/\n" + "x/" * 50_000,
        "com/de/",
        "block",
    ),
    ("http://bets.com/fr/win", "bets.com", "/fr/win", "com/fr/", "allow"),
    ("http://bets.net/fr/WIN", "bets.net", "/fr/WIN", None, "block"),
    ("http://win.net/bets", "win.net", "/bets", None, "allow"),
    ("bets.com/de/win", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_listed_rule_with_fallback_to_mined_rules(spark):
    mined_rules_df = spark.createDataFrame(
        [(["host:bets", "path:win"], "path:win", 0.1, 0.9)], MINED_RULES_SCHEMA
    )
    pages_df = table(spark, "pages", [{"url": case[0]} for case in LISTED_CASES * 2])
    rows = collect_rows(
        classify_urls(
            with_passthrough_columns(pages_df, "host", "verdict"),
            queries.URL_RULES,
            mined_rules_df,
        )
    )
    actual = [
        tuple(row[c] for c in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    ]
    assert Counter(actual) == Counter(
        LISTED_CASES * 2
    ) and passthrough_columns_unchanged(rows)


def test_rule_mining_and_classification_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", 0)
    rng, examples = random.Random(0), []
    for _ in range(900):
        host = rng.choice("abcde")
        path_segments = rng.sample("ijklmnopqrstu", rng.choice([2, 11]))
        block_probability = (
            0.9 if host == "a" or (host == "b" and "p" in path_segments) else 0.1
        )
        tokens = sorted(
            [
                f"host:{host}",
                "host:net",
                *(f"path:{segment}" for segment in path_segments),
            ]
        )
        examples.append(
            (
                f"http://{host}.net/{'/7/'.join(path_segments)}",
                rng.random() < block_probability,
                tokens,
            )
        )
    itemset_sizes = range(1, 14)
    itemsets_by_url = {
        url: [c for n in itemset_sizes for c in combinations(t, n)]
        for url, _, t in examples
    }
    total_counts = Counter(
        items for url, _, _ in examples for items in itemsets_by_url[url]
    )
    blocked_counts = Counter(
        items
        for url, blocked, _ in examples
        if blocked
        for items in itemsets_by_url[url]
    )
    confidences = {
        items: count / total_counts[items]
        for items, count in blocked_counts.items()
        if count >= 9
    }
    confident_rules = {
        items: confidence
        for items, confidence in confidences.items()
        if confidence >= 0.7
    }

    def is_redundant(items: tuple[str, ...]) -> bool:
        subset_sizes = [1] if len(items) == 3 else range(1, len(items))
        return any(
            subset in confident_rules
            for n in subset_sizes
            for subset in combinations(items, n)
        )

    expected = {
        items: confidence
        for items, confidence in confident_rules.items()
        if not is_redundant(items)
    }

    rows = [*(example[:2] for example in examples), ("http://a.net/", None)]
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    mined_rules_df = mine_block_rules(labelled_df, min_support=0.01)
    assert {
        tuple(rule.items): rule.confidence for rule in mined_rules_df.collect()
    } == expected
    assert ("host:b", "path:p") in expected and ("host:b",) not in expected

    for row in collect_rows(classify_urls(labelled_df.dropna(), [], mined_rules_df)):
        matching_rules = [
            (-expected[c], len(c), [*c])
            for c in itemsets_by_url[row["url"]]
            if c in expected
        ]
        assert row["mined_rule"] == (min(matching_rules)[2] if matching_rules else None)
        assert row["verdict"] == ("block" if matching_rules else "allow")


def test_blocks_urls_that_require_a_five_token_rule(spark):
    paths = [letters for n in (4, 5) for letters in combinations("vwxyz", n)]
    rows = [(f"http://a.net/{'/'.join(path)}", len(path) == 5) for path in paths] * 10
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    mined_rules_df = mine_block_rules(labelled_df)
    assert collect_sorted_column(mined_rules_df, "items") == [
        [f"path:{letter}" for letter in "vwxyz"]
    ]
    classified_rows = collect_rows(classify_urls(labelled_df, [], mined_rules_df))
    assert all((row["verdict"] == "block") == row["blocked"] for row in classified_rows)


def test_frequent_urls_with_many_tokens_yield_minimal_rules(spark):
    words = ["".join(letters) for letters in combinations("abcdefghijklmnopqrst", 3)]
    spam_url, mixed_label_url = (
        f"http://a.net/{'/'.join(segments)}" for segments in (words[::2], words[1::2])
    )
    rows = [
        (spam_url, True),
        (mixed_label_url, True),
        (mixed_label_url, False),
        (mixed_label_url, False),
        (None, True),
    ] * 20
    mined_rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    assert collect_sorted_column(mined_rules_df, "items") == [
        [f"path:{word}"] for word in words[::2]
    ]


def test_url_verdicts_use_labels_of_referenced_documents(spark, tmp_path):
    hosts = ("casino.example.net", "news.example.net", "shop.example.net")
    tables = {
        "pages": [
            {"page_id": n, "url": f"http://{hosts[n % 3]}/en/{n + 100}.html"}
            for n in range(60)
        ],
        "labels": [
            {"doc_id": n + 100, "quality": 1, "toxic": int(n % 3 == 0)}
            for n in range(30)
        ],
    }
    rows = collect_rows(queries.url_verdicts(spark, write_corpus(tmp_path, tables)))
    assert sorted(r["page_id"] for r in rows if r["verdict"] == "block") == [
        *range(0, 60, 3)
    ]
