"""Test line deduplication and edit distance against brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_sorted_column, get_physical_plan, collect_rows
from tests.llm.samples import (
    passthrough_columns_unchanged,
    table,
    with_passthrough_columns,
    create_docs_df,
)
from voicetally.llm import edit_distance as distances
from voicetally.llm import line_dedup, line_families, long_lines, queries
from voicetally.llm.edit_distance import edit_distance, bigram_parity_bits
from voicetally.llm.line_dedup import dedup_lines
from voicetally.scratch import materialize
from voicetally.session import sql_settings

LINE = "a line that is long enough to be matched loosely"


def edited(line: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *"abé🙂"]) + line[pos + rng.randint(0, 1) :]
    return line


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    # Furthest offset in `a` reachable on each diagonal of the distance matrix at the current edit count.
    furthest = {0: -1}
    for num_edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diagonal in range(max(-num_edits, -len(a)), min(num_edits, len(b)) + 1):
            transitions = ((diagonal, 1), (diagonal + 1, 1), (diagonal - 1, 0))
            end = min(len(a), len(b) - diagonal)
            n = min(
                end,
                max(
                    previous[origin] + step
                    for origin, step in transitions
                    if origin in previous
                ),
            )
            while n < end and a[n] == b[n + diagonal]:
                n += 1
            furthest[diagonal] = n
    return furthest[len(b) - len(a)] == len(a)


def dedup_lines_brute_force(
    texts: list[str], max_edits: int = 2, min_length: int = 20
) -> list[str]:
    seen, seen_long_lines, deduped_texts = set(), [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            is_new = line not in seen
            is_long = len(line) >= min_length
            threshold = max(max_edits, len(line) // 20)
            is_near_duplicate = (
                is_new
                and is_long
                and any(
                    is_within_edit_distance(line, x, threshold) for x in seen_long_lines
                )
            )
            if not line.strip() or (is_new and not is_near_duplicate):
                retained_lines.append(line)
            seen.add(line)
            seen_long_lines += [line] * (is_new and is_long)
        deduped_texts.append("\n".join(retained_lines))
    return deduped_texts


def collect_texts(docs_df) -> list[str]:
    return [
        row["text"]
        for row in sorted(collect_rows(docs_df), key=lambda row: row["doc_id"])
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    lines = ["".join(rng.choices("abé🙂", k=rng.randint(0, 90))) for _ in range(1_500)]
    pairs = [(x, edited(x, rng.randint(0, 2 * limit + 2), rng)) for x in ["", *lines]]
    distances_df = spark.createDataFrame(pairs, "x string, y string").selectExpr(
        "levenshtein(x, y) AS exact",
        f"{edit_distance('x', 'y', limit)} AS banded",
        f"bit_count({bigram_parity_bits('x')} ^ {bigram_parity_bits('y')}) AS flipped",
    )
    for exact, banded, flipped_bits in distances_df.collect():
        assert banded == min(exact, limit + 1) and flipped_bits <= 4 * exact


def test_chunked_distance_accepts_long_near_duplicates_without_false_positives(spark):
    rng = random.Random(9)
    lines = [
        "".join(rng.choices("abcdé🙂 ", k=rng.randint(0, 1_200))) for _ in range(300)
    ]
    pairs = [(x, edited(x, rng.randint(0, len(x) // 9), rng), True) for x in lines]
    pairs += [(x, edited(x, 30, rng), False) for x in ("", "a" * 900, "ab" * 450)]
    pairs += [(x, f"{x[50:]}!", False) for x in lines[:40]]
    result_df = spark.createDataFrame(
        pairs, "x string, y string, scattered boolean"
    ).selectExpr(
        "scattered",
        "levenshtein(x, y) - length(x) DIV 20 AS excess",
        f"{distances.is_within_chunked_distance('x', 'y', 'length(x) DIV 20')} AS settled",
        f"{distances.is_within('x', 'y', 'length(x) DIV 20')} AS near",
    )
    for (
        has_scattered_edits,
        excess_edits,
        is_chunked_match,
        is_match,
    ) in result_df.collect():
        assert is_match == (excess_edits <= 0)
        assert (
            (has_scattered_edits and excess_edits < -3) <= is_chunked_match <= is_match
        )


@pytest.mark.parametrize("max_edits, tile_lines", [(0, 256), (2, 4), (3, 256)])
def test_near_duplicate_clusters_match_brute_force(
    spark, monkeypatch, max_edits, tile_lines
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", tile_lines)
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé🙂 ", k=rng.randint(7, 40))) for _ in range(60)
    ]
    base_lines += [LINE] * 30 + ["ab" * 10, "a" * 15, "", " "]
    lines = [edited(rng.choice(base_lines), rng.randint(0, 5), rng) for _ in range(900)]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    deduped_df = dedup_lines(create_docs_df(spark, texts), max_edits, min_length=10)
    assert collect_texts(deduped_df) == dedup_lines_brute_force(
        texts, max_edits, min_length=10
    )


def test_templated_lines_use_small_buckets_without_missing_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 4)
    rng = random.Random(3)
    lines = []
    max_bucket_sizes = []
    for template in (
        "Your order {}{} is on its way, thank you",
        "{} wrote on the wall of {}",
    ):
        fields = ["".join(rng.choices("0123456789", k=14)) for _ in range(200)]
        fields += [
            edited(rng.choice(fields), rng.randint(1, 3), rng) for _ in range(150)
        ]
        lines += [template.format(field[:7], field[7:]) for field in fields]
    rng.shuffle(lines)

    def search_spy(entries_df, max_edits, original_search=line_dedup._near_repeats):
        max_bucket_sizes.append(
            max(
                collect_sorted_column(
                    entries_df.filter("indexed").groupBy("bucket").count(), "count"
                )
            )
        )
        return original_search(entries_df, max_edits)

    monkeypatch.setattr(line_dedup, "_near_repeats", search_spy)
    assert collect_texts(
        dedup_lines(create_docs_df(spark, lines))
    ) == dedup_lines_brute_force(lines)
    assert max_bucket_sizes[0] <= 32


def test_long_line_with_one_replaced_word_is_a_duplicate(spark):
    lines = [
        f"{LINE}, {word} and {LINE}" for word in ("goats", "sheep", "a herd of cattle")
    ]
    docs_df = create_docs_df(spark, lines)
    assert collect_texts(dedup_lines(docs_df)) == [lines[0], "", lines[2]]
    assert collect_texts(dedup_lines(docs_df, edit_percent=0)) == lines


def test_long_lines_near_edit_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "PASS_CHARACTERS", 60_000)
    monkeypatch.setattr(long_lines, "CROWD_LINES", 5)
    rng, lines = random.Random(5), []
    for length in [*range(54, 140), 179, 180, 379, 380, 400, 700, 1_500]:
        base = "".join(rng.choices("abcdé🙂 ", k=length))
        max_edits = length // 20
        lines += [base, base[max_edits:], edited(base, max_edits + 2, rng)]
        # Apply one edit per segment, skipping at most one segment.
        for replacement, num_deleted in (("", 1), ("x", 0), ("y", 1)):
            line = base
            skipped_segment = rng.randint(0, max_edits + 1)
            for segment in sorted(
                {*range(max_edits + 1)} - {skipped_segment}, reverse=True
            ):
                pos = segment * length // (max_edits + 1) + rng.randrange(15)
                line = line[:pos] + replacement + line[pos + num_deleted :]
            lines.append(line)
    rng.shuffle(lines)
    assert collect_texts(
        dedup_lines(create_docs_df(spark, lines))
    ) == dedup_lines_brute_force(lines)


def create_long_lines_df(spark, lines: list[str], percent: int = 5):
    rows = [
        (n, n, line, len(line), len(line) * percent // 100)
        for n, line in enumerate(lines)
    ]
    return spark.createDataFrame(
        rows, "node long, place long, line string, length int, edits long"
    )


def collect_candidate_pairs(
    spark, lines: list[str], percent: int = 5
) -> set[tuple[int, int]]:
    lines_df = create_long_lines_df(spark, lines, percent)
    search_pass = long_lines.SearchPass(
        long_lines._build_length_bands(60, max(map(len, lines)), percent)
    )
    probe_df = lines_df.filter("length >= 60")
    return {
        *map(
            tuple,
            long_lines._candidates(probe_df, lines_df, search_pass, percent).collect(),
        )
    }


def test_long_lines_sharing_only_a_short_phrase_yield_few_candidates(spark):
    rng = random.Random(6)
    suffixes = ["".join(rng.choices("abcdefghijklmnop", k=180)) for _ in range(200)]
    assert (
        len(
            collect_candidate_pairs(
                spark, [f"as we all know, {suffix}" for suffix in suffixes]
            )
        )
        < 200
    )


@pytest.mark.parametrize("percent", [2, 5, 12, 40])
def test_near_duplicates_are_candidates_regardless_of_edit_positions(spark, percent):
    rng, lines = random.Random(percent), []
    for _ in range(300):
        line = variant = "".join(rng.choices("abcdefghé🙂", k=rng.randint(60, 160)))
        max_edits = len(line) * percent // 100
        for segment in sorted(
            rng.sample(range(max_edits + 1), max_edits), reverse=True
        ):
            pos = int((segment + rng.random()) * len(line) / (max_edits + 1))
            replacement, num_deleted = rng.choice([("", 1), ("x", 0), ("y", 1)])
            variant = variant[:pos] + replacement + variant[pos + num_deleted :]
        lines += [line, variant, edited(line, max_edits, rng)]
    expected_pairs = {
        (n, n + offset) for n in range(0, len(lines), 3) for offset in (1, 2)
    }
    assert expected_pairs <= collect_candidate_pairs(spark, lines, percent)


def test_similar_length_lines_are_split_across_passes_and_batches(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "PASS_CHARACTERS", 2_500)
    monkeypatch.setattr(long_lines, "BATCH_CHARACTERS", 50_000)
    rng = random.Random(7)
    search_calls = []
    batch_sizes = []
    lines = [
        *dict.fromkeys(edited(f"{LINE} and then {LINE}", 5, rng) for _ in range(60))
    ]
    original_search = long_lines._candidates
    original_compare = long_lines._compared
    monkeypatch.setattr(
        long_lines,
        "_candidates",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    monkeypatch.setattr(
        long_lines,
        "_compared",
        lambda *args: batch_sizes.append(args[0].count()) or original_compare(*args),
    )
    duplicates_df = long_lines.find_long_line_duplicates(
        create_long_lines_df(spark, lines), 60, 5, materialize
    )
    assert collect_sorted_column(duplicates_df, "node") == [
        n for n, x in enumerate(dedup_lines_brute_force(lines)) if not x
    ]
    assert len(search_calls) >= 3 and len(batch_sizes) > 1 and max(batch_sizes) < 600


def test_plan_size_does_not_grow_with_pass_count(spark, monkeypatch):
    lines = [f"{LINE}, {word} and {LINE}" for word in ("goats", "sheep")]
    lines_df = materialize(create_long_lines_df(spark, lines))

    def get_max_scan_count(pass_characters: int) -> int:
        monkeypatch.setattr(long_lines, "PASS_CHARACTERS", pass_characters)
        scan_counts = []

        def materialize_spy(df):
            scan_counts.append(get_physical_plan(df).count("ReadSchema"))
            return materialize(df)

        assert collect_sorted_column(
            long_lines.find_long_line_duplicates(lines_df, 60, 5, materialize_spy),
            "node",
        ) == [1]
        return max(scan_counts)

    monkeypatch.setattr(long_lines, "PAIRED_PIECES", 100)
    assert get_max_scan_count(40) == get_max_scan_count(1_000)


def make_quotes_and_variants() -> list[str]:
    """Generate synthetic lines that quote the same passage, plus randomly edited variants of one line."""
    rng = random.Random(8)
    fillers = ["".join(rng.choices("abcdefghijklmnoé🙂", k=110)) for _ in range(100)]
    lines = [f"{filler[:50]}{LINE}{filler[50:]}" for filler in fillers]
    lines += [edited(lines[0], rng.randint(2, 11), rng) for _ in range(40)]
    rng.shuffle(lines)
    return [*dict.fromkeys(lines)]


def test_shared_passages_and_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    lines = make_quotes_and_variants()
    pair_counts = []
    original_compare = long_lines._compared
    monkeypatch.setattr(
        long_lines,
        "_compared",
        lambda *args: pair_counts.append(args[0].count()) or original_compare(*args),
    )
    duplicates_df = long_lines.find_long_line_duplicates(
        create_long_lines_df(spark, lines), 60, 5, materialize
    )
    assert collect_sorted_column(duplicates_df, "node") == [
        n for n, x in enumerate(dedup_lines_brute_force(lines)) if not x
    ]
    assert sum(pair_counts) < len(lines)


def test_finds_near_duplicates_across_families(spark, monkeypatch):
    lines = make_quotes_and_variants()
    original_find_families = line_families.find_families
    batch_sizes = []
    original_compare = long_lines._compared
    monkeypatch.setattr(long_lines, "BATCH_CHARACTERS", 40_000)
    monkeypatch.setattr(
        long_lines,
        "_compared",
        lambda *args: batch_sizes.append(args[0].count()) or original_compare(*args),
    )
    monkeypatch.setattr(
        line_families,
        "find_families",
        lambda *args: original_find_families(*args).withColumn("family", col("node")),
    )
    duplicates_df = long_lines.find_long_line_duplicates(
        create_long_lines_df(spark, lines), 60, 5, materialize
    )
    expected = [n for n, x in enumerate(dedup_lines_brute_force(lines)) if not x]
    assert collect_sorted_column(duplicates_df, "node") == expected != []
    assert max(batch_sizes) < 300


def test_search_pass_shuffles_segments_once_without_lead_column(spark):
    lines_df = create_long_lines_df(spark, [LINE * 2])
    captured_dfs = []
    search_pass = long_lines.SearchPass(
        long_lines._build_length_bands(60, 100, 5), part=1, parts=2
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, shuffle_join_conf):
        long_lines._candidates(
            lines_df, lines_df, search_pass, 5, lambda df: captured_dfs.append(df) or df
        )
        plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate explode") == 2 and "lead" not in plan


def test_sample_corpus_matches_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    deduped_df = queries.documents_without_repeated_lines(spark, corpus_dir)
    texts = collect_texts(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert collect_texts(deduped_df) == dedup_lines_brute_force(texts) != texts
    assert "Python" not in get_physical_plan(deduped_df)


def test_dedup_handles_edge_case_rows(spark):
    long_line = "".join(random.Random(0).choices("abcdefg ", k=200_000))
    many_lines = "\n".join(map(str, range(30_000)))
    blank_lines = "\n".join(" " * length for length in (30, 30, 31))
    cases = [
        (None, LINE, LINE, 1, 0),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, f"\n{LINE}!\n \nyes\nyet\nyes\n", "\n \nyes\nyet\n", 7, 2),
        (3, blank_lines, blank_lines, 3, 0),
        (4, "twice\nyes", "twice", 2, 1),
        (4, "twice\nyes", "twice", 2, 1),
        (4, "same id", "same id", 1, 0),
        (5, "twice", "", 1, 1),
        (6, long_line, long_line, 1, 0),
        (7, f"X{long_line[:-1]}\nend", "end", 2, 1),
        (8, f"{many_lines}\n7", many_lines, 30_001, 1),
    ]
    input_rows = [
        {"doc_id": c[0], "text": c[1], "n_chars": n} for n, c in enumerate(cases)
    ]
    docs_df = table(spark, "documents", input_rows)
    rows = collect_rows(
        dedup_lines(with_passthrough_columns(docs_df, "n_lines")).orderBy(
            col("n_chars")
        )
    )
    assert [(r["text"], r["n_lines"], r["n_lines_removed"]) for r in rows] == [
        c[2:] for c in cases
    ]
    assert passthrough_columns_unchanged(rows)
