"""Detect licences in documents by sentence matching (German, Manabe and Inoue, 2010).

Each legal sentence is normalised and mapped to the IDs of known licence sentences. The sequence
of IDs is then matched against ordered rules. This module uses only built-in Spark functions and
requires no shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from voicetally.llm.columns import let, large_literal, with_derived_columns
from voicetally.llm.license_rules import (
    CATEGORIES,
    NORMALIZATION_RULES,
    LEGAL_KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from voicetally.llm.words import text_or_empty

# Placeholder ID for a sentence that mentions a licence but matches no pattern.
UNKNOWN = "unknown"

# Terminal punctuation before whitespace (except in "v. 2.0"), or a line without any words.
# A single line break is not a boundary because notices are usually hard-wrapped.
_SENTENCE_END = r"(?<!\b[vV])[.!?](?=\s|$)|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    text: str = "text",
) -> DataFrame:
    """Scan the full text and add `sentence_ids`, `licenses` and `license_category`.

    `licenses` lists distinct licences in order of appearance. The category is the most restrictive
    one matched. Without a match it is `unknown` if legal sentences were found, and `none` otherwise,
    including for null or empty text. Earlier rules take precedence. Duplicate rows are preserved.
    """

    def build_matches(ids: Column) -> Column:
        return struct(ids.alias("ids"), _match_rules(ids, rules).alias("rules"))

    def build_output_columns(matches: Column) -> dict[str, Column]:
        strictest_category = get(
            lit([*CATEGORIES]), array_max(matches["rules"]["strictness"])
        )
        fallback_category = when(size(matches["ids"]) > 0, UNKNOWN).otherwise("none")
        return {
            "sentence_ids": matches["ids"],
            "licenses": array_distinct(matches["rules"]["license"]),
            "license_category": coalesce(strictest_category, fallback_category),
        }

    return with_derived_columns(
        docs,
        let(sentence_ids(text_or_empty(text), sentence_patterns), build_matches),
        build_output_columns,
    )


def normalise(sentence: Column) -> Column:
    """Lowercase the sentence, strip punctuation and articles, and canonicalise its phrasing."""
    sentence = lower(sentence)
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def sentence_ids(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Return the IDs of the text's legal sentences in order. A sentence may match several IDs."""

    def match_sentence(sentence: Column) -> Column:
        patterns = (
            lit(rf"\b(?:{pattern})\b") for pattern in sentence_patterns.values()
        )
        starts = array(*(regexp_instr(sentence, pattern) for pattern in patterns))
        pattern_ids = large_literal([*sentence_patterns], "array<string>")
        matches = arrays_zip(starts.alias("start"), pattern_ids.alias("id"))
        matched_ids = sort_array(F.filter(matches, lambda match: match["start"] > 0))[
            "id"
        ]
        fallback = when(sentence.contains("licens"), array(lit(UNKNOWN))).otherwise(
            array()
        )
        return let(
            matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback)
        )

    legal_sentences = F.filter(
        split(text, _SENTENCE_END),
        lambda sentence: sentence.rlike(LEGAL_KEYWORD_PATTERN),
    )
    ids = flatten(transform(transform(legal_sentences, normalise), match_sentence))
    return when(text.rlike(LEGAL_KEYWORD_PATTERN), ids).otherwise(array())


def _match_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rule for each match. Each rule in turn replaces the IDs it matches with its index."""

    def build_pattern(rule: LicenseRule) -> str:
        tokens = rule.sentences.split()
        return "".join(
            f"(?:<{re.escape(token.rstrip('?'))}>){'?' * token.endswith('?')}"
            for token in tokens
        )

    rule_table = large_literal(
        [
            {
                "pattern": build_pattern(rule),
                "mark": f"[{index}]",
                "license": rule.license,
                "strictness": CATEGORIES.index(rule.category),
            }
            for index, rule in enumerate(rules)
        ],
        "array<struct<pattern: string, mark: string, license: string, strictness: int>>",
    )
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    replaced = aggregate(
        rule_table,
        sequence,
        lambda acc, rule: regexp_replace(acc, rule["pattern"], rule["mark"]),
    )
    marked_sequence = when(size(ids) > 0, replaced).otherwise("")
    rule_indices = regexp_extract_all(marked_sequence, lit(r"\[(\d+)]"))
    return transform(rule_indices, lambda index: rule_table[index.cast("int")])
