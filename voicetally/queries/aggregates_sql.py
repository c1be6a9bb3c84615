"""DuckDB reference SQL for the derived tables."""

from voicetally.queries.common_sql import (
    CLEANED_TOKENS,
    JOINED_ANSWERS,
    STOP_LISTS,
    kept,
    join_with_spaces,
    words,
)

_GROUP_COLUMNS = "gender, campaign, payment, usdollar, question"

AGGREGATE_REBUILD_LEGACY = f"""
WITH {JOINED_ANSWERS}, {STOP_LISTS},
glued AS (
    SELECT {_GROUP_COLUMNS}, string_agg(response, ',' ORDER BY response) AS text, count(*) AS answers
    FROM joined GROUP BY ALL),
cleaned AS (SELECT glued.*, {kept(words("text"))} AS left_over FROM glued, stop_lists)
SELECT {_GROUP_COLUMNS}, {join_with_spaces("left_over")} AS agg_response, answers, len(left_over) AS words
FROM cleaned
"""

ANSWERS_ENRICHED = f"WITH {JOINED_ANSWERS} SELECT * FROM joined"

GROUP_WORD_INDEX = f"""
WITH {JOINED_ANSWERS}, {STOP_LISTS},
uses AS (
    SELECT {_GROUP_COLUMNS}, answer_no, unnest({CLEANED_TOKENS}) AS word
    FROM (SELECT *, row_number() OVER () AS answer_no FROM joined), stop_lists)
SELECT {_GROUP_COLUMNS}, word, count(*) AS occurrences, count(DISTINCT answer_no) AS answers
FROM uses GROUP BY ALL
"""
