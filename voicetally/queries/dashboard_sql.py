"""DuckDB SQL for the dashboard queries."""

from voicetally.queries.common_sql import (
    CLEANED_TOKENS,
    SHOWN_ANSWERS,
    STOP_LISTS,
    word_class_cte,
    utc_month,
)


def _set_key_sql(column: str) -> str:
    return f"list_sort(list_distinct({column})), list_count({column}) < len({column})"


def _filter_predicate_sql(lower_bound: str) -> str:
    return f"""(len(genders) = 0 OR list_contains(genders, gender))
        AND (len(questions) = 0 OR list_contains(questions, question))
        AND (len(campaigns) = 0 OR list_contains(campaigns, campaign))
        AND (usdollar BETWEEN {lower_bound} AND max_amount OR min_amount <= 1 AND max_amount >= top)"""


_SELECTION_KEY = f"""{_set_key_sql("genders")}, {_set_key_sql("questions")}, {_set_key_sql("campaigns")},
    min_amount, max_amount"""

_WORD_COUNT_CTES = f"""{SHOWN_ANSWERS}, {STOP_LISTS},
asked AS (
    SELECT *, min(request_id) OVER (PARTITION BY {_SELECTION_KEY}) AS first_id
    FROM dashboard_requests WHERE kind = 'count'),
texts AS MATERIALIZED (
    SELECT gender, question, campaign, usdollar, max(usdollar) OVER () AS top,
           {CLEANED_TOKENS} AS tokens
    FROM shown, stop_lists),
counts AS (
    SELECT request_id, word, count(*) AS occurrences
    FROM (SELECT request_id, unnest(tokens) AS word
          FROM asked JOIN texts ON {_filter_predicate_sql("min_amount")} WHERE request_id = first_id)
    GROUP BY ALL),
{word_class_cte("counts")},
word_tables AS (
    SELECT request_id, word_class, word, occurrences, row_number() OVER (
        PARTITION BY request_id, word_class ORDER BY occurrences DESC, word) AS word_rank
    FROM classed)"""

DASHBOARD_FILTER_OPTIONS = f"""
WITH {SHOWN_ANSWERS}
SELECT 'gender' AS filter_name, gender AS choice, count(*) AS answers FROM shown GROUP BY gender
UNION ALL SELECT 'question', question, count(*) FROM shown GROUP BY question
UNION ALL SELECT 'campaign', campaign, count(*) FROM shown GROUP BY campaign
"""

DASHBOARD_AMOUNT_SLIDER = f"""
WITH {SHOWN_ANSWERS}
SELECT usdollar, row_number() OVER (ORDER BY usdollar) AS step_no,
       max(usdollar) OVER () AS top_amount
FROM shown GROUP BY usdollar
"""

FILTER_FACET_COUNTS = f"""
WITH {SHOWN_ANSWERS}
SELECT gender, campaign, question, count(*) AS answers, count(DISTINCT recipient_id) AS recipients,
       min(usdollar) AS min_amount, max(usdollar) AS max_amount
FROM shown GROUP BY CUBE (gender, campaign, question) HAVING count(*) > 0
"""

DASHBOARD_SELECTION = f"""
WITH {SHOWN_ANSWERS},
dataset AS (
    SELECT gender, campaign, payment, usdollar, question, count(*) AS size,
           max(usdollar) OVER () AS top
    FROM shown GROUP BY gender, campaign, payment, usdollar, question),
selected AS (
    SELECT request_id, sum(size)::BIGINT AS size, count(*) AS matched
    FROM dashboard_requests JOIN dataset ON {_filter_predicate_sql("min_amount")} GROUP BY request_id),
legacy AS (
    SELECT request_id, sum(size)::BIGINT AS size
    FROM dashboard_requests JOIN dataset ON {_filter_predicate_sql("min_amount - 1")} GROUP BY request_id)
SELECT request_id, coalesce(selected.size, 0) AS answers, coalesce(matched, 0) AS group_count,
       matched IS NULL AS too_narrow, coalesce(legacy.size, 0) AS legacy_answers
FROM dashboard_requests LEFT JOIN selected USING (request_id) LEFT JOIN legacy USING (request_id)
"""

DASHBOARD_SELECTED_GROUPS = f"""
WITH {SHOWN_ANSWERS},
asked AS (
    SELECT * FROM dashboard_requests
    QUALIFY request_id = min(request_id) OVER (PARTITION BY {_SELECTION_KEY})),
dataset AS (
    SELECT gender, campaign, payment, usdollar, question, count(*) AS answers,
           max(usdollar) OVER () AS top
    FROM shown GROUP BY gender, campaign, payment, usdollar, question)
SELECT gender, campaign, payment, usdollar, question, answers,
       count(request_id) AS selections, min(request_id) AS first_request_id
FROM dataset LEFT JOIN asked ON {_filter_predicate_sql("min_amount")} GROUP BY ALL
"""

DASHBOARD_WORD_COUNTS = f"WITH {_WORD_COUNT_CTES} SELECT * FROM word_tables"

DASHBOARD_CACHED_COUNTS = f"""
WITH {_WORD_COUNT_CTES},
totals AS (
    SELECT request_id AS first_id, count(*) AS size,
           sum(occurrences) FILTER (word_class = 'noun') AS noun_uses,
           sum(occurrences) FILTER (word_class = 'verb') AS verb_uses,
           sum(occurrences) FILTER (word_class = 'adjective') AS adjective_uses,
           min(word) FILTER (word_class = 'noun' AND word_rank = 1) AS top_noun
    FROM word_tables GROUP BY request_id)
SELECT request_id,
       1 < row_number() OVER (PARTITION BY first_id, {utc_month("requested_at")}
                              ORDER BY requested_at, request_id) AS hit,
       coalesce(noun_uses, 0)::BIGINT AS nouns, coalesce(verb_uses, 0)::BIGINT AS verbs,
       coalesce(adjective_uses, 0)::BIGINT AS adjectives, coalesce(size, 0) AS distinct_words,
       top_noun
FROM asked LEFT JOIN totals USING (first_id)
"""

LEGACY_CACHE_KEY_AUDIT = f"""
WITH firsts AS (
    SELECT request_id,
           first_value(request_id) OVER (
               PARTITION BY kind, {utc_month("requested_at")}, genders, questions, campaigns,
                            concat(min_amount, max_amount),
                            if(kind = 'cloud', concat(max_words, max_font, random_state), '')
               ORDER BY requested_at, request_id) AS served_by,
           first_value(request_id) OVER (
               PARTITION BY kind, {utc_month("requested_at")}, {_SELECTION_KEY},
                            if(kind = 'cloud', [max_words, max_font, random_state], [])
               ORDER BY requested_at, request_id) AS analysis
    FROM dashboard_requests)
SELECT request.request_id, request.served_by, CASE
    WHEN request.served_by != request.request_id
        THEN if(request.analysis = server.analysis, 'hit', 'wrong_hit')
    ELSE if(request.analysis = request.request_id, 'miss', 'needless_miss') END AS verdict
FROM firsts request JOIN firsts server ON server.request_id = request.served_by
"""
