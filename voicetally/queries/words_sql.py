"""DuckDB SQL for the word statistics queries."""

from voicetally.queries.common_sql import (
    CLEANED_TOKENS,
    CURRENT_ROWS,
    JOINED_ANSWERS,
    KEYWORDS,
    STOP_LISTS,
    word_class_cte,
    kept,
    join_with_spaces,
    tokens,
    words,
)

ANSWERS_WITHOUT_STOP_WORDS = f"""
WITH {STOP_LISTS}
SELECT response_id, question, {join_with_spaces(kept(words("response")))} AS cleaned,
       len({words("response")}) - len({kept(words("response"))}) AS removed,
       {join_with_spaces(KEYWORDS)} AS normalized
FROM responses, stop_lists
"""

TOKEN_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT recipient_id) AS recipients,
       row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank
FROM (SELECT recipient_id, unnest({tokens("response")}) AS word FROM responses) GROUP BY word
"""

WORD_CLASS_COUNTS = f"""
WITH {STOP_LISTS},
uses AS (SELECT unnest({CLEANED_TOKENS}) AS word FROM responses, stop_lists),
{word_class_cte("uses")}
SELECT word_class, word, count(*) AS occurrences,
       row_number() OVER (PARTITION BY word_class ORDER BY count(*) DESC, word) AS word_rank
FROM classed GROUP BY word_class, word
"""

TOP_NOUNS_BY_AGE_AND_AMOUNT = f"""
WITH {STOP_LISTS}, {CURRENT_ROWS},
uses AS (
    SELECT floor(age / 10)::BIGINT * 10 AS age_band,
           floor(usdollar / 100)::BIGINT * 100 AS amount_band,
           recipient_id, unnest({CLEANED_TOKENS}) AS word
    FROM responses JOIN current_rows USING (recipient_id), stop_lists),
{word_class_cte("uses")},
nouns AS (
    SELECT age_band, amount_band, word, count(DISTINCT recipient_id) AS recipients,
           count(*) AS occurrences
    FROM classed WHERE word_class = 'noun' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY age_band, amount_band
                             ORDER BY recipients DESC, occurrences DESC, word) AS word_rank
FROM nouns QUALIFY word_rank <= 20
"""

DISTINCTIVE_WORDS_BY_GENDER = f"""
WITH {STOP_LISTS}, {JOINED_ANSWERS},
counts AS (
    SELECT word, count(*) FILTER (gender = 'female') AS female_count,
           count(*) FILTER (gender = 'male') AS male_count
    FROM (SELECT gender, unnest({KEYWORDS}) AS word FROM joined, stop_lists
          WHERE gender IN ('female', 'male'))
    GROUP BY word)
SELECT *, ((female_count + 1) / (sum(female_count) OVER () + count(*) OVER ()))
          / ((male_count + 1) / (sum(male_count) OVER () + count(*) OVER ())) AS ratio
FROM counts
"""

WORD_TRENDS_BY_YEAR = f"""
WITH {STOP_LISTS},
years AS (SELECT year, count(*) AS total FROM responses GROUP BY year),
shares AS (
    SELECT year, word, count(*) AS answers, count(*) / total AS share
    FROM (SELECT year, unnest(list_distinct({KEYWORDS})) AS word FROM responses, stop_lists)
    JOIN years USING (year) GROUP BY year, word, total)
SELECT this.*, CASE WHEN this.year - 1 IN (SELECT year FROM years)
                    THEN coalesce(earlier.share, 0) END AS previous_share
FROM shares this
LEFT JOIN shares earlier ON earlier.word = this.word AND earlier.year = this.year - 1
"""

SAMPLED_PROFILE_WORD_COUNTS = f"""
WITH {STOP_LISTS},
ids AS (
    SELECT recipient_id, row_number() OVER (ORDER BY recipient_id) % 10 = 1 AS sampled
    FROM responses GROUP BY recipient_id),
counts AS (
    SELECT word, count(*) AS full_count, count(*) FILTER (sampled) AS sample_count
    FROM (SELECT sampled, unnest({CLEANED_TOKENS}) AS word
          FROM responses JOIN ids USING (recipient_id), stop_lists)
    GROUP BY word)
SELECT *, full_count / sum(full_count) OVER () AS full_share,
       sample_count / nullif(sum(sample_count) OVER (), 0) AS sample_share
FROM counts
"""
