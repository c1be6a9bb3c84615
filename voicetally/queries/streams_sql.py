"""DuckDB SQL for the final state of the streaming jobs."""

from voicetally.queries.common_sql import (
    CLEANED_TOKENS,
    CURRENT_ROWS,
    STOP_LISTS,
    word_class_cte,
)

STREAM_RECIPIENT_UPSERT = f"WITH {CURRENT_ROWS} SELECT * FROM current_rows"

STREAM_WORD_CLASS_COUNTS = f"""
WITH {STOP_LISTS},
uses AS (SELECT year, unnest({CLEANED_TOKENS}) AS word FROM responses, stop_lists),
{word_class_cte("uses")}
SELECT year, word_class, word, count(*) AS occurrences FROM classed GROUP BY ALL
"""
