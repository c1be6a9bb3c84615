"""DuckDB SQL for the recipient compaction query."""

from voicetally.queries.common_sql import CURRENT_ROWS

RECIPIENTS_COMPACT = f"WITH {CURRENT_ROWS} SELECT * FROM current_rows"
