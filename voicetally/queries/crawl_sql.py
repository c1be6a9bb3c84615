"""DuckDB reference SQL for crawl plans, exports and the page archive."""

from voicetally.queries.common_sql import utc_month

_COMPLETED_IDS = "SELECT recipient_id FROM recipients WHERE completed"

_RANGE_IDS = """ids AS (
    SELECT *, (rid - start_rid) // step AS place
    FROM (SELECT *, unnest(range(start_rid, final_rid, step)) AS rid
          FROM crawl_ranges WHERE step >= 1 AND batch_size >= 1))"""

FRONTIER_BATCH_PLAN = f"""
WITH {_RANGE_IDS}
SELECT range_id, place // batch_size AS batch_no, min(rid) AS first_rid, max(rid) AS last_rid,
       count(*) FILTER (rid NOT IN ({_COMPLETED_IDS})) AS added,
       count(*) FILTER (rid IN ({_COMPLETED_IDS})) AS skipped
FROM ids GROUP BY range_id, batch_no
"""

FRONTIER_GAPS = f"""
WITH {_RANGE_IDS},
missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY range_id ORDER BY rid) AS run FROM ids
    WHERE rid NOT IN ({_COMPLETED_IDS})
      AND rid NOT IN (SELECT rid FROM raw_pages WHERE html IS NOT NULL))
SELECT range_id, min(rid) AS first_rid, max(rid) AS last_rid, count(*) AS ids
FROM missing GROUP BY range_id, run
"""

FETCH_LIST_EXPORT = f"""
SELECT DISTINCT rid, 'https://profiles.example/newsfeed/' || rid AS url
FROM (SELECT unnest(generate_series(start_rid, final_rid, step)) AS rid
      FROM crawl_ranges WHERE step >= 1)
WHERE rid NOT IN ({_COMPLETED_IDS})
"""

COMPLETED_IDS_CSV_EXPORT = f"SELECT DISTINCT recipient_id FROM ({_COMPLETED_IDS})"

PAGE_ARCHIVE_MONTHLY = f"""
SELECT {utc_month("fetched_at")} AS month, rid, fetched_at,
       strlen(html) AS html_bytes, md5(html) AS html_md5
FROM raw_pages WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month, rid ORDER BY fetched_at DESC) = 1
"""
