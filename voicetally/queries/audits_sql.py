"""DuckDB reference SQL for the audit reports on the stored answers."""

from voicetally.queries.common_sql import CURRENT_ROWS

LOADED_SURVEY_IDS = """
SELECT DISTINCT recipient_id || '_' || payment AS survey_id, recipient_id, payment FROM responses
"""

RESPONSE_ID_AUDIT = """
SELECT response_id, count(*) AS row_count, count(DISTINCT responses) AS distinct_rows,
       count(DISTINCT question) AS questions,
       CASE WHEN questions = 1 THEN 'reloaded' WHEN questions = row_count THEN 'shared_text'
            ELSE 'both' END AS cause
FROM responses GROUP BY response_id HAVING count(*) > 1
"""

PAYMENT_GAPS = """
WITH stored AS (
    SELECT recipient_id, max(payment) AS last_payment, list(DISTINCT payment) AS payments
    FROM responses WHERE payment BETWEEN 0 AND 99 GROUP BY recipient_id)
SELECT recipient_id, last_payment, len(payments) AS surveys,
       list_filter(range(last_payment), lambda n: NOT list_contains(payments, n)) AS missing
FROM stored WHERE len(missing) > 0
"""

CAMPAIGN_TRANSFER_SUMMARY = f"""
WITH {CURRENT_ROWS},
transfers AS (
    SELECT recipient_id, min(year) AS year, max(usdollar) AS amount
    FROM responses WHERE payment > 0 GROUP BY recipient_id, payment)
SELECT campaign, year, count(DISTINCT recipient_id) AS recipients, count(*) AS transfers,
       count(*) - count(amount) AS unknown_amounts, coalesce(sum(amount), 0)::BIGINT AS usd_total
FROM transfers LEFT JOIN current_rows USING (recipient_id) GROUP BY campaign, year
"""

AGGREGATE_JOIN_LOSSES = f"""
WITH {CURRENT_ROWS},
fates AS (
    SELECT campaign, recipient_id, CASE
        WHEN c.name IS NULL THEN 'no_recipient'
        WHEN NOT EXISTS (FROM name_genders g WHERE g.name = c.name AND gender IS NOT NULL)
            THEN 'no_gender'
        WHEN usdollar IS NULL THEN 'no_amount'
        WHEN usdollar >= 1000 THEN 'over_cap' ELSE 'shown' END AS fate
    FROM responses LEFT JOIN current_rows c USING (recipient_id))
SELECT campaign, fate, count(*) AS answers, count(DISTINCT recipient_id) AS recipients
FROM fates GROUP BY campaign, fate
"""
