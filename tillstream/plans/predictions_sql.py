"""DuckDB reference queries for the ground truth (not the model estimates) in :mod:`tillstream.plans.predictions`."""

from tillstream.plans.shared_sql import DATED_LINES

LABELLED_HOLDOUT_EVENTS = """
WITH timed AS (SELECT *, epoch_us(event_ts) AS t FROM activity_log)
SELECT record_id, user_id, count(*) FILTER (event_type = 'purchase') OVER next_minutes > 0 AS label FROM timed
WINDOW next_minutes AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 300000000 FOLLOWING)
QUALIFY 10 * t > 3 * min(t) OVER () + 7 * max(t) OVER () AND t <= max(t) OVER () - 300000000"""

LABELLED_USERS = """
SELECT user_id, since IS NOT NULL AS was_blocked,
       count(*) FILTER (since IS NULL OR received_at <= since) AS usable_events
FROM value_log LEFT JOIN (SELECT blocked_user AS user_id, min(received_at) AS since FROM rule_log GROUP BY ALL)
USING (user_id) GROUP BY ALL"""

PURCHASES_WITH_HOLD_OUT = f"""
WITH {DATED_LINES}
SELECT customer_id, stock_code, max(invoice_day) OVER () - invoice_day < 60 AS is_held_out FROM dated
WHERE quantity > 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_day IS NOT NULL"""
