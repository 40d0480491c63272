"""DuckDB reference queries for :mod:`tillstream.plans.activity`."""

from tillstream.plans.shared_sql import floor_to_interval, to_utc

_TIMED = f"""
timed AS (SELECT *, epoch_us(event_ts) AS happened, {floor_to_interval("happened", 60)} AS minute FROM activity_log)"""

ACTIVITY_DEDUP_STREAM = f"""
SELECT record_id, {to_utc("received_at")} AS received_at, event_id, user_id, event_type, {to_utc("event_ts")} AS event_ts
FROM activity_log
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY received_at, record_id) = 1"""

ACTIVITY_SESSIONS_STREAM = f"""
WITH {_TIMED},
gaps AS (
    SELECT *, happened - lag(happened) OVER (PARTITION BY user_id ORDER BY happened) AS gap FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY user_id ORDER BY happened) AS session_no
    FROM gaps)
SELECT user_id, make_timestamp(min(happened)) AS session_start, make_timestamp(max(happened)) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session_no"""

CHECKOUT_PURCHASE_MATCH_STREAM = f"""
WITH {_TIMED}
SELECT c.record_id AS checkout_record_id, c.user_id, make_timestamp(c.happened) AS checkout_ts,
       p.record_id AS purchase_record_id, make_timestamp(p.happened) AS purchase_ts
FROM timed c LEFT JOIN (SELECT * FROM timed WHERE event_type = 'purchase') p
  ON p.user_id = c.user_id AND p.happened BETWEEN c.happened AND c.happened + 600000000
WHERE c.event_type = 'checkout_start'
QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY p.happened, p.record_id) = 1"""

PURCHASE_FUNNEL = f"""
WITH RECURSIVE {_TIMED},
steps(step_no, event_type) AS (
    VALUES (1, 'view_product'), (2, 'add_to_cart'), (3, 'checkout_start'), (4, 'purchase')),
reached(step_no, user_id, happened, since) AS (
    SELECT 1, user_id, min(happened), NULL::BIGINT FROM timed WHERE event_type = 'view_product' GROUP BY user_id
    UNION ALL
    SELECT s.step_no, r.user_id, min(e.happened), r.happened
    FROM reached r JOIN steps s ON s.step_no = r.step_no + 1
    JOIN timed e ON e.user_id = r.user_id AND e.event_type = s.event_type AND e.happened > r.happened
    GROUP BY s.step_no, r.user_id, r.happened)
SELECT step_no, event_type, count(user_id) AS users, avg(happened - since) / 1e6 AS mean_seconds
FROM steps LEFT JOIN reached USING (step_no) GROUP BY ALL"""

WINDOW_TOP_USERS = f"""
WITH {_TIMED}
SELECT make_timestamp(minute) AS minute_start,
       row_number() OVER (PARTITION BY minute ORDER BY count(*) DESC, user_id)::INT AS place, user_id,
       count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY minute) AS share
FROM timed GROUP BY minute, user_id QUALIFY place <= 3"""

WINDOW_VOLUME_ANOMALIES = f"""
WITH {_TIMED},
calendar AS (SELECT unnest(generate_series(min(minute), max(minute), 60000000)) AS minute FROM timed),
counts AS (SELECT minute, count(record_id) AS n FROM calendar LEFT JOIN timed USING (minute) GROUP BY minute),
baselines AS (
    SELECT *, count(*) OVER earlier AS minutes, sum(n) OVER earlier AS total, sum(n * n) OVER earlier AS squares,
           stddev_pop(n) OVER earlier AS baseline_sd
    FROM counts WINDOW earlier AS (ORDER BY minute ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT make_timestamp(minute) AS minute_start, n AS total_messages, total / 30 AS baseline_mean, baseline_sd,
       CASE WHEN (30 * n - total) * (30 * n - total) <= 9 * (30 * squares - total * total) THEN 'normal'
            WHEN 30 * n > total THEN 'high' ELSE 'low' END AS verdict
FROM baselines WHERE minutes = 30 AND total > 0"""

EVENT_VALUE_ROLLUP = """
SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, event_type, count(*) AS total_messages,
       count(DISTINCT user_id) AS users, sum(value) FILTER (isfinite(value)) AS value_sum
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM events WHERE ts IS NOT NULL) GROUP BY ALL"""
