"""DuckDB SQL equivalents of the plans in :mod:`tillstream.plans.windows`."""

from tillstream.plans.shared_sql import VALIDATED_ACTIVITY, floor_to_interval, to_utc

_STORED_EVENTS = "(SELECT *, epoch_us(event_ts) AS happened, epoch_us(received_at) AS arrived FROM activity_log)"
_TOPIC_EVENTS = f"(SELECT *, event_ts_ms * 1000 AS happened FROM {VALIDATED_ACTIVITY} WHERE reason IS NULL)"
_BOUNDS = "make_timestamp(ends - 10000000) AS window_start, make_timestamp(ends) AS window_end"


def _classified_cte(events: str, order: str) -> str:
    return f"""
classified AS (
    SELECT *, CASE WHEN ends + 5000000 <= mark THEN 'dropped' WHEN ends <= mark THEN 'late'
                   ELSE 'on_time' END AS lateness_class
    FROM (SELECT *, {floor_to_interval("happened", 10)} + 10000000 AS ends, row_number() OVER earlier AS arrival_no,
                 max(happened) OVER earlier AS latest, latest - 2000000 AS mark
          FROM {events}
          WINDOW earlier AS (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""


def _iso_timestamp_sql(micros: str) -> str:
    return f"replace(strftime(make_timestamp({micros}), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')"


_STORED = _classified_cte(_STORED_EVENTS, "received_at, record_id")

_FIRINGS = """
firings AS (
    SELECT w.ends, 'on_time' AS kind, total_messages, rise.mark - 1000 AS watermark
    FROM (SELECT ends, count(*) AS total_messages FROM classified WHERE lateness_class = 'on_time' GROUP BY ends) w
    ASOF JOIN (SELECT happened - 2000000 AS mark FROM classified WHERE happened > latest) rise
        ON w.ends <= rise.mark
    UNION ALL
    SELECT ends, 'late', count(*) OVER (PARTITION BY ends ORDER BY arrival_no), mark - 1000
    FROM classified WHERE lateness_class != 'dropped' QUALIFY lateness_class = 'late')"""

TUMBLING_WINDOW_COUNTS = f"WITH {_STORED} SELECT {_BOUNDS}, count(*) AS total_messages FROM classified GROUP BY ALL"

LATENESS_CLASSES = f"""
WITH {_STORED}
SELECT record_id, make_timestamp(ends) AS window_end, make_timestamp(mark) AS mark, lateness_class
FROM classified"""

WINDOW_FIRING_LINES = f"""
WITH {_STORED}, {_FIRINGS}
SELECT make_timestamp(ends - 10000000) AS window_start, total_messages, kind,
       concat('window_start=', {_iso_timestamp_sql("ends - 10000000")}, ' window_end=', {_iso_timestamp_sql("ends")},
              ' total_messages=', total_messages,
              ' watermark=', if(watermark < 0, 'MIN_WATERMARK', {_iso_timestamp_sql("watermark")})) AS line
FROM firings"""

ACTIVITY_WINDOW_COUNT_JOB = f"""
WITH {_classified_cte(_TOPIC_EVENTS, "broker_ts, partition_no, msg_offset")}, {_FIRINGS}
SELECT {_BOUNDS}, kind, total_messages, make_timestamp(watermark) AS watermark FROM firings"""

ACTIVITY_WINDOW_COUNT_RESTART = f"""
WITH {_STORED}
SELECT {_BOUNDS}, count(*) AS total_messages,
       count(*) FILTER (2 * arrived > (SELECT min(arrived) + max(arrived) FROM classified)) AS after_restart
FROM classified WHERE lateness_class != 'dropped' GROUP BY ends"""

WATERMARK_PROGRESS = f"""
WITH {_STORED}
SELECT make_timestamp(minute) AS minute_start, count(*) AS arrivals,
       count(*) FILTER (happened < latest) AS out_of_order,
       make_timestamp(max(max(happened)) OVER (ORDER BY minute) - 2001000) AS watermark,
       floor((minute + 60000000 - epoch_us(watermark)) / 1000)::BIGINT AS lag_ms
FROM (SELECT *, {floor_to_interval("arrived", 60)} AS minute FROM classified) GROUP BY minute"""

LATENESS_SETTING_SWEEP = f"""
WITH {_STORED},
judged AS (
    SELECT *, ends <= latest - bound_seconds * 1000000 AS behind,
           ends + lateness_seconds * 1000000 <= latest - bound_seconds * 1000000 AS dropped
    FROM (SELECT *, unnest([0, 5, 30, 300]) AS lateness_seconds
          FROM (SELECT unnest([0, 2, 5, 15, 60]) AS bound_seconds))
    LEFT JOIN classified ON true)
SELECT bound_seconds, lateness_seconds, count(record_id) FILTER (behind IS NOT true) AS on_time_records,
       count(*) FILTER (behind AND NOT dropped) AS late_records, count(*) FILTER (dropped) AS dropped_records,
       count(DISTINCT ends) FILTER (dropped) AS incomplete_windows
FROM judged GROUP BY ALL"""

WINDOW_BACKFILL_MERGE = f"""
WITH {_STORED}
SELECT {_BOUNDS}, count(*) FILTER (lateness_class != 'dropped') AS streamed_messages,
       count(*) FILTER (lateness_class = 'dropped') AS dropped_messages, count(*) AS total_messages,
       CASE dropped_messages WHEN 0 THEN 'none' WHEN total_messages THEN 'inserted' ELSE 'updated' END AS repair
FROM classified GROUP BY ends"""

LATE_EVENT_SIDE_OUTPUT_STREAM = f"""
WITH {_STORED}
SELECT record_id, event_id, user_id, event_type, make_timestamp(happened) AS event_ts,
       make_timestamp(ends) AS window_end, (mark - ends - 5000000) // 1000 AS missed_by_ms
FROM classified WHERE lateness_class = 'dropped'"""

WINDOW_UPDATES_UPSERT_STREAM = f"""
WITH {_STORED}
SELECT {_BOUNDS}, event_type, count(*) AS total_messages, {to_utc("max(received_at)")} AS last_received_at
FROM classified GROUP BY ALL"""

SLIDING_WINDOW_COUNTS_STREAM = f"""
WITH {_STORED}
SELECT make_timestamp(stop - 60000000) AS window_start, make_timestamp(stop) AS window_end, event_type,
       count(*) AS total_messages
FROM (SELECT event_type, ends + unnest(range(6)) * 10000000 AS stop FROM classified) GROUP BY ALL"""
