"""DuckDB SQL equivalents of the plans in :mod:`tillstream.plans.user_stats`."""

from tillstream.plans.shared_sql import (
    VALIDATED_RULES,
    VALIDATED_VALUES,
    floor_to_interval,
    iso_millis,
    to_utc,
)

_STORED = """
seen AS (SELECT *, epoch_us(received_at) AS clock FROM value_log),
rules AS (SELECT rule_id, blocked_user AS user_id, epoch_us(received_at) AS clock FROM rule_log)"""

_TOPICS = f"""
seen AS (
    SELECT row_number() OVER (ORDER BY partition_no, msg_offset) AS record_id, epoch_us(broker_ts) AS clock,
           user_id, event_type, amount, event_time
    FROM {VALIDATED_VALUES} WHERE reason IS NULL),
rules AS (SELECT user_id, epoch_us(broker_ts) AS clock FROM {VALIDATED_RULES} WHERE reason IS NULL)"""

_MARKED = """
blocks AS (SELECT user_id, min(clock) AS since, count(*) AS rule_count FROM rules GROUP BY user_id),
marked AS (SELECT *, coalesce(since < clock, false) AS is_blocked FROM seen LEFT JOIN blocks USING (user_id))"""

_TOTALS = """
totals AS (
    SELECT e.record_id, e.user_id, e.clock, count(*) AS values_count, sum(v.amount) AS current_sum
    FROM seen e JOIN seen v
      ON v.user_id = e.user_id AND v.clock > e.clock - 10000000 AND v.clock <= e.clock
         AND (v.clock < e.clock OR v.record_id <= e.record_id)
    GROUP BY ALL)"""

# Track each user's report timer recursively across events. The timer keeps its phase unless a tick falls
# between the previous value's expiry and the next event.
_TICKS = f"""
numbered AS (SELECT user_id, clock, row_number() OVER (PARTITION BY user_id ORDER BY clock) AS n FROM seen),
timers(user_id, n, clock, phase) AS (
    SELECT user_id, n, clock, {floor_to_interval("clock", 1)} + 5000000 FROM numbered WHERE n = 1
    UNION ALL
    SELECT e.user_id, e.n, e.clock,
           if(phase + {floor_to_interval("(t.clock + 14999999 - phase)", 5)} >= e.clock,
              phase, {floor_to_interval("e.clock", 1)} + 5000000)
    FROM timers t JOIN numbered e ON e.user_id = t.user_id AND e.n = t.n + 1),
beats AS (
    SELECT DISTINCT user_id, greatest(phase, phase + {floor_to_interval("(clock - phase)", 5)} + step * 5000000) AS due
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM timers)),
ticks AS (
    SELECT t.user_id, make_timestamp(due) AS tick_at, count(*) AS values_count, sum(amount) AS current_sum
    FROM beats t JOIN marked v ON v.user_id = t.user_id AND v.clock <= due AND due < v.clock + 10000000
    WHERE since IS NULL OR due < since GROUP BY ALL)"""

TTL_RUNNING_STATS = f"WITH {_STORED}, {_TOTALS} SELECT * EXCLUDE (clock) FROM totals"

TTL_STATS_BY_EVENT_TIME = f"""
WITH seen AS (SELECT *, 1000 * ({iso_millis("event_time")}) AS clock FROM value_log), {_TOTALS}
SELECT record_id, user_id, make_timestamp(clock) AS event_ts, values_count, current_sum FROM totals"""

BLOCKED_EVENT_SPLIT = f"""
WITH {_STORED}, {_MARKED}
SELECT record_id, user_id, amount, is_blocked, if(is_blocked, make_timestamp(since), NULL) AS blocked_since
FROM marked"""

BLOCK_IMPACT_REPORT = f"""
WITH {_STORED}, {_MARKED}
SELECT user_id AS blocked_user, make_timestamp(since) AS blocked_since, rule_count,
       count(*) FILTER (clock <= since) AS accepted_events,
       count(*) FILTER (since - clock BETWEEN 0 AND 9999999) AS discarded_values,
       coalesce(sum(amount) FILTER (since - clock BETWEEN 0 AND 9999999), 0) AS discarded_amount,
       count(*) FILTER (clock > since) AS ignored_events,
       coalesce(sum(amount) FILTER (clock > since), 0) AS ignored_amount
FROM blocks LEFT JOIN seen USING (user_id) GROUP BY ALL"""

USER_STATE_SNAPSHOT = f"""
WITH {_STORED}, {_MARKED}
SELECT make_timestamp(taken) AS snapshot_at, user_id, count(*) AS values_count, sum(amount) AS current_sum,
       make_timestamp(min(clock) + 10000000) AS next_expiry
FROM (SELECT *, {floor_to_interval("(clock + 59999999)", 60)} AS taken FROM marked)
WHERE taken < clock + 10000000 AND (since IS NULL OR taken < since) GROUP BY ALL"""

USER_STATS_TICKS = f"""
WITH RECURSIVE {_STORED}, {_MARKED}, {_TICKS}
SELECT *, printf('userId=%d valuesCount=%d currentSum=%.2f', user_id, values_count, current_sum) AS line
FROM ticks"""

USER_STATS_CONSOLE_LINES = f"""
WITH {_STORED}, {_MARKED}, {_TOTALS}
SELECT if(is_blocked, 'ignored_event', 'event') AS kind, record_id AS source_id,
       printf('%s userId=%d eventType=%s value=%.2f %s timestamp=%s',
              kind, user_id, coalesce(event_type, 'None'), amount,
              if(is_blocked, 'reason=blocked', printf('valuesCount=%d currentSum=%.2f', values_count, current_sum)),
              coalesce(event_time, 'None')) AS line
FROM marked JOIN totals USING (record_id, user_id)
UNION ALL SELECT 'rule', rule_id, printf('rule blockedUser=%d action=blocked_forever', user_id) FROM rules"""

USER_STATS_BLOCKING_JOB = f"""
WITH RECURSIVE {_TOPICS}, {_MARKED}, {_TOTALS}, {_TICKS}
SELECT if(is_blocked, 'ignored_event', 'event') AS kind, user_id, make_timestamp(clock) AS emitted_at,
       event_type, amount, event_time, if(is_blocked, NULL, values_count) AS values_count,
       if(is_blocked, NULL, current_sum) AS current_sum
FROM marked JOIN totals USING (record_id, user_id, clock)
UNION ALL BY NAME SELECT 'rule' AS kind, user_id, make_timestamp(clock) AS emitted_at FROM rules
UNION ALL BY NAME SELECT 'tick' AS kind, user_id, tick_at AS emitted_at, values_count, current_sum FROM ticks"""

USER_STATS_BLOCKING_RESTART = f"""
WITH {_STORED}, {_MARKED}, {_TOTALS}
SELECT record_id, user_id, if(2 * clock <= (SELECT min(clock) + max(clock) FROM seen), 1, 2) AS run_no,
       if(is_blocked, 'ignored_event', 'event') AS kind, if(is_blocked, NULL, values_count) AS values_count,
       if(is_blocked, NULL, current_sum) AS current_sum
FROM marked JOIN totals USING (record_id, user_id, clock)"""

BLOCKED_USER_REGISTRY_STREAM = f"""
SELECT user_id AS blocked_user, {to_utc("min(broker_ts)")} AS blocked_since, {to_utc("max(broker_ts)")} AS last_rule_at,
       count(*) AS rule_count
FROM {VALIDATED_RULES} WHERE reason IS NULL GROUP BY user_id"""

BLOCKED_USER_PURGE = f"""
SELECT user_id, count(*) AS event_count, sum(amount) AS total_amount,
       {to_utc("max(received_at)")} AS last_received_at
FROM value_log WHERE user_id NOT IN (SELECT blocked_user FROM rule_log) GROUP BY user_id"""

THRESHOLD_BLOCK_RULES_STREAM = f"""
WITH {_STORED}, {_TOTALS}
SELECT user_id AS blocked_user, record_id, make_timestamp(clock) AS breached_at, values_count, current_sum
FROM totals WHERE round(current_sum, 4) > 500
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY clock, record_id) = 1"""

UNBLOCKED_WINDOW_TOTALS_STREAM = f"""
WITH {_STORED}, {_MARKED}
SELECT make_timestamp({floor_to_interval("clock", 60)}) AS minute_start, event_type,
       count(*) FILTER (NOT is_blocked) AS accepted_events,
       count(DISTINCT user_id) FILTER (NOT is_blocked) AS accepted_users,
       coalesce(sum(amount) FILTER (NOT is_blocked), 0) AS accepted_amount,
       count(*) FILTER (is_blocked) AS ignored_events
FROM marked GROUP BY ALL"""

USER_STATE_SIZE_PROFILE = f"""
WITH {_STORED}, {_MARKED},
held AS (SELECT clock, least(clock + 10000000, since) AS until FROM marked WHERE clock < until),
changes AS (SELECT clock AS instant, 1 AS step FROM held UNION ALL SELECT until, -1 FROM held),
minutes AS (
    SELECT {floor_to_interval("instant", 60)} AS minute, count(*) FILTER (step > 0) AS added,
           count(*) FILTER (step < 0) AS removed
    FROM changes GROUP BY ALL),
sizes AS (
    SELECT {floor_to_interval("instant", 60)} AS minute, sum(step) OVER (ORDER BY instant) AS size
    FROM (SELECT * FROM changes UNION ALL SELECT minute, 0 FROM minutes))
SELECT make_timestamp(minute) AS minute_start, added, removed, max(size)::BIGINT AS peak_values
FROM minutes JOIN sizes USING (minute) GROUP BY ALL"""

THRESHOLD_LIMIT_SWEEP = f"""
WITH {_STORED}, {_MARKED}, {_TOTALS},
verdicts AS (
    SELECT sum_limit, user_id, since, bool_or(round(current_sum, 4) > sum_limit) AS flagged
    FROM (SELECT *, unnest([50, 100, 250, 500, 1000, 2500])::DOUBLE AS sum_limit
          FROM marked JOIN totals USING (record_id, user_id, clock) WHERE NOT is_blocked)
    GROUP BY ALL)
SELECT sum_limit, count(*) FILTER (flagged) AS flagged_users, count(since) FILTER (flagged) AS caught_users,
       count(since) FILTER (NOT flagged) AS missed_users
FROM verdicts GROUP BY ALL"""
