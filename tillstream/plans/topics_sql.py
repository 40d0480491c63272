"""DuckDB SQL equivalents of the plans in :mod:`tillstream.plans.topics`."""

from tillstream.plans.shared_sql import (
    VALIDATED_ACTIVITY,
    VALIDATED_RULES,
    VALIDATED_VALUES,
    json_messages,
    to_utc,
)

_JSON_TOPICS = ("invoice_json_topic", "activity_topic", "value_topic", "rule_topic")
_ALL_MESSAGES = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, * FROM {table}"
    for table in ("invoice_avro_topic", *_JSON_TOPICS)
)
_ALL_FIELDS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, broker_ts, unnest(map_entries(fields)) AS f FROM {json_messages(table)}"
    for table in _JSON_TOPICS
)
_ALL_JUDGED = " UNION ALL BY NAME ".join(
    (VALIDATED_ACTIVITY, VALIDATED_VALUES, VALIDATED_RULES)
)

ACTIVITY_DECODE = f"""
SELECT partition_no, msg_offset, event_id, user_id, event_type, event_time, event_ts_ms
FROM {VALIDATED_ACTIVITY} WHERE reason IS NULL"""

VALUE_EVENT_DECODE = f"""
SELECT partition_no, msg_offset, {to_utc("broker_ts")} AS broker_ts, user_id, event_type, amount, event_time
FROM {VALIDATED_VALUES} WHERE reason IS NULL"""

RULE_DECODE = f"""
SELECT partition_no, msg_offset, {to_utc("broker_ts")} AS broker_ts, user_id AS blocked_user
FROM {VALIDATED_RULES} WHERE reason IS NULL"""

TOPIC_RAW_ARCHIVE_STREAM = f"""
SELECT source_table, partition_no, msg_offset, {to_utc("broker_ts")} AS broker_ts,
       {to_utc("broker_ts")}::DATE AS broker_date, hex(msg_key) AS key_hex, sha256(msg_value) AS value_sha256
FROM ({_ALL_MESSAGES})"""

TOPIC_LATEST_PER_KEY_STREAM = f"""
SELECT hex(msg_key) AS key_hex, hex(msg_value) AS value_hex, {to_utc("broker_ts")} AS broker_ts,
       partition_no, msg_offset
FROM value_topic WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY broker_ts DESC, partition_no DESC, msg_offset DESC) = 1
    AND msg_value IS NOT NULL"""

TOPIC_DEAD_LETTERS = f"""
SELECT source_table, partition_no, msg_offset, reason, coalesce(missing, bad) AS field_name
FROM ({_ALL_JUDGED}) WHERE reason IS NOT NULL"""

TOPIC_OFFSET_AUDIT = f"""
SELECT source_table, partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (msg_value IS NULL) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, msg_offset - 1 - lag(msg_offset) OVER by_offset AS gap FROM ({_ALL_MESSAGES})
      WINDOW by_offset AS (PARTITION BY source_table, partition_no ORDER BY msg_offset))
GROUP BY ALL"""

TOPIC_KEY_MISMATCHES = f"""
SELECT source_table, partition_no, msg_offset, hex(msg_key) AS key_hex, user_id::VARCHAR AS expected_key
FROM ({_ALL_JUDGED}) WHERE reason IS NULL AND msg_key IS DISTINCT FROM encode(user_id::VARCHAR)"""

TOPIC_JSON_FIELD_DRIFT = f"""
SELECT source_table, f.key AS field_name,
       CASE WHEN f.value.type = 'VARCHAR' THEN 'string'
            WHEN f.value.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.value.type) END AS json_type,
       count(*) AS messages, {to_utc("min(broker_ts)")} AS first_seen, {to_utc("max(broker_ts)")} AS last_seen
FROM ({_ALL_FIELDS}) GROUP BY ALL"""

PARTITION_DISORDER_REPORT = f"""
SELECT partition_no, count(*) AS event_count, count(*) FILTER (behind > 0) AS out_of_order,
       count(*) FILTER (behind > 2000) AS beyond_bound, max(behind) AS max_behind_ms,
       max(max(event_ts_ms)) OVER () - max(event_ts_ms) AS trails_by_ms
FROM (SELECT *, max(event_ts_ms) OVER (PARTITION BY partition_no ORDER BY msg_offset) - event_ts_ms AS behind
      FROM ({ACTIVITY_DECODE}))
GROUP BY partition_no"""

TOPIC_RESEND_REPORT = f"""
SELECT source_table, count(*) AS payloads, count(*) FILTER (copies > 1) AS resent_payloads,
       sum(copies - 1)::BIGINT AS surplus_messages, max(wait) // 1000 AS longest_wait_ms
FROM (SELECT source_table, count(*) AS copies, epoch_us(max(broker_ts)) - epoch_us(min(broker_ts)) AS wait
      FROM ({_ALL_MESSAGES}) WHERE octet_length(msg_value) > 0 GROUP BY source_table, msg_value)
GROUP BY source_table"""
