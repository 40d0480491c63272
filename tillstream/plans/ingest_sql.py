"""DuckDB reference queries for :mod:`tillstream.plans.ingest`."""

from tillstream.plans.shared_sql import (
    DATED_LINES,
    EXPORTED_LINES,
    INVOICE_COLUMNS,
    json_integer,
    json_messages,
    json_number,
    json_text,
    to_utc,
)

_JSON_LINES = f"""(
SELECT partition_no, msg_offset, broker_ts,
       {json_text("invoice_no")} AS invoice_no, {json_text("stock_code")} AS stock_code,
       {json_text("description")} AS description, {json_integer("quantity", booleans=False)} AS quantity,
       {json_text("invoice_date")} AS invoice_date, {json_number("unit_price", booleans=False)} AS unit_price,
       {json_integer("customer_id", booleans=False)} AS customer_id, {json_text("country")} AS country
FROM {json_messages("invoice_json_topic")} WHERE fields IS NOT NULL)"""

INVOICE_CSV_LOAD = f"WITH {EXPORTED_LINES} SELECT * FROM exported"

INVOICE_CSV_REJECTS = f"""
WITH {EXPORTED_LINES}
SELECT file_name, record_no, reason, record_text FROM checked WHERE reason IS NOT NULL"""

INVOICE_JSON_END_TO_END = (
    f"WITH {EXPORTED_LINES} SELECT {INVOICE_COLUMNS} FROM exported"
)

INVOICE_JSON_TOPIC_TO_PARQUET = f"SELECT {INVOICE_COLUMNS} FROM {_JSON_LINES}"

INVOICE_JSON_SAVEPOINT_RESUME = f"""
SELECT partition_no, msg_offset,
       if(2 * epoch_us(broker_ts) <= (SELECT epoch_us(min(broker_ts)) + epoch_us(max(broker_ts))
                                      FROM invoice_json_topic), 1, 2) AS run_no,
       {INVOICE_COLUMNS}
FROM {_JSON_LINES}"""

INVOICE_SQL_USER_FUNCTION = f"SELECT {INVOICE_COLUMNS} FROM invoice_lines"

INVOICE_MULTI_INSERT_STREAM = """
SELECT 'all_lines' AS target, * FROM invoice_lines
UNION ALL SELECT 'returned_lines', * FROM invoice_lines WHERE quantity < 0
UNION ALL SELECT 'guest_lines', * FROM invoice_lines WHERE customer_id IS NULL"""

INVOICE_DAY_COMPLETENESS = f"""
WITH invoice_lines AS {_JSON_LINES}, {DATED_LINES}
SELECT invoice_day, count(*) AS line_count, count(*) FILTER (days_late > 0) AS late_lines,
       coalesce(sum(quantity * unit_price) FILTER (days_late > 0), 0) AS late_amount,
       greatest(max(days_late), 0)::INT AS complete_after_days
FROM (SELECT *, {to_utc("broker_ts")}::DATE - invoice_day AS days_late FROM dated WHERE invoice_day IS NOT NULL)
GROUP BY invoice_day"""

INVOICE_SQL_AGGREGATE_STREAM = f"""
SELECT stock_code, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS net_units,
       count(DISTINCT country) AS countries, min(unit_price) FILTER (unit_price > 0) AS min_price,
       max(unit_price) FILTER (unit_price > 0) AS max_price
FROM {_JSON_LINES} GROUP BY stock_code"""
