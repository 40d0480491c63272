"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules provide reference queries that favour simplicity over scalability, giving the tests independent
expected results. Timestamps are processed as epoch microseconds and returned in UTC.
"""

from __future__ import annotations

_CSV_FIELD = r'"(?:[^"]|"")*"|[^",\r\n]*'
_PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_JSON_STRING = r'"(?:[^"\\]|\\.)*"'
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"

INVOICE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

# CTEs: "checked" holds every CSV record with its rejection reason, if any; "exported" holds the valid invoice lines.
EXPORTED_LINES = f"""
cells AS (
    SELECT *, list_transform(
        list_transform(regexp_extract_all(record_text || ',', '({_CSV_FIELD}),', 1),
                       lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)),
        lambda c: if(c IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, c)) AS c
    FROM (SELECT file_name, record_no,
                 array_to_string(list_transform(regexp_extract_all(hex(raw_record), '..'),
                                                lambda byte: chr(('0x' || byte)::INT)), '') AS record_text
          FROM invoice_csv)
    WHERE record_text NOT IN
        ('', 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country')),
checked AS (
    SELECT *, try_cast(split_part(c[4], '.', 1) AS INT) AS quantity,
           try_cast(split_part(c[7], '.', 1) AS INT) AS customer_id,
           CASE WHEN NOT regexp_full_match(record_text, '(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD})){{7}}') THEN 'bad_shape'
                WHEN c[1] || c[2] || c[4] || c[5] || c[6] || c[8] IS NULL THEN 'missing_cell'
                WHEN NOT regexp_full_match(c[4], '{_PLAIN_DECIMAL}')
                  OR NOT regexp_full_match(c[6], '{_PLAIN_DECIMAL}')
                  OR NOT regexp_full_match(c[7], '{_PLAIN_DECIMAL}') THEN 'bad_number'
                WHEN quantity IS NULL OR c[7] IS NOT NULL AND customer_id IS NULL THEN 'out_of_range'
           END AS reason
    FROM cells),
exported AS (
    SELECT file_name, c[1] AS invoice_no, c[2] AS stock_code, c[3] AS description, quantity,
           c[5] AS invoice_date, try_cast(c[6] AS DOUBLE) AS unit_price, customer_id, c[8] AS country
    FROM checked WHERE reason IS NULL)"""

# CTEs: "dated" adds each line's parsed timestamp (null if invalid or in another format); "sales" filters to sales.
DATED_LINES = f"""
dated AS (
    SELECT *, CASE WHEN regexp_full_match(invoice_date, '{_DATE} {_HOURS_MINUTES}:[0-5][0-9]')
                   THEN try_cast(invoice_date AS TIMESTAMP) END AS sold_at,
           sold_at::DATE AS invoice_day
    FROM invoice_lines),
sales AS (SELECT * FROM dated WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price))"""


def to_utc(column: str) -> str:
    """Return SQL that converts ``column`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def floor_to_interval(micros: str, seconds: int) -> str:
    """Return SQL that floors epoch microseconds to a multiple of ``seconds``."""
    interval_us = seconds * 1_000_000
    return f"({micros} - ({micros} % {interval_us} + {interval_us}) % {interval_us})"


def iso_millis(text_expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp to epoch milliseconds, or null if invalid."""
    offset_expr = f"regexp_extract({text_expr}[20:], '[+-].*')"
    return rf"""
    CASE WHEN regexp_full_match({text_expr},
                  '{_DATE}([T ]{_HOURS_MINUTES}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_HOURS_MINUTES})?)?')
         THEN epoch_ms(try_cast({text_expr}[:19] AS TIMESTAMP))
              + rpad(regexp_extract({text_expr}, '\.([0-9]+)', 1), 3, '0')::INT
              - coalesce(try_cast({offset_expr}[:3] AS INT) * 60 + try_cast({offset_expr}[1] || {offset_expr}[5:] AS INT), 0) * 60000
    END"""


def json_messages(table: str) -> str:
    """Return a subquery that adds ``fields`` to each message: a map of name to type and text, null for non-objects.

    DuckDB accepts NaN, Infinity and trailing commas, so these are explicitly rejected outside string literals.
    """
    return rf"""(
    WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM {table}),
    objects AS (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') AND NOT regexp_matches(
                           regexp_replace(text, '{_JSON_STRING}', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]')
                       THEN text END AS object
        FROM texts),
    last_fields AS (
        SELECT partition_no, msg_offset, e.key AS name,
               arg_max(struct_pack(type := e.type, text := e.value ->> '$'), e.id) AS field
        FROM objects, json_each(object) AS e GROUP BY ALL)
    SELECT objects.*, if(object IS NULL, NULL, map_from_entries(coalesce(entries, []))) AS fields
    FROM objects LEFT JOIN (SELECT partition_no, msg_offset, list((name, field)) AS entries
                            FROM last_fields GROUP BY ALL) USING (partition_no, msg_offset))"""


def json_text(name: str) -> str:
    """Return SQL that extracts a :func:`json_messages` field as text."""
    return f"(fields['{name}'].text)"


def json_integer(name: str, booleans: bool = True) -> str:
    """Return SQL that casts a :func:`json_messages` field to a 32-bit integer, or null if invalid."""
    text_expr = json_text(name)
    return f"""
    CASE fields['{name}'].type
         WHEN 'VARCHAR' THEN if(regexp_full_match({text_expr}, '[+-]?[0-9]+'), try_cast({text_expr} AS INT), NULL)
         WHEN 'BOOLEAN' THEN if({booleans}, ({text_expr} = 'true')::INT, NULL)
         ELSE try_cast(trunc(try_cast({text_expr} AS DOUBLE)) AS INT) END"""


def json_number(name: str, booleans: bool = True) -> str:
    """Return SQL that casts a :func:`json_messages` field to a finite double, or null if invalid."""
    text_expr = json_text(name)
    return f"""
    CASE WHEN fields['{name}'].type = 'BOOLEAN' THEN if({booleans}, ({text_expr} = 'true')::DOUBLE, NULL)
         WHEN regexp_full_match({text_expr}, '{_JSON_NUMBER}') AND isfinite(try_cast({text_expr} AS DOUBLE))
         THEN try_cast({text_expr} AS DOUBLE) END"""


def _build_validation_sql(
    table: str, field_specs: list[tuple[str, str, str | None]]
) -> str:
    """Return a subquery of messages with their typed fields and first validation errors.

    Each field spec is (JSON field name, output column, cast expression or None for text).
    """
    columns = ", ".join(
        f"{cast_expr or json_text(name)} AS {column}"
        for name, column, cast_expr in field_specs
    )
    missing_cases = " ".join(
        f"WHEN NOT map_contains(fields, '{name}') THEN '{name}'"
        for name, _, _ in field_specs
    )
    invalid_cases = " ".join(
        f"WHEN {column} IS NULL THEN '{name}'"
        for name, column, cast_expr in field_specs
        if cast_expr
    )
    return f"""(
    SELECT '{table}' AS source_table, *, {columns},
           CASE {missing_cases} END AS missing, CASE WHEN fields IS NULL THEN NULL {invalid_cases} END AS bad,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                WHEN fields IS NULL THEN 'not_object'
                WHEN missing IS NOT NULL THEN 'missing_field'
                WHEN bad IS NOT NULL THEN 'bad_field' END AS reason
    FROM {json_messages(table)})"""


# Each subquery returns all of a topic's messages with their typed fields and rejection reason (null if valid).
VALIDATED_ACTIVITY = _build_validation_sql(
    "activity_topic",
    [
        ("event_id", "event_id", None),
        ("user_id", "user_id", json_integer("user_id")),
        ("event_type", "event_type", None),
        ("event_time", "event_time", None),
        ("event_time", "event_ts_ms", iso_millis("event_time")),
    ],
)
VALIDATED_VALUES = _build_validation_sql(
    "value_topic",
    [
        ("userId", "user_id", json_integer("userId")),
        ("eventType", "event_type", None),
        ("value", "amount", json_number("value")),
        ("timestamp", "event_time", None),
    ],
)
VALIDATED_RULES = _build_validation_sql(
    "rule_topic", [("blockedUser", "user_id", json_integer("blockedUser"))]
)
