"""Schemas for the shop's topic messages, invoice lines, events and rules."""

from __future__ import annotations

from typing import NamedTuple


class InvoiceField(NamedTuple):
    """An invoice line field: its column name, source name (CSV header and Avro field) and data type."""

    column: str
    title: str
    type: str
    optional: bool = False


# Field order matches the CSV columns and the Avro record.
INVOICE_FIELDS = (
    InvoiceField("invoice_no", "InvoiceNo", "string"),
    InvoiceField("stock_code", "StockCode", "string"),
    InvoiceField("description", "Description", "string", optional=True),
    InvoiceField("quantity", "Quantity", "int"),
    InvoiceField("invoice_date", "InvoiceDate", "string"),
    InvoiceField("unit_price", "UnitPrice", "double"),
    InvoiceField("customer_id", "CustomerID", "int", optional=True),
    InvoiceField("country", "Country", "string"),
)
INVOICE_COLUMNS = tuple(field.column for field in INVOICE_FIELDS)
INVOICE_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in INVOICE_FIELDS)

STORED_INVOICE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
    "unit_price double, customer_id bigint, country string"
)
EXPORT_RECORD_SCHEMA = "file_name string, record_no bigint, raw_record binary"
MESSAGE_SCHEMA = (
    "msg_offset bigint, partition_no int, topic string, broker_ts timestamp, ts_type int, "
    "msg_key binary, msg_value binary"
)
ACTIVITY_SCHEMA = (
    "record_id bigint, received_at timestamp, event_id string, user_id bigint, event_type string, "
    "event_ts timestamp"
)
VALUE_EVENT_SCHEMA = (
    "record_id bigint, received_at timestamp, user_id bigint, event_type string, amount double, "
    "event_time string"
)
RULE_SCHEMA = "rule_id bigint, received_at timestamp, blocked_user bigint"
SITE_EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
