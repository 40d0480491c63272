"""Serialize typed rows as keyed messages for a topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tillstream.functions.avro import avro_payload
from tillstream.functions.json_values import json_payload
from tillstream.functions.times import format_iso_timestamp
from tillstream.schemas import INVOICE_COLUMNS, INVOICE_FIELDS

INVOICE_FORMATS = ("avro", "json")


def build_invoice_messages(lines: DataFrame, payload_format: str) -> DataFrame:
    """Serialize invoice lines as Avro or JSON, keyed by customer id or, for guests, invoice number."""
    match payload_format:
        case "avro":
            value = avro_payload(INVOICE_FIELDS)
        case "json":
            value = json_payload(**{column: col(column) for column in INVOICE_COLUMNS})
        case _:
            raise ValueError(
                f"The payload format must be one of {INVOICE_FORMATS}, not {payload_format!r}."
            )
    return lines.select(
        _message_key(coalesce(col("customer_id").cast("string"), "invoice_no")),
        value.alias("msg_value"),
    )


def activity_messages(events: DataFrame) -> DataFrame:
    """Serialize stored user events as JSON messages keyed by user, in arrival order."""
    value = json_payload(
        event_id=col("event_id"),
        user_id=col("user_id"),
        event_type=col("event_type"),
        event_time=format_iso_timestamp("event_ts"),
    )
    return _build_replay_messages(events, "record_id", "user_id", value)


def value_messages(events: DataFrame) -> DataFrame:
    """Serialize stored value events as JSON messages keyed by user, in arrival order."""
    value = json_payload(
        userId=col("user_id"),
        eventType=col("event_type"),
        value=col("amount"),
        timestamp=col("event_time"),
    )
    return _build_replay_messages(events, "record_id", "user_id", value)


def rule_messages(rules: DataFrame) -> DataFrame:
    """Serialize stored blocking rules as JSON messages keyed by user, in arrival order."""
    return _build_replay_messages(
        rules, "rule_id", "blocked_user", json_payload(blockedUser=col("blocked_user"))
    )


def select_archived_messages(
    archive: DataFrame,
    source_table: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Select one topic's archived messages in arrival order, keeping their original partition numbers.

    Only the requested date range (inclusive) is read.
    """
    messages = archive.filter(col("source_table") == source_table)
    if start_date:
        messages = messages.filter(col("broker_date") >= start_date)
    if end_date:
        messages = messages.filter(col("broker_date") <= end_date)
    sorted_messages = messages.orderBy("broker_ts", "partition_no", "msg_offset")
    return sorted_messages.select("msg_key", "msg_value", "broker_ts", "partition_no")


def _message_key(value: Column) -> Column:
    return value.cast("string").cast("binary").alias("msg_key")


def _build_replay_messages(
    df: DataFrame, id_column: str, user_column: str, value: Column
) -> DataFrame:
    return df.orderBy("received_at", id_column).select(
        _message_key(col(user_column)),
        value.alias("msg_value"),
        col("received_at").alias("broker_ts"),
        col(id_column).alias("source_id"),
    )
