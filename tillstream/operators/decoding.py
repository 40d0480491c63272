"""Decode JSON topic messages into typed rows, with a rejection reason for invalid messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, timestamp_millis, when

from tillstream.frames import evaluate_once
from tillstream.functions.json_values import (
    parse_coerced_fields,
    may_need_coercion,
    parse_typed_fields,
)
from tillstream.functions.times import parse_iso_millis
from tillstream.schemas import INVOICE_COLUMNS, INVOICE_FIELDS


class JsonField(NamedTuple):
    """Mapping from the payload field ``name`` to ``column``, parsed as string, int, double or iso_millis."""

    name: str
    column: str
    type: str


# The payload fields of each topic, in the order in which validation errors are reported.
ACTIVITY_PAYLOAD = (
    JsonField("event_id", "event_id", "string"),
    JsonField("user_id", "user_id", "int"),
    JsonField("event_type", "event_type", "string"),
    JsonField("event_time", "event_time", "string"),
    JsonField("event_time", "event_ts_ms", "iso_millis"),
)
VALUE_PAYLOAD = (
    JsonField("userId", "user_id", "int"),
    JsonField("eventType", "event_type", "string"),
    JsonField("value", "amount", "double"),
    JsonField("timestamp", "event_time", "string"),
)
RULE_PAYLOAD = (JsonField("blockedUser", "blocked_user", "int"),)
INVOICE_PAYLOAD = tuple(
    JsonField(field.column, field.column, field.type) for field in INVOICE_FIELDS
)


def get_user_column(payload: Sequence[JsonField]) -> str:
    """Return the user ID column of an event or rule: its only integer field, and its expected message key."""
    (column,) = (field.column for field in payload if field.type == "int")
    return column


def decode_tolerant(messages: DataFrame, payload: Sequence[JsonField]) -> DataFrame:
    """Decode messages that contain a JSON object; missing or invalid fields become null."""
    return validate_tolerant(messages, payload).filter("is_object").drop("is_object")


def validate_tolerant(messages: DataFrame, payload: Sequence[JsonField]) -> DataFrame:
    """Decode fields as in :func:`decode_tolerant`, but keep every message and add an ``is_object`` flag."""
    columns = [field.column for field in payload]
    parsed = evaluate_once(
        _parse_payload(messages, payload, strict=False), [*columns, "_is_object"]
    )
    return parsed.select(
        *messages.columns, *columns, col("_is_object").alias("is_object")
    )


def decode_strict(messages: DataFrame, payload: Sequence[JsonField]) -> DataFrame:
    """Decode messages whose fields are all present and convertible, and drop the rest."""
    return (
        _validate_strict(messages, payload)
        .filter(col("reason").isNull())
        .drop("reason", "field_name")
    )


def dead_letters(messages: DataFrame, payload: Sequence[JsonField]) -> DataFrame:
    """Return exactly the messages that :func:`decode_strict` drops, with ``reason`` and ``field_name``.

    The reason is the first failed check, in order: no_value, not_object, missing_field, bad_field.
    """
    validated = _validate_strict(messages, payload)
    return validated.filter(col("reason").isNotNull()).select(
        *messages.columns, "reason", "field_name"
    )


def invoice_lines(messages: DataFrame) -> DataFrame:
    """Decode a JSON invoice topic into invoice lines using :func:`decode_tolerant`."""
    return decode_tolerant(messages, INVOICE_PAYLOAD).select(*INVOICE_COLUMNS)


def activity_events(messages: DataFrame) -> DataFrame:
    """Decode valid activity messages, using the column names of the stored activity log."""
    events = decode_strict(messages, ACTIVITY_PAYLOAD)
    event_ts = timestamp_millis("event_ts_ms").alias("event_ts")
    return events.select(
        *_arrival_columns("record_id"),
        "event_id",
        _as_bigint("user_id"),
        "event_type",
        event_ts,
    )


def decode_value_events(messages: DataFrame) -> DataFrame:
    """Decode valid value messages, using the column names of the stored value log."""
    events = decode_strict(messages, VALUE_PAYLOAD)
    return events.select(
        *_arrival_columns("record_id"),
        _as_bigint("user_id"),
        "event_type",
        "amount",
        "event_time",
    )


def block_rules(messages: DataFrame) -> DataFrame:
    """Decode valid rule messages, using the column names of the stored rule log."""
    return decode_strict(messages, RULE_PAYLOAD).select(
        *_arrival_columns("rule_id"), _as_bigint("blocked_user")
    )


def _arrival_columns(id_column: str) -> list[Column]:
    return [
        col("broker_ts").alias("received_at"),
        col("partition_no"),
        col("msg_offset").alias(id_column),
    ]


def _as_bigint(column: str) -> Column:
    return col(column).cast("bigint").alias(column)


def _parse_payload(
    messages: DataFrame, payload: Sequence[JsonField], strict: bool
) -> DataFrame:
    """Add the payload's columns, ``_is_object`` and, if ``strict``, the first ``_missing`` field."""
    types = {
        field.name: "string" if field.type == "iso_millis" else field.type
        for field in payload
    }
    value = col("msg_value")
    typed = col("_typed")
    coerced = col("_converted")
    fallback_conditions = [
        typed.isNull(),
        *(may_need_coercion(typed[name], dtype) for name, dtype in types.items()),
    ]
    if strict:
        # Only the fallback parser distinguishes a missing field from a JSON null.
        fallback_conditions += [typed[name].isNull() for name in types]

    def resolve_field(name: str) -> Column:
        return when(coerced.isNull(), typed[name]).otherwise(coerced["fields"][name])

    timestamp_columns = [
        field.column for field in payload if field.type == "iso_millis"
    ]
    return (
        messages.withColumn("_typed", parse_typed_fields(value, types))
        .withColumn(
            "_converted",
            when(
                reduce(or_, fallback_conditions),
                parse_coerced_fields(value, types, booleans=strict),
            ),
        )
        .withColumns({field.column: resolve_field(field.name) for field in payload})
        .withColumns(
            {column: parse_iso_millis(col(column)) for column in timestamp_columns}
        )
        .withColumns(
            {
                "_is_object": typed.isNotNull() | coerced.isNotNull(),
                "_missing": coerced["first_missing"],
            }
        )
        .drop("_typed", "_converted")
    )


def _validate_strict(messages: DataFrame, payload: Sequence[JsonField]) -> DataFrame:
    invalid_fields = [
        when(col(field.column).isNull(), field.name)
        for field in payload
        if field.type != "string"
    ]
    reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "no_value")
        .when(~col("_is_object"), "not_object")
        .when(col("_missing").isNotNull(), "missing_field")
        .when(col("field_name").isNotNull(), "bad_field")
    )
    return evaluate_once(
        _parse_payload(messages, payload, strict=True)
        .withColumn(
            "field_name", when(col("_is_object"), coalesce("_missing", *invalid_fields))
        )
        .withColumn("reason", reason)
        .drop("_missing", "_is_object"),
        [*(field.column for field in payload), "reason", "field_name"],
    )
