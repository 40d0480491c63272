"""Log line formatting for the window and user-statistics jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_string,
    lit,
    lpad,
    rint,
    unix_micros,
    when,
)

from tillstream.functions.times import format_iso_timestamp

# Log line templates, and placeholders for null strings and pre-epoch watermarks.
FIRING_LINE_TEMPLATE = "window_start={} window_end={} total_messages={} watermark={}"
EVENT_LINE_TEMPLATE = (
    "event userId={} eventType={} value={} valuesCount={} currentSum={} timestamp={}"
)
IGNORED_LINE_TEMPLATE = (
    "ignored_event userId={} eventType={} value={} reason=blocked timestamp={}"
)
RULE_LINE_TEMPLATE = "rule blockedUser={} action=blocked_forever"
TICK_LINE_TEMPLATE = "userId={} valuesCount={} currentSum={}"
NULL_TEXT = "None"
NO_WATERMARK = "MIN_WATERMARK"


def format_firing_line() -> Column:
    """Format a window firing log line from window_start, window_end, total_messages and watermark."""
    watermark = when(
        unix_micros("watermark") >= 0, format_iso_timestamp("watermark")
    ).otherwise(NO_WATERMARK)
    return _fill_template(
        FIRING_LINE_TEMPLATE,
        format_iso_timestamp("window_start"),
        format_iso_timestamp("window_end"),
        col("total_messages"),
        watermark,
    )


def format_tick_line() -> Column:
    """Format a periodic report log line from user_id, values_count and current_sum."""
    return _fill_template(
        TICK_LINE_TEMPLATE,
        col("user_id"),
        col("values_count"),
        format_two_decimals(col("current_sum")),
    )


def format_user_stats_line() -> Column:
    """Format a user-statistics row using the template for its ``kind``."""
    kind, user_id = col("kind"), col("user_id")
    event_cols = (
        user_id,
        coalesce("event_type", lit(NULL_TEXT)),
        format_two_decimals(col("amount")),
    )
    total_cols = (col("values_count"), format_two_decimals(col("current_sum")))
    event_time = coalesce("event_time", lit(NULL_TEXT))
    return (
        when(
            kind == "event",
            _fill_template(EVENT_LINE_TEMPLATE, *event_cols, *total_cols, event_time),
        )
        .when(
            kind == "ignored_event",
            _fill_template(IGNORED_LINE_TEMPLATE, *event_cols, event_time),
        )
        .when(kind == "rule", _fill_template(RULE_LINE_TEMPLATE, user_id))
        .otherwise(_fill_template(TICK_LINE_TEMPLATE, user_id, *total_cols))
    )


def format_two_decimals(number: Column) -> Column:
    """Format a double with two decimal places.

    ``format_string`` costs more than the rest of the line combined, so typical amounts are built from integer cents.
    """
    cents = rint(number * 100).cast("bigint")
    fast_path = _fill_template(
        "{}.{}", floor(cents / 100), lpad((cents % 100).cast("string"), 2, "0")
    )
    return when((number > 0) & (number < 1e9), fast_path).otherwise(
        format_string("%.2f", number)
    )


def _fill_template(template: str, *values: Column) -> Column:
    """Replace each ``{}`` in ``template`` with the corresponding value."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), lit(literal)]
    return concat(*parts)
