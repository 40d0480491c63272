"""Timestamp arithmetic, parsing and formatting, all independent of the session time zone.

Durations are integer microseconds throughout the library; write them as ``10 * SECOND``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.numbers import floor_div, floor_to

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"{_HOURS_MINUTES}:[0-5]\d"
_ISO_TIME = rf"\A{_DATE}(?:[T ]{_TIME_OF_DAY}(?:\.\d+)?(?:Z|[+-]{_HOURS_MINUTES})?)?\z"
_SHOP_TIME = rf"\A{_DATE} {_TIME_OF_DAY}\z"
_US_DATETIME = r"\A\d\d?/\d\d?/\d{4} \d\d?:\d\d\z"
_LOCAL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_time(timestamp: Column | str, interval: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``interval``."""
    return timestamp_micros(floor_to(unix_micros(timestamp), interval))


def add_duration(timestamp: Column | str, duration: Column | int) -> Column:
    """Add an exact duration to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + duration)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed_millis(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(elapsed(start, end), MILLISECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def local_epoch_seconds(local_time: Column) -> Column:
    """Convert a timestamp without time zone to integer epoch seconds."""
    return (local_time - expr(_LOCAL_EPOCH)).cast("bigint")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, omitting the fraction if it is zero."""
    micros = unix_micros(timestamp)
    fraction = pmod(micros, lit(SECOND))
    datetime_str = timestamp_add(
        "MICROSECOND", micros - fraction, expr(_LOCAL_EPOCH)
    ).cast("string")
    fraction_str = when(
        fraction > 0, concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    )
    return concat(
        replace(datetime_str, lit(" "), lit("T")), fraction_str.otherwise(""), lit("Z")
    )


def parse_iso_millis(text: Column) -> Column:
    """Parse an ISO date or datetime into epoch milliseconds. Return null for any other input.

    The offset defaults to UTC and the time to midnight. Sub-millisecond digits are truncated.
    """
    seconds = local_epoch_seconds(substring(text, 1, 19).try_cast("timestamp_ntz"))
    millis = rpad(
        regexp_extract(substring(text, 20, 4), r"\A\.(\d+)", 1), 3, "0"
    ).try_cast("int")
    sign = substring(text, -6, 1)
    unsigned_offset = (
        substring(text, -5, 2).try_cast("int") * 3600
        + substring(text, -2, 2).try_cast("int") * 60
    )
    utc_offset = (
        when(text.endswith("Z") | (length(text) <= 19), 0)
        .when(sign == "+", unsigned_offset)
        .when(sign == "-", -unsigned_offset)
        .otherwise(0)
    )
    return when(text.rlike(_ISO_TIME), (seconds - utc_offset) * 1000 + millis)


def parse_shop_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a local timestamp. Return null if invalid."""
    return when(text.rlike(_SHOP_TIME), text.try_cast("timestamp_ntz"))


def parse_invoice_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` as a local timestamp. Return null if invalid."""
    padded = regexp_replace(text, r"\b\d\b", "0$0")
    normalized = regexp_replace(padded, "(..)/(..)/(....) (.....)", "$3-$1-$2 $4:00")
    return parse_shop_time(when(text.rlike(_US_DATETIME), normalized).otherwise(text))
