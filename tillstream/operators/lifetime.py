"""Rolling count and sum of each user's values within a time to live (TTL)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    timestamp_millis,
    unix_micros,
    when,
)

from tillstream.frames import materialize
from tillstream.functions.numbers import floor_to
from tillstream.functions.times import SECOND, parse_iso_millis
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

VALUE_TTL = 10 * SECOND


def with_ttl_totals(
    df: DataFrame, order_by: Sequence[str], lifetime: int = VALUE_TTL
) -> DataFrame:
    """Add ``values_count`` and ``current_sum`` over the unexpired amounts at each row.

    ``order_by`` is the timestamp column followed by tie-breakers. A row's totals include its own amount and those
    of the user's earlier rows that are less than ``lifetime`` old. A row with a null amount gets totals but does
    not contribute to them.

    A sliding window frame would recompute the sum for each row, which is quadratic for a high-volume user.
    Instead, time is split into panes of length ``lifetime``, and each value produces two entries: an arrival
    and, in the next pane, an expiry. A row's unexpired values are the arrivals up to it and the expiries after it
    in the same pane. This takes two running sums and no subtraction, so expired values leave no
    floating-point error.
    """
    time_column, *tie_breakers = order_by
    is_expiry = col("_expires")
    amount = col("amount")
    entry_micros = unix_micros(time_column) + when(is_expiry, lifetime).otherwise(0)
    payload_columns = [
        name for name in df.columns if name not in ("user_id", "amount", *tie_breakers)
    ]
    entries = df.withColumn("_expires", explode(lit([False, True]))).filter(
        ~is_expiry | amount.isNotNull()
    )
    timeline = entries.select(
        "user_id",
        "amount",
        *tie_breakers,
        *(when(~is_expiry, col(name)).alias(name) for name in payload_columns),
        floor_to(entry_micros, lifetime).alias("_pane"),
        entry_micros.alias("_at"),
        (~is_expiry).alias("_arrives"),
    )
    is_arrival = col("_arrives")
    totals = with_running_aggregates(
        timeline,
        ["user_id", "_pane"],
        ["_at", "_arrives", *tie_breakers],
        bulk=timeline.filter(amount.isNotNull()),
        _new_count=RunningAggregate(
            "sum", (is_arrival & amount.isNotNull()).cast("int")
        ),
        _new_sum=RunningAggregate("sum", when(is_arrival, amount)),
        _old_count=RunningAggregate(
            "sum", (~is_arrival).cast("int"), WindowFrame.AFTER
        ),
        _old_sum=RunningAggregate("sum", when(~is_arrival, amount), WindowFrame.AFTER),
    )
    return totals.filter(is_arrival).select(
        *df.columns,
        expr("_new_count + coalesce(_old_count, 0) AS values_count"),
        expr("coalesce(_old_sum, 0) + coalesce(_new_sum, 0) AS current_sum"),
    )


def compute_ttl_totals_by_event_time(
    events: DataFrame, lifetime: int = VALUE_TTL
) -> DataFrame:
    """Compute TTL totals by event time (``event_ts``), dropping events with an unparseable timestamp."""
    event_ts = timestamp_millis(parse_iso_millis(col("event_time"))).alias("event_ts")
    parsed = materialize(events.select("record_id", "user_id", "amount", event_ts))
    return with_ttl_totals(
        parsed.filter(col("event_ts").isNotNull()), ["event_ts", "record_id"], lifetime
    )
