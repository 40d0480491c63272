"""Per-user timers for periodic reports.

If a user has no active timer, an event schedules one an interval later, floored to the second. When it fires,
the timer emits a report and is rescheduled one interval later if the user has unexpired values; otherwise it is
cleared. Although this rule is sequential, it does not require iterating over events: between inactivity gaps
longer than the TTL the timer fires at a fixed rate, so only the first and last event of each *burst* matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tillstream.functions.numbers import ceil_to, floor_to
from tillstream.functions.times import SECOND
from tillstream.operators.lifetime import VALUE_TTL


@dataclass(frozen=True)
class ReportPolicy:
    """The value TTL and the report interval for users with unexpired values, both in microseconds."""

    lifetime: int = VALUE_TTL
    interval: int = 5 * SECOND

    def __post_init__(self):
        if self.lifetime <= 0 or self.interval <= 0:
            raise ValueError("The lifetime and the report interval must be positive.")

    def first_due(self, now: Column) -> Column:
        """Return the first tick of a timer set at ``now``, which is always a whole second in the future."""
        return greatest(
            floor_to(now + self.interval, SECOND), floor_to(now, SECOND) + SECOND
        )

    def next_due(self, due: Column, as_of: Column) -> Column:
        """Return the first tick at or after ``as_of`` of a timer scheduled for ``due``."""
        return due + greatest(ceil_to(as_of - due, self.interval), lit(0))


def build_timer_runs(
    values: DataFrame,
    time_col: str,
    policy: ReportPolicy,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Return one row per burst, whose timer reports from ``due`` (inclusive) to ``expiry`` (exclusive).

    Times are epoch microseconds. ``pending`` holds the ``user_id`` and ``due`` of already scheduled timers;
    if it is given, ``values`` must include the values that were unexpired at that point.
    """
    bursts = _find_bursts(values, time_col, policy.lifetime).withColumn(
        "fresh", policy.first_due(col("start"))
    )
    if pending is None:
        bursts = bursts.withColumn("due", lit(None).cast("bigint"))
    else:
        bursts = bursts.join(pending, "user_id", "left")
    columns = ["user_id", "start", "expiry", "fresh", "due"]
    interval = policy.interval

    def resolve_due_times(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Resolve due times in one sequential pass, since a timer from an earlier burst may still be active."""
        current_user_id = next_due = None
        for batch in batches:
            due_times = []
            for user_id, start, expiry, new_due, pending_due in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if user_id != current_user_id:
                    current_user_id, next_due = user_id, pending_due
                due_times.append(
                    next_due if next_due is not None and next_due >= start else new_due
                )
                next_due = max(
                    due_times[-1], expiry + (due_times[-1] - expiry) % interval
                )
            yield batch.select(["user_id", "expiry"]).append_column(
                "due", pa.array(due_times, pa.int64())
            )

    sorted_bursts = (
        bursts.select(*columns)
        .repartition("user_id")
        .sortWithinPartitions("user_id", "start")
    )
    return sorted_bursts.mapInArrow(
        resolve_due_times, bursts.select("user_id", "expiry", "due").schema
    )


def generate_ticks(
    runs: DataFrame, policy: ReportPolicy, before: int | None = None
) -> DataFrame:
    """Expand :func:`build_timer_runs` into ``user_id`` and ``tick_at`` rows, earlier than ``before`` if given."""
    end = col("expiry") if before is None else least("expiry", lit(before))
    return (
        runs.filter(col("due") < end)
        .withColumn("beat", explode(sequence("due", end - 1, lit(policy.interval))))
        .select("user_id", timestamp_micros("beat").alias("tick_at"))
    )


def get_pending_timers(
    runs: DataFrame, pending: DataFrame, policy: ReportPolicy, now: int
) -> DataFrame:
    """Return the ``user_id`` and ``due`` of timers still scheduled after all ticks before ``now`` have fired."""
    next_due = policy.next_due(col("due"), least("expiry", lit(now)))
    return (
        runs.select("user_id", next_due.alias("due"))
        .unionByName(pending)
        .filter(col("due") >= now)
        .groupBy("user_id")
        .agg(F.min("due").alias("due"))
    )


def _find_bursts(values: DataFrame, time_col: str, lifetime: int) -> DataFrame:
    """Return each burst's ``start``, the ``expiry`` of its last value and the preceding gap (``pause``).

    Events are pre-aggregated into panes one TTL long. Each user then has at most one row per pane regardless
    of event volume, which bounds the size of the per-user window partitions.
    """
    ts_micros = unix_micros(time_col)
    panes = values.groupBy("user_id", floor_to(ts_micros, lifetime).alias("pane")).agg(
        F.min(ts_micros).alias("start"), F.max(ts_micros).alias("last")
    )
    user_window = Window.partitionBy("user_id")
    ordered_window = user_window.orderBy("start")
    gap = col("start") - col("previous")
    burst_end = coalesce(lead("previous").over(ordered_window), "last_of_user")
    return (
        panes.withColumns(
            {
                "previous": lag("last").over(ordered_window),
                "last_of_user": F.max("last").over(user_window),
            }
        )
        .filter(gap.isNull() | (gap > lifetime))
        .select(
            "user_id",
            "start",
            (burst_end + lifetime).alias("expiry"),
            gap.alias("pause"),
        )
    )
