"""Event-time windows with a per-record watermark and allowed lateness.

All events form one sequence in arrival order. A record's watermark (``mark``) is the maximum event time of
earlier records minus the out-of-orderness bound. A window fires when the watermark reaches its end, fires
again for every record that arrives within the allowed lateness, and drops later records.

Spark's built-in watermark advances only between micro-batches, so its results depend on batch boundaries.
Here the watermark is a running maximum, computed in parallel slices, and is independent of batching.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tillstream.frames import replicate_rows, union_all
from tillstream.functions.numbers import floor_to, sum_or_zero
from tillstream.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed,
    elapsed_millis,
    floor_time,
    add_duration,
)
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)


@dataclass(frozen=True)
class WindowPolicy:
    """Window size, out-of-orderness bound (``disorder``) and allowed lateness, in microseconds."""

    size: int = 10 * SECOND
    disorder: int = 2 * SECOND
    lateness: int = 5 * SECOND

    def __post_init__(self):
        if self.size <= 0 or self.disorder < 0 or self.lateness < 0:
            raise ValueError(
                "The window size must be positive; disorder and lateness cannot be negative."
            )

    def window_end(self, timestamp: Column | str) -> Column:
        """Return the end of the epoch-aligned window that contains ``timestamp``."""
        return add_duration(floor_time(timestamp, self.size), self.size)

    def bounds(self) -> list[Column]:
        """Return the window_start and window_end columns, derived from an existing window_end."""
        return [
            add_duration("window_end", -self.size).alias("window_start"),
            col("window_end"),
        ]


def get_arrival_order_columns(events: DataFrame) -> list[str]:
    """Return the columns that order events by arrival. Only events read from a topic have a partition."""
    return [
        column
        for column in ("received_at", "partition_no", "record_id")
        if column in events.columns
    ]


def with_prior_max_event_time(
    events: DataFrame, initial_max_ts: int | None = None
) -> DataFrame:
    """Add ``latest_before``, the maximum event_ts of all earlier arrivals.

    ``initial_max_ts`` is the maximum event time of previously processed events, in epoch microseconds.
    """
    running_max = RunningAggregate("max", col("event_ts"), WindowFrame.BEFORE)
    with_prior_max = with_running_aggregates(
        events, [], get_arrival_order_columns(events), latest_before=running_max
    )
    if initial_max_ts is None:
        return with_prior_max
    return with_prior_max.withColumn(
        "latest_before",
        greatest("latest_before", timestamp_micros(lit(initial_max_ts))),
    )


def classify_lateness(
    events: DataFrame, policy: WindowPolicy, initial_max_ts: int | None = None
) -> DataFrame:
    """Add ``window_end``, ``mark`` and ``lateness_class`` (on_time, late or dropped) to every event."""
    lateness_class = (
        when(add_duration("window_end", policy.lateness) <= col("mark"), "dropped")
        .when(col("window_end") <= col("mark"), "late")
        .otherwise("on_time")
    )
    return (
        with_prior_max_event_time(events, initial_max_ts)
        .withColumns(
            {
                "window_end": policy.window_end("event_ts"),
                "mark": add_duration("latest_before", -policy.disorder),
            }
        )
        .withColumn("lateness_class", lateness_class)
    )


def get_dropped_events(classified: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Return dropped events with ``missed_by_ms``, the time since their window closed."""
    missed_by = elapsed_millis(add_duration("window_end", policy.lateness), "mark")
    return classified.filter(col("lateness_class") == "dropped").withColumn(
        "missed_by_ms", missed_by
    )


def count_dropped_by_window(classified: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Count accepted (``streamed_messages``) and dropped events per window."""
    is_dropped = col("lateness_class") == "dropped"
    return classified.groupBy(*policy.bounds()).agg(
        count_if(~is_dropped).alias("streamed_messages"),
        count_if(is_dropped).alias("dropped_messages"),
    )


def aggregate_window_counts(
    classified: DataFrame, policy: WindowPolicy, open_windows: DataFrame | None = None
) -> DataFrame:
    """Aggregate events into the counts needed to compute window firings, in one pass.

    Returns one row per window and ``late_mark``, the watermark at which its late ``messages`` arrived. The
    row with a null late_mark counts on-time events and stores the watermark that fired the window in ``fired_at``.
    ``open_windows`` holds the window_end and messages of windows left open by earlier events.
    """
    # An event fires the windows that end between the old and new watermarks. Windows after the one containing
    # the prior maximum event time are empty, so even a timestamp years ahead generates only a few window ends.
    first_end = floor_to(unix_micros("mark"), policy.size) + policy.size
    new_watermark = add_duration("event_ts", -policy.disorder)
    last_end = unix_micros(least(new_watermark, policy.window_end("latest_before")))
    null_ts = lit(None).cast("timestamp")

    def build_entry(
        end: Column, late_watermark: Column, message_count: int, fired_at: Column
    ) -> Column:
        names = ("window_end", "late_mark", "messages", "fired_at")
        return struct(
            *map(
                Column.alias, (end, late_watermark, lit(message_count), fired_at), names
            )
        )

    late_watermark = when(col("lateness_class") == "late", col("mark"))
    count_entries = array(build_entry(col("window_end"), late_watermark, 1, null_ts))
    window_ends = sequence(first_end, last_end, lit(policy.size))
    firing_entries = transform(
        window_ends,
        lambda end: build_entry(timestamp_micros(end), null_ts, 0, new_watermark),
    )
    entries = (
        classified.filter(col("lateness_class") != "dropped")
        .select(
            when(first_end <= last_end, concat(count_entries, firing_entries))
            .otherwise(count_entries)
            .alias("entries")
        )
        .select(inline_outer("entries"))
    )
    if open_windows is not None:
        entries = union_all(entries, open_windows)
    return entries.groupBy("window_end", "late_mark").agg(
        F.sum("messages").alias("messages"), F.min("fired_at").alias("fired_at")
    )


def compute_window_firings(window_counts: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Expand the output of :func:`aggregate_window_counts` into one row per firing.

    Each row has the window bounds, ``kind``, ``total_messages`` and ``watermark``.
    """
    # A window has one row per distinct watermark within its allowed lateness, regardless of its record count.
    # Watermarks never decrease, so sorting by them puts late records in arrival order.
    running_total = F.sum("messages").over(
        Window.partitionBy("window_end").orderBy(asc_nulls_first("late_mark"))
    )
    is_late = col("late_mark").isNotNull()
    firing_groups = window_counts.select(
        "window_end",
        when(is_late, "late").otherwise("on_time").alias("kind"),
        running_total.alias("last_total"),
        when(is_late, col("messages")).otherwise(1).alias("firings"),
        add_duration(coalesce("late_mark", "fired_at"), -MILLISECOND).alias(
            "watermark"
        ),
    ).filter(col("watermark").isNotNull() & (col("last_total") > 0))
    total = col("last_total") - col("firings") + col("firing_no")
    return replicate_rows(firing_groups, "firings", "firing_no").select(
        *policy.bounds(), "kind", total.alias("total_messages"), "watermark"
    )


def compute_watermark_by_minute(events: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Compute the record count, out-of-order count, final watermark and watermark lag per minute of arrival."""
    max_event_ts = F.max(greatest("latest_before", "event_ts"))
    return (
        with_prior_max_event_time(events)
        .groupBy(floor_time("received_at", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("arrivals"),
            count_if(col("event_ts") < col("latest_before")).alias("out_of_order"),
            add_duration(max_event_ts, -policy.disorder - MILLISECOND).alias(
                "watermark"
            ),
        )
        .withColumn(
            "lag_ms", elapsed_millis("watermark", add_duration("minute_start", MINUTE))
        )
    )


def sweep_lateness_settings(
    events: DataFrame,
    size: int,
    bound_seconds: Sequence[int],
    lateness_seconds: Sequence[int],
) -> DataFrame:
    """Count on-time, late and dropped records for every pair of settings, in one pass over the events."""
    # A record's lateness class depends only on how far the prior maximum event time is past its window end.
    settings = list(product(bound_seconds, lateness_seconds))
    thresholds = sorted({*bound_seconds, *map(sum, settings)})
    window_end = WindowPolicy(size).window_end("event_ts")
    per_window = (
        with_prior_max_event_time(events)
        .select(
            window_end.alias("window_end"),
            elapsed(window_end, "latest_before").alias("overdue"),
        )
        .groupBy("window_end")
        .agg(
            count("*").alias("records"),
            *(expr(f"count_if(overdue >= {n * SECOND}) past_{n}") for n in thresholds),
        )
    )
    totals = per_window.agg(
        *(sum_or_zero(name).alias(name) for name in per_window.columns[1:]),
        *(expr(f"count_if(past_{n} > 0) windows_past_{n}") for n in thresholds),
    )
    result_exprs = (
        f"""struct({bound} AS bound_seconds, {lateness} AS lateness_seconds,
            records - past_{bound} AS on_time_records, past_{bound} - past_{bound + lateness} AS late_records,
            past_{bound + lateness} AS dropped_records, windows_past_{bound + lateness} AS incomplete_windows)"""
        for bound, lateness in settings
    )
    return totals.select(inline(array(*map(expr, result_exprs))))
