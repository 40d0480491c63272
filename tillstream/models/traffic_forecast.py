"""One-minute-ahead forecasts of event counts per event type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tillstream.frames import materialize
from tillstream.functions.numbers import floor_div, sum_or_zero
from tillstream.functions.times import MINUTE

# Lookback window and candidate per-minute decay factors for exponential smoothing.
LOOKBACK_MINUTES = 30
DECAY_CANDIDATES = (0.1, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9)

# Prior weight of an event type's baseline share, as an equivalent number of recent events.
SHARE_PRIOR_EVENTS = 5_000


def backtest(events: DataFrame, test_minutes: int = 60) -> DataFrame:
    """Return ``total_messages`` and its one-step ``forecast`` per known event type for each of the last minutes.

    All event types rise and fall together, so total traffic is smoothed exponentially and split by each
    type's share. The decay factor and baseline shares are fitted on the minutes before the test period.
    The forecast is the Poisson median at the resulting rate, which minimises absolute error.
    """
    minute = col("minute")
    counts = materialize(
        events.groupBy(
            floor_div(unix_micros("event_ts"), MINUTE).alias("minute"), "event_type"
        ).count()
    )
    first_minute, last_minute = (
        bound or 0 for bound in counts.agg(F.min("minute"), F.max("minute")).first()
    )
    test_start = last_minute - test_minutes + 1

    lagged = _build_lagged_counts(counts)
    decay = _select_best_decay(lagged.filter(minute < test_start), first_minute)
    test_df = lagged.filter(minute.between(test_start, last_minute))
    overall = test_df.groupBy("minute").agg(
        _smoothed_level(decay, first_minute).alias("level"),
        F.sum("earlier").alias("recent_total"),
    )
    per_type = test_df.groupBy("minute", "event_type").agg(
        F.sum("own").alias("total_messages"), F.sum("earlier").alias("recent")
    )
    share = (col("recent") + SHARE_PRIOR_EVENTS * col("usual_share")) / (
        col("recent_total") + SHARE_PRIOR_EVENTS
    )
    return (
        _compute_baseline_shares(counts.filter(minute < test_start))
        .withColumn(
            "minute",
            explode(sequence(lit(test_start), lit(last_minute)).cast("array<bigint>")),
        )
        .join(per_type, ["minute", "event_type"], "left")
        .join(overall, "minute", "left")
        .fillna(0)
        .select(
            timestamp_micros(minute * MINUTE).alias("minute_start"),
            "event_type",
            "total_messages",
            _poisson_median(col("level") * share).alias("forecast"),
        )
    )


def _build_lagged_counts(counts: DataFrame) -> DataFrame:
    """Explode each count over the lookback window: as ``own`` at lag 0 and as ``earlier`` in the following minutes."""
    lag, count = col("lag"), col("count")
    return counts.withColumn(
        "lag", explode(sequence(lit(0), lit(LOOKBACK_MINUTES)))
    ).withColumns(
        {
            "minute": col("minute") + lag,
            "own": when(lag == 0, count),
            "earlier": when(lag > 0, count),
        }
    )


def _smoothed_level(decay: float, first_minute: int) -> Column:
    """Build the aggregate that computes a minute's smoothed count from its :func:`_build_lagged_counts` rows."""
    observed_minutes = least(col("minute") - first_minute, lit(LOOKBACK_MINUTES))
    total_weight = (1 - F.pow(lit(decay), observed_minutes)) / (1 - decay)
    return try_divide(
        sum_or_zero(col("earlier") * F.pow(lit(decay), col("lag") - 1)), total_weight
    )


def _select_best_decay(lagged: DataFrame, first_minute: int) -> float:
    """Return the decay with the lowest error on a square-root scale, which stabilises variance across traffic levels."""
    errors = (
        F.abs(
            sqrt(_smoothed_level(decay, first_minute)) - sqrt(sum_or_zero("own"))
        ).alias(f"error_{index}")
        for index, decay in enumerate(DECAY_CANDIDATES)
    )
    per_minute = lagged.groupBy("minute").agg(*errors).drop("minute")
    total_errors = per_minute.agg(*map(sum_or_zero, per_minute.columns)).first()
    return min(zip(total_errors, DECAY_CANDIDATES))[1]


def _compute_baseline_shares(counts: DataFrame) -> DataFrame:
    per_type = (
        counts.filter(col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.sum("count").alias("events"))
    )
    return per_type.select(
        "event_type",
        (col("events") / counts.agg(F.sum("count")).scalar()).alias("usual_share"),
    )


def _poisson_median(rate: Column) -> Column:
    return floor(rate + 0.32).cast("double")
