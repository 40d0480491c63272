"""Traffic metrics: windowed counts, top users, volume anomalies, arrival delays and rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sqrt,
    when,
)

from tillstream.frames import materialize
from tillstream.functions.numbers import is_finite, sum_or_zero
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    elapsed_millis,
    floor_time,
    add_duration,
)
from tillstream.session import get_parallelism


def aggregate_windows(
    events: DataFrame,
    size: int,
    *aggregates: Column,
    slide: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``total_messages`` and ``aggregates`` per epoch-aligned window on event_ts, in batch or streaming.

    Windows are tumbling unless ``slide`` is given. Partial aggregation keeps busy windows from skewing the shuffle.
    """
    window = F.window(
        "event_ts", f"{size} microseconds", f"{slide or size} microseconds"
    )
    counts = events.groupBy(window, *by).agg(
        count("*").alias("total_messages"), *aggregates
    )
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return counts.select(*bounds, *counts.columns[1:])


def count_by_minute(events: DataFrame, *by: str) -> DataFrame:
    """Count ``messages`` grouped by the UTC minute of event_ts (``minute_start``) and the ``by`` columns."""
    minute = floor_time("event_ts", MINUTE).alias("minute_start")
    return events.groupBy(minute, *by).agg(count("*").alias("messages"))


def find_top_users(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each minute's ``top_n`` most active users and their ``share`` of events, breaking ties by lowest id."""
    rank_window = Window.partitionBy("minute_start").orderBy(
        desc("messages"), "user_id"
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all of a minute's users.
    top_users = (
        count_by_minute(events, "user_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    totals = count_by_minute(events).withColumnRenamed("messages", "total")
    share = (col("messages") / col("total")).alias("share")
    return top_users.join(totals, "minute_start").select(
        "minute_start", "place", "user_id", "messages", share
    )


def detect_volume_anomalies(
    events: DataFrame, baseline_minutes: int = 30, z_threshold: int = 3
) -> DataFrame:
    """Classify each minute, including empty ones, as high, low or normal against a trailing baseline.

    Minutes with an incomplete or all-zero baseline are omitted. The comparison uses only integer arithmetic.
    """
    counts = materialize(count_by_minute(events))
    first_minute, last_minute = (
        counts.agg(agg_fn("minute_start")).scalar() for agg_fn in (F.min, F.max)
    )
    # Fan each count out to the minutes whose baseline includes it. This also fills in the empty minutes.
    baseline_count = when(col("ahead") > 0, col("messages").cast("decimal(16, 0)"))
    minute_stats = (
        counts.withColumn(
            "ahead", explode(sequence(lit(0), lit(baseline_minutes).cast("bigint")))
        )
        .groupBy(
            add_duration("minute_start", col("ahead") * MINUTE).alias("minute_start")
        )
        .agg(
            sum_or_zero(when(col("ahead") == 0, col("messages"))).alias(
                "total_messages"
            ),
            F.sum(baseline_count).alias("sum"),
            F.sum(baseline_count * baseline_count).alias("squares"),
        )
        .filter(col("sum").isNotNull())
        .filter(
            col("minute_start").between(
                add_duration(first_minute, baseline_minutes * MINUTE), last_minute
            )
        )
    )
    # Scale the deviation from the mean by the baseline length, and the variance by its square, to keep both integers.
    scaled_deviation = col("total_messages") * baseline_minutes - col("sum")
    scaled_variance = col("squares") * baseline_minutes - col("sum") * col("sum")
    is_anomaly = scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    return minute_stats.select(
        "minute_start",
        "total_messages",
        (col("sum").cast("double") / baseline_minutes).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_minutes).alias("baseline_sd"),
        when(~is_anomaly, "normal")
        .when(scaled_deviation > 0, "high")
        .otherwise("low")
        .alias("verdict"),
    )


def compute_delay_quantiles(
    events: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute event-to-arrival delay quantiles in milliseconds per arrival hour, with rank error 1/accuracy."""
    delay = elapsed_millis("event_ts", "received_at")
    quantiles = percentile_approx(
        delay, [level / 1000 for level in per_mille], accuracy
    )
    # One task merges an hour's summaries from all scan tasks, so cap their number regardless of input size.
    spark = events.sparkSession
    max_scan_tasks = 4 * max(
        get_parallelism(spark), spark.sparkContext.defaultParallelism
    )
    return (
        events.coalesce(max_scan_tasks)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("arrivals"),
            quantiles.alias("delay_ms"),
            lit(list(per_mille)).alias("per_mille"),
        )
        .select("hour_start", "arrivals", inline(arrays_zip("per_mille", "delay_ms")))
        .select("hour_start", "per_mille", "arrivals", "delay_ms")
    )


def roll_up_values(events: DataFrame) -> DataFrame:
    """Compute hourly and daily event counts, exact distinct users and sums of finite values per event_type.

    Events are pre-aggregated per type and user by hour, then by day, so counting those rows gives distinct users.
    """
    hour = F.window("ts", "1 hour")["start"]
    hourly = events.groupBy(hour.alias("period_start"), "event_type", "user_id").agg(
        count("*").alias("messages"),
        F.sum(when(is_finite("value"), col("value"))).alias("value"),
    )
    day = col("period_start").cast("date").cast("timestamp_ntz")
    daily = hourly.groupBy(day.alias("period_start"), "event_type", "user_id").agg(
        F.sum("messages").alias("messages"), F.sum("value").alias("value")
    )

    def roll_up(user_totals: DataFrame, grain: str) -> DataFrame:
        return user_totals.groupBy(
            lit(grain).alias("grain"), "period_start", "event_type"
        ).agg(
            F.sum("messages").alias("total_messages"),
            count("user_id").alias("users"),
            F.sum("value").alias("value_sum"),
        )

    return roll_up(hourly, "hour").unionByName(roll_up(daily, "day"))
