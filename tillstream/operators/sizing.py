"""Estimate state size and backtest sum limits for the per-user statistics using historical events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillstream.frames import materialize
from tillstream.functions.times import MINUTE, floor_time, add_duration
from tillstream.operators.lateness import get_arrival_order_columns
from tillstream.operators.lifetime import VALUE_TTL, with_ttl_totals
from tillstream.operators.skew import (
    RunningAggregate,
    join_lookup,
    with_running_aggregates,
)


def compute_state_size_by_minute(
    events: DataFrame, blocked_users: DataFrame, lifetime: int = VALUE_TTL
) -> DataFrame:
    """Compute values ``added``, values ``removed`` and peak state size for each minute in which the state changes.

    A value stays in state from its arrival until it expires or its user is blocked, whichever comes first.
    """
    state_entries = (
        join_lookup(events, blocked_users, ["user_id"])
        .withColumn(
            "until", least(add_duration("received_at", lifetime), "blocked_since")
        )
        .filter(col("received_at") < col("until"))
    )
    changes = materialize(
        state_entries.selectExpr(
            "stack(2, received_at, 1, 0, until, 0, 1) AS (at, added, removed)"
        )
        .groupBy("at")
        .agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    )
    net_change = col("added") - col("removed")
    minute = floor_time("at", MINUTE)
    size_before = when(col("at") > minute, col("size") - net_change)
    return (
        with_running_aggregates(
            changes, [], ["at"], size=RunningAggregate("sum", net_change)
        )
        .groupBy(minute.alias("minute_start"))
        .agg(
            F.sum("added").alias("added"),
            F.sum("removed").alias("removed"),
            F.max(greatest("size", size_before)).alias("peak_values"),
        )
    )


def sweep_limits(
    events: DataFrame,
    blocked_users: DataFrame,
    limits: Sequence[float],
    lifetime: int = VALUE_TTL,
) -> DataFrame:
    """Count the users each ``sum_limit`` on the rolling sum would have flagged, and compare with actual blocks.

    ``caught_users`` were flagged no later than a rule blocked them; ``missed_users`` were blocked but not flagged.
    Blocked users are included only if they have an event at or before their block time.
    """
    totals = join_lookup(
        with_ttl_totals(events, get_arrival_order_columns(events), lifetime),
        blocked_users,
        ["user_id"],
    )
    user_peaks = (
        totals.filter("blocked_since IS NULL OR received_at <= blocked_since")
        .groupBy("user_id", col("blocked_since").isNotNull().alias("was_blocked"))
        .agg(F.round(F.max("current_sum"), 4).alias("peak"))
    )

    def evaluate_limit(limit: float) -> Column:
        is_flagged = col("peak") > limit
        return struct(
            lit(float(limit)).alias("sum_limit"),
            count_if(is_flagged).alias("flagged_users"),
            count_if(is_flagged & col("was_blocked")).alias("caught_users"),
            count_if(~is_flagged & col("was_blocked")).alias("missed_users"),
        )

    return user_peaks.agg(array(*map(evaluate_limit, limits)).alias("outcomes")).select(
        inline("outcomes")
    )
