"""User blocking rules. A block takes effect just after the user's first rule and never expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions.numbers import ceil_to, sum_or_zero
from tillstream.functions.times import MINUTE, elapsed, floor_time, add_duration
from tillstream.operators.lateness import get_arrival_order_columns
from tillstream.operators.lifetime import VALUE_TTL
from tillstream.operators.skew import join_lookup


def summarise_rules(rules: DataFrame) -> DataFrame:
    """Return the first and last rule timestamps and the rule count per blocked user. Supports streaming input."""
    return rules.groupBy("blocked_user").agg(
        F.min("received_at").alias("blocked_since"),
        F.max("received_at").alias("last_rule_at"),
        count("*").alias("rule_count"),
    )


def blocks_from_rules(rules: DataFrame) -> DataFrame:
    """Return one row per blocked ``user_id`` with ``blocked_since``."""
    return summarise_rules(rules).select(
        col("blocked_user").alias("user_id"), "blocked_since"
    )


def mark_blocked(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``is_blocked`` to every event, and ``blocked_since`` to those received after their user's block."""
    blocked_since = when(
        col("blocked_since") < col("received_at"), col("blocked_since")
    )
    joined = join_lookup(events, blocks, ["user_id"])
    return joined.select(
        *events.columns,
        blocked_since.isNotNull().alias("is_blocked"),
        blocked_since.alias("blocked_since"),
    )


def filter_before_block(
    df: DataFrame, blocks: DataFrame, timestamp_column: str
) -> DataFrame:
    """Keep rows whose user is never blocked or whose ``timestamp_column`` is strictly before the user's first rule."""
    is_unblocked = col("blocked_since").isNull() | (
        col(timestamp_column) < col("blocked_since")
    )
    return df.join(blocks, "user_id", "left").filter(is_unblocked).select(*df.columns)


def compute_block_impact(
    events: DataFrame, rules: DataFrame, lifetime: int = VALUE_TTL
) -> DataFrame:
    """Summarise each user's block: events accepted before it, unexpired values discarded and later events ignored."""
    age = elapsed("received_at", "blocked_since")
    is_discarded = (age >= 0) & (age < lifetime)
    is_ignored = age < 0
    impact = (
        join_lookup(events, blocks_from_rules(rules), ["user_id"], "inner")
        .groupBy(col("user_id").alias("blocked_user"))
        .agg(
            count_if(~is_ignored).alias("accepted_events"),
            count_if(is_discarded).alias("discarded_values"),
            sum_or_zero(when(is_discarded, col("amount"))).alias("discarded_amount"),
            count_if(is_ignored).alias("ignored_events"),
            sum_or_zero(when(is_ignored, col("amount"))).alias("ignored_amount"),
        )
    )
    return (
        summarise_rules(rules)
        .drop("last_rule_at")
        .join(impact, "blocked_user", "left")
        .fillna(0)
    )


def build_state_snapshots(
    events: DataFrame,
    blocks: DataFrame,
    period: int = MINUTE,
    lifetime: int = VALUE_TTL,
) -> DataFrame:
    """Snapshot the count, sum and next expiry of each unblocked user's unexpired values at every ``period`` boundary."""
    received_micros = unix_micros("received_at")
    first_snapshot = ceil_to(received_micros, period)
    valid_until = received_micros + (lifetime - 1)
    snapshots = (
        events.filter(first_snapshot <= valid_until)
        .withColumn("at", explode(sequence(first_snapshot, valid_until, lit(period))))
        .groupBy(timestamp_micros("at").alias("snapshot_at"), "user_id")
        .agg(
            count("*").alias("values_count"),
            F.sum("amount").alias("current_sum"),
            add_duration(F.min("received_at"), lifetime).alias("next_expiry"),
        )
    )
    return filter_before_block(snapshots, blocks, "snapshot_at")


def find_breach_candidates(
    events: DataFrame, limit: float, lifetime: int = VALUE_TTL
) -> DataFrame:
    """Return each ``user_id`` whose rolling sum could exceed ``limit``; other users need no running totals.

    Values that are unexpired at the same time span at most two adjacent windows of length ``lifetime``, so a breach
    requires the positive amounts in one window to reach half the limit. The margin of 1 allows for rounding.
    """
    return (
        events.groupBy("user_id", floor_time("received_at", lifetime))
        .agg(F.sum(greatest("amount", lit(0.0))).alias("gain"))
        .filter(2 * col("gain") > limit - 1)
        .select("user_id")
        .distinct()
    )


def find_first_breaches(totals: DataFrame, limit: float) -> DataFrame:
    """Return each user's first event whose rolling sum, rounded to four decimals, exceeds ``limit``."""
    breach = struct(*get_arrival_order_columns(totals), "values_count", "current_sum")
    return (
        totals.filter(col("current_sum") > limit - 1)
        .filter(F.round("current_sum", 4) > limit)
        .groupBy(col("user_id").alias("blocked_user"))
        .agg(F.min(breach).alias("first"))
        .select("blocked_user", "first.*")
        .withColumnRenamed("received_at", "breached_at")
    )
