"""User journey analysis: sessionization, checkout matching, funnels and purchase probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from tillstream.frames import materialize, union_all
from tillstream.functions.times import MINUTE, SECOND, elapsed, floor_time
from tillstream.operators.graphs import compute_hitting_probabilities
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    join_lookup,
    with_running_aggregates,
)

SESSION_GAP = 5 * MINUTE
CHECKOUT_TIMEOUT = 10 * MINUTE

CHECKOUT = "checkout_start"
PURCHASE = "purchase"
FUNNEL = ("view_product", "add_to_cart", CHECKOUT, PURCHASE)


def build_partial_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate events into one partial session per user and time bucket of length ``gap``."""
    return (
        events.groupBy("user_id", floor_time("event_ts", gap).alias("period"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("*").alias("event_count"),
            count_if(col("event_type") == PURCHASE).alias("purchases"),
        )
        .drop("period")
    )


def merge_sessions(partial_sessions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap`` apart.

    Partial sessions per user are bounded by the time span, not the event count, so the window needs no skew handling.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    prior_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", elapsed(prior_max_end, "session_start") > gap
        )
        .withColumn("session_no", count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session_no")
    )


def match_checkouts(events: DataFrame, patience: int = CHECKOUT_TIMEOUT) -> DataFrame:
    """Match each checkout to the user's first purchase at or after it within the ``patience`` timeout, if any."""
    steps = events.filter(col("event_type").isin(CHECKOUT, PURCHASE)).select(
        "user_id",
        "event_ts",
        (col("event_type") == PURCHASE).cast("int").alias("buys"),
        "record_id",
    )
    purchase = when(col("buys") == 1, struct("event_ts", "record_id"))
    with_next_purchase = with_running_aggregates(
        steps,
        ["user_id"],
        ["event_ts", "buys", "record_id"],
        purchase=RunningAggregate("min", purchase, WindowFrame.AFTER),
    )
    match = when(elapsed("event_ts", "purchase.event_ts") <= patience, col("purchase"))
    return with_next_purchase.filter(col("buys") == 0).select(
        col("record_id").alias("checkout_record_id"),
        "user_id",
        col("event_ts").alias("checkout_ts"),
        match["record_id"].alias("purchase_record_id"),
        match["event_ts"].alias("purchase_ts"),
    )


def compute_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Count the users who reach each step strictly after the previous one, with the mean time between steps."""
    summaries, converted_users = [], None
    for step_no, event_type in enumerate(steps, start=1):
        candidates = events.filter(col("event_type") == event_type).select(
            "user_id", "event_ts"
        )
        if converted_users is None:
            candidates = candidates.withColumn("since", lit(None).cast("timestamp"))
        else:
            previous_step = converted_users.select("user_id", col("at").alias("since"))
            candidates = join_lookup(
                candidates, previous_step, ["user_id"], "inner"
            ).filter("event_ts > since")
        converted_users = materialize(
            candidates.groupBy("user_id", "since").agg(F.min("event_ts").alias("at"))
        )
        summaries.append(
            converted_users.agg(
                lit(step_no).alias("step_no"),
                lit(event_type).alias("event_type"),
                count("*").alias("users"),
                (avg(elapsed("since", "at")) / SECOND).alias("mean_seconds"),
            )
        )
    return union_all(*summaries)


def count_event_transitions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count transitions (``weight``) from one event type (``source``) to the next (``target``) within ``gap``.

    A null target marks the end of the session. Events without a type are skipped.
    """
    typed_events = events.filter(col("event_type").isNotNull()).select(
        "user_id", "event_ts", "record_id", "event_type"
    )
    next_event = RunningAggregate(
        "min", struct("event_ts", "record_id", "event_type"), WindowFrame.AFTER
    )
    target = when(elapsed("event_ts", "next.event_ts") <= gap, col("next.event_type"))
    return (
        with_running_aggregates(
            typed_events, ["user_id"], ["event_ts", "record_id"], next=next_event
        )
        .groupBy(col("event_type").alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_purchase_probabilities(
    events: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Compute each event type's probability of leading to a purchase in the same session, in any number of steps."""
    transitions = materialize(count_event_transitions(events, gap))
    return (
        transitions.groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("moves"))
        .join(compute_hitting_probabilities(transitions, PURCHASE), "node")
        .toDF("event_type", "moves", "purchase_probability")
    )
