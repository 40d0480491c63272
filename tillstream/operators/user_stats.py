"""Per-user statistics, with one output row per event, rule and periodic report.

A block suppresses a user's later statistics and has no effect on earlier ones. Totals and timers can therefore
be computed without the rules, with :func:`apply_blocks` as the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillstream.frames import union_all
from tillstream.operators.blocking import filter_before_block, blocks_from_rules
from tillstream.operators.lateness import get_arrival_order_columns
from tillstream.operators.lifetime import VALUE_TTL, with_ttl_totals
from tillstream.operators.skew import LookupJoin
from tillstream.operators.timers import ReportPolicy, generate_ticks, build_timer_runs

# Sort order for rows with equal timestamps: values from earlier batches, then events, then timer ticks.
_CARRIED, _EVENT, _TICK = range(3)


def compute_ttl_totals(
    events: DataFrame,
    time_col: str,
    lifetime: int,
    prior_values: DataFrame | None = None,
    due: DataFrame | None = None,
) -> DataFrame:
    """Return 'event' and 'tick' rows with the ``values_count`` and ``current_sum`` of the user's unexpired values.

    ``prior_values`` (user_id, ``time_col``, amount) contribute to the totals but produce no output rows.
    ``due`` holds the user_id and tick_at of periodic reports.
    """
    tiebreakers = [
        column for column in get_arrival_order_columns(events) if column != time_col
    ]
    tiebreaker_defaults = {
        column: lit(0).cast(events.schema[column].dataType) for column in tiebreakers
    }
    inputs = [events.withColumn("_turn", lit(_EVENT))]
    if prior_values is not None:
        inputs.append(
            prior_values.withColumns({"_turn": lit(_CARRIED), **tiebreaker_defaults})
        )
    if due is not None:
        inputs.append(
            due.withColumnRenamed("tick_at", time_col).withColumns(
                {"_turn": lit(_TICK), **tiebreaker_defaults}
            )
        )
    return (
        with_ttl_totals(union_all(*inputs), [time_col, "_turn", *tiebreakers], lifetime)
        .filter(col("_turn") != _CARRIED)
        .withColumn("kind", when(col("_turn") == _EVENT, "event").otherwise("tick"))
        .drop("_turn")
    )


def apply_blocks(
    totals: DataFrame,
    blocks: DataFrame,
    time_col: str,
    join_strategy: LookupJoin | None = None,
) -> DataFrame:
    """Mark :func:`compute_ttl_totals` events after a block as 'ignored_event' and drop ticks at or after it."""
    kind = col("kind")
    blocked_since = col("blocked_since")
    is_blocked_tick = (
        (kind == "tick") & blocked_since.isNotNull() & (blocked_since <= col(time_col))
    )
    is_ignored = (
        (kind == "event")
        & blocked_since.isNotNull()
        & (blocked_since < col("received_at"))
    )
    updated_cols = {
        "kind": when(is_ignored, "ignored_event").otherwise(kind),
        "values_count": when(~is_ignored, col("values_count")),
        "current_sum": when(~is_ignored, col("current_sum")),
    }
    join_strategy = join_strategy or LookupJoin.choose(totals, blocks, ["user_id"])
    return (
        join_strategy.join(totals, blocks)
        .filter(~is_blocked_tick)
        .withColumns(updated_cols)
        .select(*totals.columns)
    )


def replay_events_and_rules(
    events: DataFrame, rules: DataFrame, lifetime: int = VALUE_TTL
) -> DataFrame:
    """Replay stored events and rules into rows of kind 'event', 'ignored_event' and 'rule'.

    Rule rows use the rule id as their ``record_id``.
    """
    event_rows = apply_blocks(
        compute_ttl_totals(events, "received_at", lifetime),
        blocks_from_rules(rules),
        "received_at",
    )
    return union_all(
        event_rows,
        rules.selectExpr(
            "'rule' AS kind", "blocked_user AS user_id", "rule_id AS record_id"
        ),
    )


def build_periodic_reports(
    events: DataFrame, rules: DataFrame, policy: ReportPolicy
) -> DataFrame:
    """Replay stored events and rules into each user's reports: tick_at, values_count and current_sum."""
    ticks = filter_before_block(
        generate_ticks(build_timer_runs(events, "received_at", policy), policy),
        blocks_from_rules(rules),
        "tick_at",
    )
    values = events.select("user_id", "amount", *get_arrival_order_columns(events))
    return (
        compute_ttl_totals(values, "received_at", policy.lifetime, due=ticks)
        .filter(col("kind") == "tick")
        .select(
            "user_id",
            col("received_at").alias("tick_at"),
            "values_count",
            "current_sum",
        )
    )
