"""Predict the probability that a user makes a purchase soon after an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log1p, unix_micros, when

from tillstream.frames import materialize, union_all
from tillstream.functions.times import MINUTE
from tillstream.models.logistic import fit_logistic_regression
from tillstream.operators.journeys import CHECKOUT, PURCHASE
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

# Event types emitted by the shop's website. Any other type is one-hot encoded as all zeros.
EVENT_TYPES = (
    "view_product",
    "add_to_cart",
    "remove_from_cart",
    "checkout_start",
    "purchase",
    "search",
    "login",
    "logout",
)
_PURCHASE_FUNNEL_STEPS = ("add_to_cart", CHECKOUT, PURCHASE)


def score_holdout_events(
    events: DataFrame, horizon: int = 5 * MINUTE, train_percent: int = 70
) -> DataFrame:
    """Train on the first ``train_percent`` of the time range and return a ``label`` and ``score`` per later event.

    The label is whether the user purchases within ``horizon`` after the event. Events within ``horizon`` of the
    end have incomplete labels and are not scored. Those within ``horizon`` of the cutoff are excluded from training.
    """
    start, end = (
        bound or 0
        for bound in events.agg(
            *(unix_micros(f("event_ts")) for f in (F.min, F.max))
        ).first()
    )
    cutoff = start + (end - start) * train_percent // 100
    features = _build_features()
    label = coalesce(col("next_purchase") - col("at") <= horizon, lit(False)).alias(
        "label"
    )
    examples = materialize(
        _with_user_history(events)
        .withColumns(features)
        .select("record_id", "user_id", "at", label, *features)
    )
    score = fit_logistic_regression(
        examples.filter(col("at") <= cutoff - horizon),
        list(features),
        "label",
        penalty=0.002,
    )
    holdout = examples.filter((col("at") > cutoff) & (col("at") <= end - horizon))
    return holdout.select("record_id", "user_id", "label", score.alias("score"))


def _with_user_history(events: DataFrame) -> DataFrame:
    """Add per-user running aggregates and the time of the user's next purchase to each event."""
    event_time = col("at")
    event_type = col("event_type")
    user_events = events.select(
        "record_id", "user_id", unix_micros("event_ts").alias("at"), "event_type"
    )
    # Each purchase gets a marker row that sorts first within its timestamp, so it follows only strictly earlier events.
    purchase_markers = (
        user_events.filter(event_type == PURCHASE)
        .drop("event_type")
        .withColumn("is_event", lit(0))
    )
    aggs = {
        "events": RunningAggregate("sum", col("is_event")),
        "previous": RunningAggregate(
            "max", when(col("is_event") == 1, event_time), WindowFrame.BEFORE
        ),
        "next_purchase": RunningAggregate(
            "min", when(col("is_event") == 0, event_time), WindowFrame.AFTER
        ),
    }
    for step in _PURCHASE_FUNNEL_STEPS:
        aggs[f"{step}_count"] = RunningAggregate(
            "sum", event_type.eqNullSafe(step).cast("int")
        )
        aggs[f"{step}_last"] = RunningAggregate(
            "max", when(event_type == step, event_time)
        )
    timeline = union_all(user_events.withColumn("is_event", lit(1)), purchase_markers)
    return with_running_aggregates(
        timeline, ["user_id"], ["at", "is_event", "record_id"], **aggs
    ).filter("is_event = 1")


def _build_features() -> dict[str, Column]:
    def compute_time_decay(time_col: str, time_constant: int) -> Column:
        return coalesce(exp((col(time_col) - col("at")) / time_constant), lit(0.0))

    features = {
        f"is_{name}": col("event_type").eqNullSafe(name).cast("double")
        for name in EVENT_TYPES
    }
    features["activity"] = log1p("events")
    features["pace"] = compute_time_decay("previous", MINUTE)
    for step in _PURCHASE_FUNNEL_STEPS:
        features[f"{step}_volume"] = log1p(f"{step}_count")
        features[f"{step}_rate"] = col(f"{step}_count") / (col("events") + 10)
        features[f"{step}_freshness"] = compute_time_decay(f"{step}_last", 2 * MINUTE)
    return features
