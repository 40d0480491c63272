"""Predict a user's risk of being blocked from their behaviour, using past block rules as labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    pmod,
    signum,
    when,
    xxhash64,
)

from tillstream.frames import materialize
from tillstream.functions.times import MINUTE, SECOND, floor_time
from tillstream.models.logistic import fit_logistic_regression
from tillstream.operators.blocking import blocks_from_rules, mark_blocked
from tillstream.operators.skew import join_lookup

_FEATURES = ("amount_level", "events_per_burst", "bursts_per_minute")


def score_users(events: DataFrame, rules: DataFrame, num_folds: int = 4) -> DataFrame:
    """Return ``was_blocked``, ``usable_events`` (the event count up to the block) and ``risk`` for each user.

    Scores are out-of-fold: each fold of users is scored by a model trained on the other folds, so no model
    sees the label of a user it scores. The features measure event amounts and rates. The total event count
    is excluded because a block truncates it, which would leak the label.
    """
    users = materialize(
        _build_user_features(events, materialize(blocks_from_rules(rules)))
    )
    fold = pmod(xxhash64("first_seen", "usable_events"), lit(num_folds))
    active_users = users.filter(col("usable_events") > 0)
    fold_risks = []
    for holdout_fold in range(num_folds):
        risk = fit_logistic_regression(
            active_users.filter(fold != holdout_fold),
            _FEATURES,
            "was_blocked",
            penalty=0.01,
        )
        fold_risks.append(when(fold == holdout_fold, risk))
    return users.select(
        "user_id", "was_blocked", "usable_events", coalesce(*fold_risks).alias("risk")
    )


def _build_user_features(events: DataFrame, blocks: DataFrame) -> DataFrame:
    log_amount = signum("amount") * log1p(F.abs("amount"))
    unblocked_events = (
        mark_blocked(events, blocks)
        .filter("NOT is_blocked")
        .select(
            "user_id",
            "received_at",
            xxhash64("event_type").alias("type"),
            log_amount.alias("level"),
        )
    )
    # Amounts depend on the event type, so centre each log amount on the mean for its type.
    type_means = materialize(
        unblocked_events.groupBy("type").agg(avg("level").alias("usual"))
    )
    user_features = (
        join_lookup(unblocked_events, type_means, ["type"], "inner")
        .groupBy("user_id", floor_time("received_at", 5 * SECOND).alias("burst"))
        .agg(
            count("*").alias("events"),
            F.sum(col("level") - col("usual")).alias("excess"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("usable_events"),
            F.min("burst").alias("first_seen"),
            (F.sum("excess") / (F.sum("events") + 2)).alias("amount_level"),
            log(avg("events")).alias("events_per_burst"),
            log(count("*") / count_distinct(floor_time("burst", MINUTE))).alias(
                "bursts_per_minute"
            ),
        )
    )
    return (
        events.select("user_id")
        .distinct()
        .join(user_features, "user_id", "left")
        .join(blocks, "user_id", "left")
        .withColumn("was_blocked", col("blocked_since").isNotNull())
        .fillna(0)
    )
