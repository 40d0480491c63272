"""Tests for approximate aggregates and ML models, with predictions evaluated on holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.by_hand import area_under_roc
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    stored,
    collect_tuples,
)
from tillstream.models.block_risk import score_users
from tillstream.models.purchase_propensity import score_holdout_events
from tillstream.models.recommendations import recommend
from tillstream.models.traffic_forecast import backtest
from tillstream.plans import predictions, predictions_sql, sales, sales_sql
from tillstream.sources.parquet import read_table


@pytest.mark.parametrize(
    ("data", "least_area"), [("large_shop_dir", 0.8), ("odd_dir", 0)]
)
def test_purchase_propensity_meets_min_auc_on_holdout_events(
    spark, request, data, least_area
):
    data_dir = request.getfixturevalue(data)
    rows = collect_tuples(predictions.purchase_propensity_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        query_duckdb(data_dir, predictions_sql.LABELLED_HOLDOUT_EVENTS),
    )
    *_, labels, scores = zip(*rows)
    assert (
        0 <= min(scores) <= max(scores) <= 1
        and area_under_roc(labels, scores) >= least_area
    )


def test_scores_and_forecasts_do_not_leak_future_data(spark, shop_dir):
    events_df = read_table(spark, shop_dir, "activity_log")
    max_event_ts = max(row[5] for row in stored(shop_dir, "activity_log"))
    cutoff = max_event_ts.replace(second=0, microsecond=0) - timedelta(minutes=30)
    altered_type = when(col("event_ts") >= cutoff, "purchase").otherwise(
        col("event_type")
    )
    altered_df = events_df.withColumn("event_type", altered_type)
    pre_cutoff_df = events_df.filter(col("event_ts") < cutoff).select("record_id")
    assert_same_rows(
        *(
            score_holdout_events(df).join(pre_cutoff_df, "record_id").drop("label")
            for df in (events_df, altered_df)
        )
    )
    forecasts = (backtest(df).drop("total_messages") for df in (events_df, altered_df))
    assert_same_rows(
        *(
            forecast_df.filter(col("minute_start") <= cutoff)
            for forecast_df in forecasts
        )
    )


@pytest.mark.parametrize(
    ("data", "least_area"), [("large_shop_dir", 0.7), ("shop_dir", 0.6), ("odd_dir", 0)]
)
def test_block_risk_meets_min_auc_on_unseen_users(spark, request, data, least_area):
    data_dir = request.getfixturevalue(data)
    rows = collect_tuples(predictions.block_risk_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        query_duckdb(data_dir, predictions_sql.LABELLED_USERS),
    )
    _, labels, _, risk_scores = zip(*rows)
    assert (
        0 <= min(risk_scores) <= max(risk_scores) <= 1
        and area_under_roc(labels, risk_scores) >= least_area
    )


def test_block_risk_ignores_user_ids_and_post_block_events(spark, shop_dir):
    events_df = read_table(spark, shop_dir, "value_log")
    rules_df = read_table(spark, shop_dir, "rule_log")
    first_block_df = rules_df.groupBy(col("blocked_user").alias("user_id")).agg(
        F.min("received_at").alias("since")
    )
    column_overrides = {
        "user_id": -col("user_id"),
        "amount": expr("if(received_at > since, 1e6, amount)"),
    }
    altered_scores_df = score_users(
        events_df.join(first_block_df, "user_id", "left").withColumns(column_overrides),
        rules_df.withColumn("blocked_user", -col("blocked_user")),
    )
    assert_same_rows(
        altered_scores_df.withColumn("user_id", -col("user_id")),
        score_users(events_df, rules_df),
    )


def test_forecast_outperforms_training_mean_baseline(spark, large_shop_dir):
    events = stored(large_shop_dir, "activity_log")
    counts = Counter(
        (event_ts.replace(second=0, microsecond=0), event_type)
        for *_, event_type, event_ts in events
    )
    minutes = sorted({minute for minute, _ in counts})
    holdout_minutes = [minutes[-1] - timedelta(minutes=lag) for lag in range(60)]
    training_means = Counter()
    for (minute, event_type), count in counts.items():
        if minute < holdout_minutes[-1] and event_type is not None:
            training_means[event_type] += count / (
                (holdout_minutes[-1] - minutes[0]) / timedelta(minutes=1)
            )
    rows = collect_tuples(predictions.traffic_forecast(spark, large_shop_dir))
    expected = [
        (minute, event_type, counts[minute, event_type])
        for minute in holdout_minutes
        for event_type in training_means
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    forecast_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - training_means[event_type]) for _, event_type, actual, _ in rows
    )
    assert min(row[3] for row in rows) >= 0 and forecast_error <= 0.6 * baseline_error


@pytest.mark.parametrize("data", ["large_shop_dir", "shop_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_tuples(predictions.customer_segments(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [
            row[:4]
            for row in collect_tuples(query_duckdb(data_dir, sales_sql.CUSTOMER_RFM))
        ],
    )
    features, segments = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = [features[segments == segment].mean(axis=0) for segment in range(5)]
    distances = np.array(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert distances[segments, np.arange(len(rows))].sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize(
    ("data", "least_ratio"), [("large_shop_dir", 0.8), ("odd_dir", 0)]
)
def test_recommendations_exclude_past_purchases_and_meet_min_hit_rate(
    spark, request, data, least_ratio
):
    data_dir = request.getfixturevalue(data)
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, code, is_held_out in collect_tuples(
        query_duckdb(data_dir, predictions_sql.PURCHASES_WITH_HOLD_OUT)
    ):
        (holdout if is_held_out else history)[customer].add(code)
    for customer, *entry in sorted(
        collect_tuples(predictions.product_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(entry)

    buyer_counts = Counter(code for codes in history.values() for code in codes)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    hits = baseline_hits = 0
    assert recommendations.keys() <= history.keys()
    for customer, purchased in history.items():
        unseen = [code for code in popular_codes if code not in purchased]
        codes, scores = {code for _, code, _ in recommendations[customer]}, [
            score for _, _, score in recommendations[customer]
        ]
        assert [rank for rank, _, _ in recommendations[customer]] == list(
            range(1, len(unseen[:10]) + 1)
        )
        assert (
            len(codes) == len(scores)
            and codes <= set(unseen)
            and scores == sorted(scores, reverse=True)
        )
        hits += bool(codes & holdout[customer])
        baseline_hits += bool(set(unseen[:10]) & holdout[customer])
    assert hits >= least_ratio * baseline_hits


def test_recommendations_match_customer_purchase_category(spark):
    rng, categories = Random(1), "ABC"
    purchases = [
        (customer, f"{categories[customer % 3]}{n}")
        for customer in range(300)
        for n in rng.sample(range(30), 8)
    ]
    recommendations = collect_tuples(
        recommend(make_df(spark, purchases, "customer_id bigint, stock_code string"))
    )
    assert len(recommendations) == 3000
    assert (
        np.mean(
            [
                code[0] == categories[customer % 3]
                for customer, _, code, _ in recommendations
            ]
        )
        > 0.95
    )


def test_approx_rolling_customer_counts_are_within_five_percent(spark, large_shop_dir):
    exact = collect_tuples(
        query_duckdb(large_shop_dir, sales_sql.EXACT_ROLLING_CUSTOMERS)
    )
    estimates = collect_tuples(
        sales.approx_rolling_active_customers(spark, large_shop_dir)
    )
    expected = {(day, window_size): count for day, window_size, count in exact}
    assert len(estimates) == len(expected)
    assert {
        (day, window_size): count for day, window_size, count in estimates
    } == pytest.approx(expected, rel=0.05, abs=2)
