"""Tests for TTL totals and timers against a record-by-record reference implementation."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, timestamp_seconds

from tests import by_hand, odd_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    query_duckdb,
    make_df,
    collect_tuples,
)
from tillstream.functions.log_lines import format_two_decimals
from tillstream.functions.times import SECOND
from tillstream.operators.lifetime import with_ttl_totals
from tillstream.operators.timers import ReportPolicy, build_timer_runs
from tillstream.operators.user_stats import build_periodic_reports
from tillstream.plans import user_stats, user_stats_sql
from tillstream.schemas import RULE_SCHEMA, VALUE_EVENT_SCHEMA


def collect_running_totals(spark, *values):
    rows = [
        (n, timestamp_at(second), 1, None, amount, None)
        for n, (second, amount) in enumerate(values)
    ]
    events_df = make_df(spark, rows, VALUE_EVENT_SCHEMA)
    totals_df = with_ttl_totals(events_df, ["received_at", "record_id"])
    return collect_tuples(
        totals_df.orderBy("record_id").select("values_count", "current_sum")
    )


def test_value_expires_exactly_at_ttl(spark):
    values = (1, 1.0), (1, 2.0), (10.999999, 4.0), (11, 8.0), (21, 16.0)
    assert collect_running_totals(spark, *values) == [
        (1, 1.0),
        (2, 3.0),
        (3, 7.0),
        (2, 12.0),
        (1, 16.0),
    ]


def test_expired_large_value_causes_no_precision_loss(spark):
    assert collect_running_totals(spark, (1, 1e300), (5, 0.25), (12, 0.5))[-1] == (
        2,
        0.75,
    )


def test_ttl_totals_are_not_quadratic_for_hot_key(spark):
    events_df = spark.range(300_000).select(
        col("id").alias("record_id"),
        timestamp_micros(col("id") * 100).alias("received_at"),
        lit(1).alias("user_id"),
        lit(0.5).alias("amount"),
    )
    totals_df = with_ttl_totals(events_df, ["received_at", "record_id"])
    correct_df = totals_df.filter(
        "values_count = least(record_id + 1, 100000) AND current_sum = values_count / 2"
    )
    assert correct_df.count() == 300_000


@pytest.mark.parametrize(
    ("lifetime", "interval"), [(10, 5), (10, 3), (4, 15), (2.5, 0.4), (10, 7.25)]
)
def test_reports_match_reference_implementation(spark, lifetime, interval):
    events = odd_tables.value_log(seed=int(interval * 100))
    rules = odd_tables.rule_log(events)
    policy = ReportPolicy(int(lifetime * SECOND), int(interval * SECOND))
    reports_df = build_periodic_reports(
        make_df(spark, events, VALUE_EVENT_SCHEMA),
        make_df(spark, rules, RULE_SCHEMA),
        policy,
    )
    expected = by_hand.user_stats(events, rules, lifetime, interval)
    assert_same_rows(
        reports_df, [report for kind, *report in expected if kind == "tick"]
    )


def test_timer_spanning_all_event_gaps_is_not_quadratic(spark):
    events = [(n, timestamp_at(12 * n), 1, None, 1.0, None) for n in range(200)]
    reports_df = build_periodic_reports(
        make_df(spark, events, VALUE_EVENT_SCHEMA),
        make_df(spark, [], RULE_SCHEMA),
        ReportPolicy(),
    )
    assert_same_rows(
        reports_df,
        [
            report
            for kind, *report in by_hand.user_stats(events, [], 10, 5)
            if kind == "tick"
        ],
    )
    log_df = spark.range(200_000).select(
        lit(1).alias("user_id"), timestamp_seconds(12 * col("id")).alias("at")
    )
    assert (
        build_timer_runs(log_df, "at", ReportPolicy()).filter("due < expiry").count()
        == 200_000
    )


def test_amounts_are_formatted_with_two_decimals(spark):
    numbers = [
        0.0,
        -0.0,
        0.004,
        -0.004,
        0.07,
        0.29,
        0.996,
        19.99,
        -3.5,
        999_999_999.999,
        1e9,
        1e15,
        1e19,
        0.1 + 0.2,
    ]
    formatted_df = make_df(spark, zip(numbers), "number double").select(
        format_two_decimals(col("number"))
    )
    assert_same_rows(formatted_df, [(f"{number:.2f}",) for number in numbers])


def test_wall_clock_job_processes_all_messages_and_reports_unblocked_users(
    spark, shop_dir
):
    rows = collect_tuples(user_stats.user_stats_wall_clock_job(spark, shop_dir))
    expected = collect_tuples(
        query_duckdb(shop_dir, user_stats_sql.USER_STATS_BLOCKING_JOB)
    )
    assert_same_rows(
        *(
            [(*row[:2], *row[3:6]) for row in result if row[0] != "tick"]
            for result in (rows, expected)
        )
    )
    blocked_users = {user_id for kind, user_id, *_ in rows if kind == "rule"}
    accepted_events = [
        (user_id, amount)
        for kind, user_id, _, _, amount, *_ in rows
        if kind == "event" and user_id not in blocked_users
    ]
    amounts_by_user = {
        user_id: [
            amount
            for event_user_id, amount in accepted_events
            if event_user_id == user_id
        ]
        for user_id in dict(accepted_events)
    }
    reports = {
        (user_id, count, total)
        for kind, user_id, *_, count, total in rows
        if kind == "tick"
    }
    assert_same_rows(
        {(user_id, count, round(total, 6)) for user_id, count, total in reports},
        [
            (user_id, len(values), sum(values))
            for user_id, values in amounts_by_user.items()
        ],
    )
