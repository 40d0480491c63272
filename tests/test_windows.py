"""Tests for window firings with custom policies and extreme timestamps, and for approximate window metrics."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from tests import by_hand, odd_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    stored,
    collect_tuples,
)
from tillstream.functions.log_lines import format_firing_line
from tillstream.functions.times import SECOND
from tillstream.jobs.table_upkeep import repair_window_counts, window_count_table
from tillstream.operators import lateness, traffic
from tillstream.operators.lateness import WindowPolicy
from tillstream.plans import windows
from tillstream.schemas import ACTIVITY_SCHEMA


def compute_firings(spark, event_times, policy):
    rows = [(n, timestamp_at(0), event_ts) for n, event_ts in enumerate(event_times)]
    events_df = make_df(
        spark, rows, "record_id bigint, received_at timestamp, event_ts timestamp"
    )
    return lateness.compute_window_firings(
        lateness.aggregate_window_counts(
            lateness.classify_lateness(events_df, policy), policy
        ),
        policy,
    )


@pytest.mark.parametrize("settings", [(10, 0, 0), (1, 7, 3), (0.5, 1, 20), (60, 2, 5)])
def test_firings_match_reference_implementation(spark, settings):
    event_times = [row[5] for row in odd_tables.activity_log(seed=11)]
    policy = WindowPolicy(*(int(seconds * SECOND) for seconds in settings))
    assert_same_rows(
        compute_firings(spark, event_times, policy),
        by_hand.count_windows(event_times, *settings)[0],
    )


def test_firings_handle_event_time_jump_from_pre_epoch_to_far_future(spark):
    pre_epoch_ts = by_hand.EPOCH - 60 * by_hand.SECOND
    event_times = [
        pre_epoch_ts,
        pre_epoch_ts + 13 * by_hand.SECOND,
        timestamp_at(0),
        datetime(9000, 1, 1, tzinfo=UTC),
        timestamp_at(1),
    ]
    firings_df = compute_firings(spark, event_times, WindowPolicy())
    assert_same_rows(firings_df, by_hand.count_windows(event_times, 10, 2, 5)[0])
    assert min(collect_tuples(firings_df.select(format_firing_line())))[0] == (
        "window_start=1969-12-31T23:59:00Z window_end=1969-12-31T23:59:10Z total_messages=1 watermark=MIN_WATERMARK"
    )


@pytest.mark.parametrize("settings", [{"size": 0}, {"disorder": -1}, {"lateness": -1}])
def test_window_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        WindowPolicy(**settings)


def test_window_count_repair_is_idempotent(spark, tmp_path):
    table = window_count_table(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            [
                (timestamp_at(0), timestamp_at(10), 4, 0),
                (timestamp_at(10), timestamp_at(20), 2, 0),
            ],
            table.schema,
        )
    )
    dropped_df = make_df(
        spark,
        [
            (timestamp_at(10), timestamp_at(20), None, 3),
            (timestamp_at(20), timestamp_at(30), None, 1),
        ],
        table.schema,
    )
    for _ in range(2):
        repaired_df = repair_window_counts(table, dropped_df).select(
            "window_start", "total_messages", "repair"
        )
        assert_same_rows(
            repaired_df,
            [
                (timestamp_at(0), 4, "none"),
                (timestamp_at(10), 5, "updated"),
                (timestamp_at(20), 1, "inserted"),
            ],
        )


@pytest.mark.parametrize(
    ("baseline", "count", "verdict"),
    [
        ([2], 2, "normal"),
        ([2], 3, "high"),
        ([2], 1, "low"),
        ([4, 6], 8, "normal"),
        ([4, 6], 9, "high"),
        ([4, 6], 2, "normal"),
    ],
)
def test_exactly_three_standard_deviations_is_not_an_anomaly(
    spark, baseline, count, verdict
):
    counts = [*baseline * (30 // len(baseline)), count]
    events = [
        (0, timestamp_at(0), None, 1, None, timestamp_at(60 * minute))
        for minute, n in enumerate(counts)
        for _ in range(n)
    ]
    classified_df = traffic.detect_volume_anomalies(
        make_df(spark, events, ACTIVITY_SCHEMA)
    )
    assert collect_tuples(classified_df.select("minute_start", "verdict")) == [
        (timestamp_at(1800), verdict)
    ]


def test_final_counts_are_between_guaranteed_and_total_counts(spark, data_dir):
    event_times = [
        row[5]
        for row in sorted(
            stored(data_dir, "activity_log"), key=lambda row: (row[1], row[0])
        )
    ]
    lower_bounds, upper_bounds = (
        by_hand.count_windows(event_times, 10, 2, lateness)[2]
        for lateness in (5, 10**6)
    )
    rows = collect_tuples(windows.window_final_stream(spark, data_dir))
    emitted_ends = [end for _, end, _ in rows]
    closed_ends = {
        end for end in upper_bounds if end + 7 * by_hand.SECOND <= max(event_times)
    }
    assert (
        len(emitted_ends) == len(set(emitted_ends))
        and closed_ends & set(lower_bounds) <= set(emitted_ends) <= closed_ends
    )
    assert all(
        max(lower_bounds[end], 1) <= total <= upper_bounds[end]
        for _, end, total in rows
    )


def test_delay_quantiles_are_within_rank_error_tolerance(spark, large_shop_dir):
    delays_by_hour = defaultdict(list)
    for _, received_at, _, _, _, event_ts in stored(large_shop_dir, "activity_log"):
        delays_by_hour[received_at.replace(minute=0, second=0, microsecond=0)].append(
            (received_at - event_ts) // by_hand.MILLISECOND
        )
    rows = collect_tuples(windows.approx_arrival_delay_quantiles(spark, large_shop_dir))
    levels = (500, 900, 990, 999)
    assert sorted(row[:2] for row in rows) == [
        (hour, level) for hour in sorted(delays_by_hour) for level in levels
    ]
    for hour, per_mille, arrival_count, delay in rows:
        sorted_delays = sorted(delays_by_hour[hour])
        tolerance = 0.0005 * arrival_count + 1
        assert arrival_count == len(sorted_delays) and delay in sorted_delays
        rank = per_mille / 1000 * arrival_count
        assert (
            bisect_left(sorted_delays, delay) + 1 - tolerance
            <= rank
            <= bisect_right(sorted_delays, delay) + tolerance
        )


def test_distinct_users_per_window_are_within_five_percent(spark, large_shop_dir):
    users_by_window = defaultdict(list)
    for _, _, _, user_id, _, event_ts in stored(large_shop_dir, "activity_log"):
        users_by_window[
            event_ts.replace(minute=event_ts.minute // 5 * 5, second=0, microsecond=0)
        ].append(user_id)
    rows = collect_tuples(
        windows.approx_window_distinct_users_stream(spark, large_shop_dir)
    )
    totals = [(start, total) for start, _, total, _ in rows]
    assert_same_rows(
        totals, [(start, len(user_ids)) for start, user_ids in users_by_window.items()]
    )
    assert all(
        estimate == pytest.approx(len(set(users_by_window[start])), rel=0.05, abs=2)
        for start, _, _, estimate in rows
    )
