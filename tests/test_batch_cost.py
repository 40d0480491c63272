"""Test that a micro-batch reads only stored rows near its own time range and user IDs, regardless of history size."""

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from tests.support import START, make_df, collect_task_metrics
from tillstream.operators.journeys import CHECKOUT, PURCHASE
from tillstream.sources.tables import KeyedTable
from tillstream.streaming.blocks import BlockList, UnblockedTotalsJob
from tillstream.streaming.job import RunSettings
from tillstream.streaming.journeys import CheckoutMatchJob, SessionJob


def count_rows_read(spark, folder, action):
    """Count the rows ``action`` reads from files and caches, using an event log in the new directory ``folder``."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, folder, action)
    )


def make_checkout_events(spark, offset_seconds, users):
    """Create one checkout and one purchase event per user, all with the same timestamp."""
    event_ts = timestamp_seconds(lit(int(START.timestamp()) + offset_seconds))
    return spark.range(2 * users, numPartitions=1).select(
        (col("id") + offset_seconds * 100_000).alias("record_id"),
        (col("id") % users).alias("user_id"),
        when(col("id") < users, CHECKOUT).otherwise(PURCHASE).alias("event_type"),
        event_ts.alias("event_ts"),
        event_ts.alias("received_at"),
        lit(1.0).alias("amount"),
        lit(False).alias("is_rule"),
    )


@pytest.mark.parametrize(
    "job_class", [SessionJob, CheckoutMatchJob, UnblockedTotalsJob]
)
def test_rows_read_per_batch_stay_bounded_as_history_grows(spark, tmp_path, job_class):
    job = job_class(
        spark, str(tmp_path / "output"), RunSettings(str(tmp_path / "checkpoint"))
    )

    def process_batch(batch_id, offset_seconds, users=10):
        job.process(
            job.prepare(make_checkout_events(spark, offset_seconds, users)), batch_id
        )

    def measure_second_batch_reads(batch_id, offset_seconds):
        process_batch(batch_id, offset_seconds)
        return count_rows_read(
            spark,
            tmp_path / f"log-{batch_id}",
            lambda: process_batch(batch_id + 1, offset_seconds + 1),
        )

    baseline_reads = measure_second_batch_reads(0, offset_seconds=0)
    process_batch(2, offset_seconds=3_600, users=5_000)
    reads_with_history = measure_second_batch_reads(3, offset_seconds=7_200)
    assert 0 < reads_with_history <= 2 * baseline_reads < 5_000


def test_small_batch_avoids_full_scan_of_large_block_list(spark, tmp_path):
    block_list = BlockList(spark, str(tmp_path / "blocks"))
    entry_counts = []

    def update_block_list(batch_df, batch_id):
        with block_list.updated(batch_df, batch_id) as entries_df:
            entry_counts.append(entries_df.count())

    update_block_list(
        make_checkout_events(spark, 0, users=1_000_000).withColumn(
            "is_rule", lit(True)
        ),
        0,
    )
    boundary_users_df = make_checkout_events(spark, 1, users=20).withColumn(
        "user_id", expr("pmod(user_id - 10, 1000001)")
    )
    assert (
        count_rows_read(
            spark, tmp_path / "log", lambda: update_block_list(boundary_users_df, 1)
        )
        < 50_000
    )
    assert entry_counts == [1_000_000, 19]


@pytest.mark.parametrize(
    "wanted",
    [[], [None, -(2**63), -4, -4, 2, 3, 7], range(512), range(-500, 500)],
    ids=len,
)
def test_lookup_returns_latest_version_for_small_and_large_key_sets(
    spark, tmp_path, wanted
):
    table = KeyedTable(spark, str(tmp_path / "table"), "id bigint, version int", ["id"])
    table.merge(spark.range(-600, 600, 2).withColumn("version", lit(0)))
    table.merge(
        make_df(
            spark,
            [(2, 1, True), (3, 1, False), (-4, 1, False)],
            f"{table.schema}, is_deleted boolean",
        )
    )
    actual_df = table.look_up(make_df(spark, [(key,) for key in wanted], "key bigint"))
    assert sorted(actual_df.collect()) == sorted(
        row for row in table.read().collect() if row.id in wanted
    )
