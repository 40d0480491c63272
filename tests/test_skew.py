"""Skew-aware running aggregates and lookup joins split hot keys without changing the results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import assert_same_rows, make_df, session_settings
from tillstream.frames import replicate_rows
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    fits_broadcast,
    join_lookup,
    with_running_aggregates,
)
from tillstream.session import BROADCAST_BYTES

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    rng = Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "c"]
    rows = [
        (
            rng.choice(keys),
            rng.choice("aé😀Z"),
            n,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for n in range(900)
    ]
    return make_df(spark, rows, "key string, major string, minor bigint, value bigint")


def largest_task_share(df):
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_native_window_functions(as_if_huge, skewed, keys):
    frame_bounds = {
        WindowFrame.UP_TO_HERE: (Window.unboundedPreceding, 0),
        WindowFrame.BEFORE: (Window.unboundedPreceding, -1),
        WindowFrame.AFTER: (1, Window.unboundedFollowing),
    }
    window = Window.partitionBy(*keys).orderBy("major", "minor")
    functions = ("sum", "min", "max")
    aggregates = {
        f"{name}_{frame.name}": RunningAggregate(name, col("value"), frame)
        for name in functions
        for frame in WindowFrame
    }
    expected_columns = {
        name: spec.aggregate(spec.value).over(
            window.rowsBetween(*frame_bounds[spec.rows])
        )
        for name, spec in aggregates.items()
    }
    assert_same_rows(
        with_running_aggregates(skewed, keys, ["major", "minor"], **aggregates),
        skewed.withColumns(expected_columns).toArrow(),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_single_group_with_tied_timestamps_is_split_across_partitions(spark, keys):
    df = spark.range(1_000_000).select(
        "id", (col("id") * 0).alias("key"), lit(7).alias("instant")
    )
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = with_running_aggregates(
            df, keys, ["instant", "id"], number=RunningAggregate("sum", lit(1))
        )
        assert numbered_df.filter("number != id + 1").isEmpty()
        assert largest_task_share(numbered_df) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, as_if_huge, skewed, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], "key string, found int"
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).toArrow(),
    )


def test_large_lookup_join_splits_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(0, 90_000, 1, 16).select(
        when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(90_000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.6
        assert largest_task_share(join_lookup(df, lookup_df, ["key"])) < 0.1


def test_broadcast_size_check_counts_string_bytes(spark):
    with session_settings(spark, {BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(make_df(spark, [("short",)] * 10, "text string"))
        assert not fits_broadcast(make_df(spark, [("long" * 300,)], "text string"))


def test_replicate_rows_numbers_copies_across_chunk_boundaries(spark):
    counts = [1, 3, 4, 7]
    replicated_df = replicate_rows(
        make_df(spark, zip(counts), "n bigint"), "n", "copy_no", chunk=3
    )
    assert_same_rows(
        replicated_df, [(n, copy_no) for n in counts for copy_no in range(1, n + 1)]
    )
