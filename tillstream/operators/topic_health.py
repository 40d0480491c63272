"""Health checks for raw topics: offsets, duplicates, keys, schema drift, out-of-order events and delivery.

Unless noted otherwise, messages must have a ``source_table`` column identifying their topic.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    spark_partition_id,
    transform,
    unhex,
)

from tillstream.frames import materialize, union_all
from tillstream.functions.json_values import json_type, parse_untyped_fields
from tillstream.functions.numbers import floor_to, sum_or_zero
from tillstream.functions.times import MILLISECOND, elapsed_millis
from tillstream.operators.decoding import (
    ACTIVITY_PAYLOAD,
    JsonField,
    decode_strict,
    get_user_column,
)
from tillstream.operators.skew import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range, offset gaps, null values and payload bytes per topic partition."""
    keys = ["source_table", "partition_no"]
    # Pack offsets into 64-bit bitmaps before any shuffle or sort.
    blocks = materialize(
        messages.groupBy(*keys, floor_to(col("msg_offset"), 64).alias("block")).agg(
            expr("bit_or(shiftleft(1L, int(pmod(msg_offset, 64))))").alias("present"),
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(col("msg_value").isNull()).alias("null_values"),
            sum_or_zero(length("msg_value")).alias("value_bytes"),
        )
    )
    with_previous_offset = with_running_aggregates(
        blocks,
        keys,
        ["block"],
        previous=RunningAggregate("max", col("last_offset"), WindowFrame.BEFORE),
    )
    gaps_in_block = transform(
        regexp_extract_all(F.bin("present"), lit("(0+)1")), lambda zeros: length(zeros)
    )
    gap_before_block = coalesce(col("first_offset") - col("previous") - 1, lit(0))
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    message_count = F.sum("messages")
    return with_previous_offset.groupBy(*keys).agg(
        message_count.alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (F.sum(size(gaps_in_block)) + count_if(gap_before_block > 0)).alias("gaps"),
        (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
        F.max(greatest(array_max(gaps_in_block), gap_before_block)).alias(
            "longest_gap"
        ),
        F.sum("null_values").alias("null_values"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def summarise_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Count distinct non-empty ``payloads``, resent payloads and duplicate messages per topic.

    Only a digest of each payload is shuffled. ``longest_wait_ms`` is the longest time between a payload's
    first and last arrival, which is how long deduplication state must be retained.
    """
    payloads = (
        messages.filter(length("msg_value") > 0)
        .groupBy("source_table", unhex(sha2("msg_value", 256)).alias("digest"))
        .agg(
            count("*").alias("copies"),
            elapsed_millis(F.min("broker_ts"), F.max("broker_ts")).alias("wait_ms"),
        )
    )
    return payloads.groupBy("source_table").agg(
        count("*").alias("payloads"),
        count_if(col("copies") > 1).alias("resent_payloads"),
        F.sum(col("copies") - 1).alias("surplus_messages"),
        F.max("wait_ms").alias("longest_wait_ms"),
    )


def audit_delivery(
    messages: DataFrame, written: DataFrame, set_aside: DataFrame
) -> DataFrame:
    """Check, per partition of one topic, that each message appears exactly once across ``written`` and ``set_aside``.

    ``lost`` counts messages missing from both; ``surplus`` counts duplicate rows and rows with no source message.
    """
    datasets = {"messages": messages, "written": written, "set_aside": set_aside}
    totals = [sum_or_zero(name).alias(name) for name in datasets]
    tagged_dfs = (
        df.select("partition_no", "msg_offset", lit(1).alias(name))
        for name, df in datasets.items()
    )
    count_diff = col("written") + col("set_aside") - col("messages")
    return (
        union_all(*tagged_dfs)
        .groupBy("partition_no", "msg_offset")
        .agg(*totals)
        .groupBy("partition_no")
        .agg(
            *totals,
            count_if(count_diff < 0).alias("lost"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus"),
        )
    )


def key_mismatches(messages: DataFrame, payload: Sequence[JsonField]) -> DataFrame:
    """Return valid messages whose key does not match the payload's user id byte for byte."""
    expected_key = col(get_user_column(payload)).cast("string")
    return (
        decode_strict(messages, payload)
        .filter(~col("msg_key").eqNullSafe(expected_key.cast("binary")))
        .select(
            "source_table",
            "partition_no",
            "msg_offset",
            F.hex("msg_key").alias("key_hex"),
            expected_key.alias("expected_key"),
        )
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the count and first and last seen times per topic, top-level JSON field and JSON type."""
    fields = explode(parse_untyped_fields(col("msg_value"))).alias(
        "field_name", "value"
    )
    return (
        messages.select("source_table", "broker_ts", fields)
        .groupBy(
            "source_table", "field_name", json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def estimate_hot_keys(
    messages: DataFrame, share_threshold: float = 0.01, mergers: int = 256
) -> DataFrame:
    """Return all keys with at least ``share_threshold`` of their topic's keyed messages, and none below half that.

    Only frequent-item sketches are shuffled. Each has an error below a tenth of ``share_threshold``, and they
    are merged in two stages so that no single task receives all of a topic's sketches.
    """
    max_tracked = ceil(30 / share_threshold)
    top_k = ceil(2 / share_threshold)
    sketches = (
        messages.filter(col("msg_key").isNotNull())
        .withColumn("merger", spark_partition_id() % mergers)
        .groupBy("source_table", "merger")
        .agg(
            count("*").alias("keyed"),
            expr(f"approx_top_k_accumulate(hex(msg_key), {max_tracked}) AS sketch"),
        )
        .groupBy("source_table")
        .agg(
            F.sum("keyed").alias("keyed"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    return (
        sketches.select(
            "source_table",
            expr(f"inline(approx_top_k_estimate(sketch, {top_k}))"),
            "keyed",
        )
        .toDF("source_table", "key_hex", "approx_messages", "keyed_messages")
        .filter(
            col("approx_messages") >= col("keyed_messages") * share_threshold * 0.75
        )
    )


def measure_partition_disorder(messages: DataFrame, max_lateness: int) -> DataFrame:
    """Measure out-of-order events in each partition of one activity topic, and its lag behind the latest event."""
    events = materialize(
        decode_strict(messages, ACTIVITY_PAYLOAD).select(
            "partition_no", "msg_offset", "event_ts_ms"
        )
    )
    running_max_ts = RunningAggregate("max", col("event_ts_ms"))
    lateness_ms = col("latest") - col("event_ts_ms")
    return (
        with_running_aggregates(
            events, ["partition_no"], ["msg_offset"], latest=running_max_ts
        )
        .groupBy("partition_no")
        .agg(
            count("*").alias("event_count"),
            count_if(lateness_ms > 0).alias("out_of_order"),
            count_if(lateness_ms * MILLISECOND > max_lateness).alias("beyond_bound"),
            F.max(lateness_ms).alias("max_behind_ms"),
            F.max("event_ts_ms").alias("latest"),
        )
        .withColumn(
            "trails_by_ms", events.agg(F.max("event_ts_ms")).scalar() - col("latest")
        )
        .drop("latest")
    )
