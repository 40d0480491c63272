"""Tests for log, archive and dead-letter replay, delivery audits, and hot key detection."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests import by_hand
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    stored,
    collect_tuples,
)
from tillstream.operators import decoding, messages, repairs, topic_health
from tillstream.plans import ingest, topics
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.parquet import read_table
from tillstream.sources.topics import FolderTopic


def test_replayed_activity_messages_match_stored_values(spark, data_dir):
    rows = collect_tuples(topics.activity_publish_json(spark, data_dir))
    expected = [
        (
            record_id,
            str(user_id),
            event_id,
            user_id,
            event_type,
            event_ts.isoformat().replace("+00:00", "Z"),
        )
        for record_id, _, event_id, user_id, event_type, event_ts in stored(
            data_dir, "activity_log"
        )
    ]
    assert_same_rows([(*row[:2], *row[3:]) for row in rows], expected)
    field_names = ("event_id", "user_id", "event_type", "event_time")
    assert all(json.loads(row[2]) == dict(zip(field_names, row[3:])) for row in rows)


def test_replayed_value_and_rule_messages_match_stored_values(spark, data_dir):
    rows = collect_tuples(topics.value_and_rule_publish_json(spark, data_dir))
    values = stored(data_dir, "value_log")
    rules = stored(data_dir, "rule_log")
    expected = [
        ("user-values", record_id, str(user_id), user_id, *rest)
        for record_id, _, user_id, *rest in values
    ]
    expected += [
        ("block-rules", record_id, str(user_id), user_id, None, None, None)
        for record_id, _, user_id in rules
    ]
    assert_same_rows([(*row[:3], *row[4:]) for row in rows], expected)
    field_names = {
        "user-values": ("userId", "eventType", "value", "timestamp"),
        "block-rules": ("blockedUser",),
    }
    assert all(
        json.loads(row[3]) == dict(zip(field_names[row[0]], row[4:])) for row in rows
    )


def test_replay_round_trip_preserves_records_and_order(spark, shop_dir, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(
        messages.activity_messages(read_table(spark, shop_dir, "activity_log"))
    )
    decoded_df = (
        decoding.activity_events(topic.read())
        .orderBy("record_id")
        .drop("record_id", "partition_no")
    )
    log_rows = sorted(
        stored(shop_dir, "activity_log"), key=lambda row: (row[1], row[0])
    )
    assert collect_tuples(decoded_df) == [row[1:] for row in log_rows]


def test_archive_replay_preserves_messages_and_order(spark, data_dir):
    def to_hex(raw):
        return None if raw is None else raw.hex().upper()

    replayed = sorted(
        collect_tuples(topics.topic_archive_replay(spark, data_dir)),
        key=lambda row: (row[2], *row[:2]),
    )
    source_rows = sorted(
        stored(data_dir, "activity_topic"), key=lambda row: (row[3], row[1], row[0])
    )
    expected = [(row[1], row[3], to_hex(row[5]), to_hex(row[6])) for row in source_rows]
    assert [(row[0], *row[2:]) for row in replayed] == expected


def test_replay_preserves_order_of_timestamp_ties_across_partitions(spark, tmp_path):
    archived_rows = [
        (50 - n, n % 9, "t", timestamp_at(n // 20), 1, b"key", b"%d" % n, "t")
        for n in range(50)
    ]
    topic = FolderTopic(spark, str(tmp_path))
    order_cols = ("broker_ts", "partition_no", "msg_offset")
    archive_df = make_df(spark, archived_rows, f"{MESSAGE_SCHEMA}, source_table string")
    topic.publish(messages.select_archived_messages(archive_df, "t"))
    before, after = (
        collect_tuples(df.orderBy(*order_cols).select("partition_no", "msg_value"))
        for df in (archive_df, topic.read())
    )
    assert after == before


def test_repair_skips_trailing_text_and_colliding_field_names(spark):
    # Synthetic, deliberately malformed rules.
    payloads = [b'{"blockedUser":1}{"blockedUser":2}', b'{"blockedUser":3} not really']
    payloads += [
        b'{"blockedUser":5}, {"blockedU',
        b"{'blockedUser': 6} {}",
        b'{"BLOCKEDUSER": 7, "blockeduser": 8}',
    ]
    topic_df = make_df(
        spark,
        [(None, payload) for payload in payloads],
        "msg_key binary, msg_value binary",
    )
    dead_letters_df = decoding.dead_letters(topic_df, decoding.RULE_PAYLOAD)
    assert (
        dead_letters_df.count() == 5
        and repairs.repair_dead_letters(
            dead_letters_df, decoding.RULE_PAYLOAD
        ).isEmpty()
    )


def test_repair_fixes_only_quotes_and_field_name_case(spark):
    # Synthetic, deliberately malformed messages.
    repairable = [
        b"""{'userId': '7', 'eventType': "it's", 'value': 1.5, 'timestamp': null}""",
        b'{"USERID": 8, "eventtype": "a", "Value": true, "timestamp": "t", "extra": 1}',
    ]
    unrepairable = [
        None,
        b"[1]",
        b"{'userId': 7, 'eventType': 'a', 'value': 1.5, 'timestamp': 't'",
        b"{'userId': 7, 'eventType': 'a', 'value': NaN, 'timestamp': 't'}",
        b"{'userId': 7, 'eventType': '\xff', 'value': 1.5, 'timestamp': 't'}",
        b'{"USERID": "7.5", "eventType": "a", "value": 1.5, "timestamp": "t"}',
        b'{"USERID": 7, "value": 1.5, "timestamp": "t"}',
    ]
    topic_df = make_df(
        spark,
        [(None, value) for value in repairable + unrepairable],
        "msg_key binary, msg_value binary",
    )
    repaired_df = repairs.repair_dead_letters(
        decoding.dead_letters(topic_df, decoding.VALUE_PAYLOAD), decoding.VALUE_PAYLOAD
    )
    assert [
        (key, json.loads(value)) for key, value in sorted(collect_tuples(repaired_df))
    ] == [
        (b"7", {"userId": "7", "eventType": "it's", "value": 1.5, "timestamp": None}),
        (b"8", {"userId": 8, "eventType": "a", "value": True, "timestamp": "t"}),
    ]


def test_retry_topics_contain_repaired_dead_letters(spark, shop_dir):
    expected = []
    for table, payload in topics.STRICT_TOPICS.items():
        canonical_names = {field.name.lower(): field.name for field in payload}
        for *_, broker_ts, _, _, value in stored(shop_dir, table):
            parsed = (
                by_hand.parse_json_object(value)
                or by_hand.parse_json_object((value or b"").replace(b"'", b'"'))
                or {}
            )
            normalized = json.dumps(
                {
                    canonical_names.get(name.lower()): field
                    for name, field in parsed.items()
                }
            ).encode()
            if by_hand.validate_message(value, payload)[1] and (
                fields := by_hand.validate_message(normalized, payload)[0]
            ):
                expected.append((table, broker_ts, *fields))
    actual = []
    for topic, broker_ts, _, text in collect_tuples(
        topics.topic_dead_letter_replay(spark, shop_dir)
    ):
        table = topic.removesuffix("_retry")
        actual.append(
            (
                table,
                broker_ts,
                *by_hand.validate_message(text.encode(), topics.STRICT_TOPICS[table])[
                    0
                ],
            )
        )
    assert expected
    assert_same_rows(actual, expected)


def test_delivery_audit_detects_missing_duplicate_and_unknown_messages(spark):
    def make_offsets_df(*offsets):
        return make_df(
            spark,
            [(0, offset) for offset in offsets],
            "partition_no int, msg_offset bigint",
        )

    audit_df = topic_health.audit_delivery(
        make_offsets_df(1, 2, 3, 4, 5),
        written=make_offsets_df(1, 1, 2, 9),
        set_aside=make_offsets_df(2, 3),
    )
    assert collect_tuples(audit_df) == [(0, 5, 4, 2, 2, 3)]


def test_avro_ingest_passes_delivery_audit(spark, odd_dir):
    valid_flags = defaultdict(list)
    for _, partition, *_, value in stored(odd_dir, "invoice_avro_topic"):
        valid_flags[partition].append(
            value is None or by_hand.decode_avro_line(value) is not None
        )
    expected = [
        (partition, len(flags), sum(flags), flags.count(False), 0, 0)
        for partition, flags in valid_flags.items()
    ]
    assert_same_rows(ingest.invoice_ingest_audit(spark, odd_dir), expected)


def assert_hot_keys(reported, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= total / 100} <= {
        key for _, key, _, _ in reported
    }
    for _, key, estimate, keyed_count in reported:
        assert (
            keyed_count == total
            and exact_counts[key] >= total / 200
            and estimate == pytest.approx(exact_counts[key], abs=total / 200)
        )


def test_detects_hot_keys_in_every_topic(spark, data_dir):
    rows = collect_tuples(topics.approx_hot_topic_keys(spark, data_dir))
    for table in topics.ALL_TOPICS:
        exact_counts = Counter(
            row[5].hex().upper()
            for row in stored(data_dir, table)
            if row[5] is not None
        )
        assert_hot_keys([row for row in rows if row[0] == table], exact_counts)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = expr(
        "binary(CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 201 = 1 THEN 'warm' ELSE string(id) END)"
    )
    topic_df = spark.range(0, 200_000, 1, 16).select(
        lit("topic").alias("source_table"), key.alias("msg_key")
    )
    exact_counts = Counter(
        key for (key,) in collect_tuples(topic_df.select(F.hex("msg_key")))
    )
    assert_hot_keys(
        collect_tuples(topic_health.estimate_hot_keys(topic_df, mergers=4)),
        exact_counts,
    )
