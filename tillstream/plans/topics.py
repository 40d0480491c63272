"""Plans to decode, replay, archive and audit the shop's topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, sha2

from tillstream.frames import union_all
from tillstream.operators import decoding, repairs, topic_health
from tillstream.operators.decoding import (
    ACTIVITY_PAYLOAD,
    RULE_PAYLOAD,
    VALUE_PAYLOAD,
    JsonField,
)
from tillstream.operators.lateness import WindowPolicy
from tillstream.operators.messages import (
    activity_messages,
    select_archived_messages,
    rule_messages,
    value_messages,
)
from tillstream.plans.workspace import Workspace
from tillstream.sources.parquet import read_table, stream_table
from tillstream.sources.topics import FolderTopic, key_and_value_hex
from tillstream.streaming.current_tables import LatestPerKeyJob
from tillstream.streaming.ingest import ArchiveJob
from tillstream.streaming.ordered import MergedLogJob, union_topics

STRICT_TOPICS = {
    "activity_topic": ACTIVITY_PAYLOAD,
    "value_topic": VALUE_PAYLOAD,
    "rule_topic": RULE_PAYLOAD,
}
JSON_TOPICS = ("invoice_json_topic", *STRICT_TOPICS)
ALL_TOPICS = ("invoice_avro_topic", *JSON_TOPICS)


def activity_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid activity topic messages into typed events, with event time in epoch milliseconds."""
    return _read_decoded_topic(spark, data_dir, "activity_topic").drop("broker_ts")


def value_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid value topic messages into typed events."""
    return _read_decoded_topic(spark, data_dir, "value_topic")


def rule_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the blocked user from each valid rule topic message."""
    return _read_decoded_topic(spark, data_dir, "rule_topic")


def activity_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored activity events as JSON and read the messages back with their parsed fields."""
    topic = Workspace(spark, "activity-replay").topic("user-activity")
    topic.publish(activity_messages(read_table(spark, data_dir, "activity_log")))
    messages = _read_published_messages(
        topic, "event_id string, user_id bigint, event_type string, event_time string"
    )
    return messages.drop("topic").withColumnRenamed("source_id", "record_id")


def value_and_rule_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored value events and rules to their topics as JSON and read the messages back."""
    workspace = Workspace(spark, "value-replay")
    value_topic = workspace.topic("user-values")
    rule_topic = workspace.topic("block-rules")
    value_topic.publish(value_messages(read_table(spark, data_dir, "value_log")))
    rule_topic.publish(rule_messages(read_table(spark, data_dir, "rule_log")))
    value_schema = "userId bigint, eventType string, value double, timestamp string"
    return union_all(
        _read_published_messages(value_topic, value_schema).withColumnsRenamed(
            {field.name: field.column for field in VALUE_PAYLOAD}
        ),
        _read_published_messages(rule_topic, "blockedUser bigint").withColumnRenamed(
            "blockedUser", "user_id"
        ),
    )


def topic_raw_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw messages by topic and date, and list the archived messages with checksums."""
    workspace = Workspace(spark, "archive")
    streams = (
        _with_source_table(stream_table(spark, data_dir, table, in_order=False), table)
        for table in ALL_TOPICS
    )
    archive = (
        ArchiveJob(spark, workspace.output, workspace.settings)
        .run(union_all(*streams))
        .result()
    )
    return archive.select(
        "source_table",
        "partition_no",
        "msg_offset",
        "broker_ts",
        "broker_date",
        F.hex("msg_key").alias("key_hex"),
        sha2("msg_value", 256).alias("value_sha256"),
    )


def topic_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the activity topic and replay it, simulating recovery after broker retention expires."""
    workspace = Workspace(spark, "archive-replay")
    table = "activity_topic"
    messages = _with_source_table(
        stream_table(spark, data_dir, table, in_order=False), table
    )
    topic = workspace.topic("activity-replayed")
    topic.publish(
        select_archived_messages(
            ArchiveJob(spark, workspace.output, workspace.settings)
            .run(messages)
            .result(),
            table,
        )
    )
    return topic.read().select(
        "partition_no", "msg_offset", "broker_ts", *key_and_value_hex()
    )


def backlog_catch_up_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the value and rule topics, at most a quarter per committed step, into one log in arrival order."""
    workspace = Workspace(spark, "catch-up")
    tables = ("value_topic", "rule_topic")
    max_step_rows = max(1, _read_messages(spark, data_dir, *tables).count() // 4)
    job = MergedLogJob(
        spark,
        workspace.output,
        replace(
            workspace.settings,
            step_rows=min(max_step_rows, workspace.settings.step_rows),
        ),
    )
    job.run(
        union_topics({table: stream_table(spark, data_dir, table) for table in tables})
    )
    merged_log = job.table.read(with_batch=True).withColumnRenamed("batch", "step_no")
    return merged_log.select(
        "source_table",
        "partition_no",
        "msg_offset",
        "broker_ts",
        "sequence_no",
        "step_no",
    )


def topic_latest_per_key_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per key in the value topic, following log compaction semantics."""
    workspace = Workspace(spark, "latest-per-key")
    job = LatestPerKeyJob(spark, workspace.output, workspace.settings)
    latest = job.run(
        stream_table(spark, data_dir, "value_topic", in_order=False)
    ).result()
    return latest.select(
        *key_and_value_hex(), "broker_ts", "partition_no", "msg_offset"
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail strict decoding, with their raw bytes and rejection reason."""
    dead_letters = _check_strict_topics(spark, data_dir, decoding.dead_letters)
    quarantine = Workspace(spark, "dead-letters").store("quarantine", dead_letters)
    return quarantine.select(
        "source_table", "partition_no", "msg_offset", "reason", "field_name"
    )


def topic_dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters caused only by single quotes or field name casing, and publish them to retry topics."""
    workspace = Workspace(spark, "dead-letter-replay")
    quarantine = workspace.store(
        "quarantine", _check_strict_topics(spark, data_dir, decoding.dead_letters)
    )
    retry_dfs = []
    for table, payload_fields in STRICT_TOPICS.items():
        topic = workspace.topic(f"{table}_retry")
        topic.publish(
            repairs.repair_dead_letters(
                quarantine.filter(col("source_table") == table), payload_fields
            )
        )
        retry_dfs.append(topic.read())
    key = col("msg_key").cast("string")
    value = col("msg_value").cast("string")
    return union_all(*retry_dfs).select(
        "topic", "broker_ts", key, value.alias("msg_json")
    )


def topic_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate payload count and required deduplication window for each topic."""
    return topic_health.summarise_duplicate_payloads(
        _read_messages(spark, data_dir, *ALL_TOPICS)
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load and offset gaps per topic partition. Gaps may indicate lost messages."""
    return topic_health.audit_offsets(_read_messages(spark, data_dir, *ALL_TOPICS))


def topic_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid messages that are not keyed by their user ID, which can break per-user ordering."""
    return _check_strict_topics(spark, data_dir, topic_health.key_mismatches)


def topic_json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in each topic to detect producer schema drift."""
    return topic_health.profile_schema_drift(
        _read_messages(spark, data_dir, *JSON_TOPICS, spread=True)
    )


def approx_hot_topic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for at least 1% of a topic and could overload a partition or keyed job."""
    return topic_health.estimate_hot_keys(_read_messages(spark, data_dir, *ALL_TOPICS))


def partition_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order events per activity topic partition and the event-time lag between partitions."""
    messages = read_table(spark, data_dir, "activity_topic", spread=True)
    return topic_health.measure_partition_disorder(messages, WindowPolicy().disorder)


def _with_source_table(messages: DataFrame, table: str) -> DataFrame:
    return messages.withColumn("source_table", lit(table))


def _read_messages(
    spark: SparkSession, data_dir: str, *tables: str, spread: bool = False
) -> DataFrame:
    return union_all(
        *(
            _with_source_table(read_table(spark, data_dir, table, spread), table)
            for table in tables
        )
    )


def _check_strict_topics(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Sequence[JsonField]], DataFrame],
) -> DataFrame:
    """Apply ``check`` to each strictly decoded topic's messages and payload fields, and union the results."""
    return union_all(
        *(
            check(_read_messages(spark, data_dir, table, spread=True), payload_fields)
            for table, payload_fields in STRICT_TOPICS.items()
        )
    )


def _read_decoded_topic(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    payload_fields = STRICT_TOPICS[table]
    decoded = decoding.decode_strict(
        read_table(spark, data_dir, table, spread=True), payload_fields
    )
    return decoded.select(
        "partition_no",
        "msg_offset",
        "broker_ts",
        *(field.column for field in payload_fields),
    )


def _read_published_messages(topic: FolderTopic, payload_schema: str) -> DataFrame:
    return (
        topic.read(with_source_id=True)
        .selectExpr(
            "topic",
            "source_id",
            "string(msg_key) AS msg_key",
            "string(msg_value) AS msg_json",
        )
        .withColumn(
            "fields", from_json("msg_json", payload_schema, {"mode": "FAILFAST"})
        )
        .select("topic", "source_id", "msg_key", "msg_json", "fields.*")
    )
