"""Topics of keyed messages, backed by a Kafka cluster or a directory of Parquet files.

Both backends are read with :data:`tillstream.schemas.MESSAGE_SCHEMA`, so jobs work with either.
Messages to publish have binary ``msg_key`` and ``msg_value`` columns. They may also have ``broker_ts``,
``partition_no`` and ``source_id``, the ID of the stored row being replayed.
"""

from __future__ import annotations

import uuid
from urllib.parse import parse_qsl, quote_plus, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    unix_micros,
)

from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.folders import Folder
from tillstream.sources.parquet import stream_parquet

LOG_APPEND_TIME = 1

# Maps each message column to its name in Spark's Kafka connector.
KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "partition_no": "partition",
    "topic": "topic",
    "broker_ts": "timestamp",
    "ts_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}


class FolderTopic:
    """A Parquet-backed topic. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, path: str, num_partitions: int = 4):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = self.folder.path.rpartition("/")[2].removesuffix(".parquet")
        self.partitions = num_partitions

    def read(self, with_source_id: bool = False) -> DataFrame:
        """Read all messages as a batch."""
        schema = (
            f"{MESSAGE_SCHEMA}, source_id bigint" if with_source_id else MESSAGE_SCHEMA
        )
        path = self.folder.require("topic").path
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def stream(self, in_order: bool = True) -> DataFrame:
        """Stream messages from the earliest offset. Without ``in_order``, a backlog is read in bounded batches."""
        return stream_parquet(
            self.spark, self.folder.require("topic").path, MESSAGE_SCHEMA, in_order
        )

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Append messages atomically. ``delivery`` is an idempotency key: publishing with it again is a no-op.

        Messages are hash-partitioned by key unless they specify a partition. Offsets increase in row order but have
        gaps: each task numbers its own rows, so no shuffle is needed, even for a heavily skewed key.
        """
        delivery = delivery or uuid.uuid4().hex
        if self.has_delivery(delivery):
            return
        previous_deliveries = self.folder.names()
        optional_cols = {
            "broker_ts": current_timestamp(),
            "partition_no": pmod(F.hash("msg_key"), lit(self.partitions)),
            "source_id": lit(None).cast("bigint"),
        }
        optional_cols.update(
            {name: col(name) for name in optional_cols if name in messages.columns}
        )
        records = messages.select(
            (
                monotonically_increasing_id() + self._next_offset(previous_deliveries)
            ).alias("msg_offset"),
            optional_cols["partition_no"].alias("partition_no"),
            lit(self.name).alias("topic"),
            optional_cols["broker_ts"].alias("broker_ts"),
            lit(LOG_APPEND_TIME).alias("ts_type"),
            "msg_key",
            "msg_value",
            optional_cols["source_id"].alias("source_id"),
        )
        with self.folder.staged(
            f"{len(previous_deliveries):010d}-{quote_plus(delivery)}"
        ) as path:
            records.write.mode("append").parquet(path)

    def has_delivery(self, delivery: str) -> bool:
        """Return whether messages have been published with this idempotency key."""
        return any(
            name.partition("-")[2] == quote_plus(delivery)
            for name in self.folder.names()
        )

    def _next_offset(self, deliveries: list[str]) -> int:
        for name in reversed(deliveries):
            messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
                f"{self.folder.path}/{name}"
            )
            max_offset = messages.agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0


class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package."""

    CONNECTOR = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            # Without this, a single task would read and decode an entire hot partition.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        return from_kafka(
            self.spark.read.format(self.CONNECTOR).options(**self.read_options).load()
        )

    def stream(self, in_order: bool = True) -> DataFrame:
        """Stream messages from the earliest offset."""
        if in_order and "maxOffsetsPerTrigger" in self.options:
            raise ValueError(
                "maxOffsetsPerTrigger lets partitions drift apart, but this job needs arrival order."
            )
        return from_kafka(
            self.spark.readStream.format(self.CONNECTOR)
            .options(**self.read_options)
            .load()
        )

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish messages with at-least-once semantics: Kafka cannot deduplicate by ``delivery``.

        Messages with a ``broker_ts`` are treated as a replay. Their order is preserved per partition if one is
        specified, or else per key, because a single task sends all messages for that partition or key.
        """
        if "broker_ts" in messages.columns:
            partition_col = (
                "partition_no" if "partition_no" in messages.columns else "msg_key"
            )
            numbered_df = messages.withColumn("_turn", monotonically_increasing_id())
            messages = numbered_df.repartition(partition_col).sortWithinPartitions(
                "_turn"
            )
        to_kafka(messages).write.format(self.CONNECTOR).mode("append").options(
            topic=self.name, **self.options
        ).save()

    def has_delivery(self, delivery: str) -> bool:
        """Always return ``False``, because Kafka does not track deliveries."""
        return False


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value&...]`` or at a directory path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(spark, uri)
    name = parsed_uri.path.strip("/")
    if not parsed_uri.netloc or not name:
        raise ValueError(f"A Kafka topic is written kafka://host:port/name, not {uri}.")
    return KafkaTopic(spark, parsed_uri.netloc, name, dict(parse_qsl(parsed_uri.query)))


def key_and_value_hex() -> tuple[Column, Column]:
    """Return hex-encoded ``key_hex`` and ``value_hex`` columns, for displaying messages that may not be text."""
    return F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return kafka_df.select(
        *(
            col(kafka_col).alias(message_col)
            for message_col, kafka_col in KAFKA_COLUMNS.items()
        )
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema. ``source_id`` and ``broker_ts`` (epoch microseconds) become headers."""
    columns = [col("msg_key").alias("key"), col("msg_value").alias("value")]
    if "partition_no" in messages.columns:
        columns.append(col("partition_no").alias("partition"))
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in (
            ("source_id", col("source_id")),
            ("broker_ts", unix_micros("broker_ts")),
        )
        if name in messages.columns
    ]
    if headers:
        columns.append(array(*headers).alias("headers"))
    return messages.select(*columns)
