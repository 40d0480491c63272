"""Test KafkaTopic's Spark integration against a fake connector. No broker is contacted."""

import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)

from tests.odd_tables import SAMPLE_LINE
from tests.support import START, make_df, collect_tuples
from tillstream.operators.messages import build_invoice_messages
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.topics import KafkaTopic, open_topic
from tillstream.streaming.ingest import AvroInvoiceJob
from tillstream.streaming.job import RunSettings

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaDataSource(DataSource):
    """Mimic the options and schema of Spark's Kafka connector, storing records under the ``folder`` option's path."""

    def schema(self):
        record_fields = (
            "key binary, value binary, topic string, partition int, offset bigint"
        )
        return f"{record_fields}, timestamp timestamp, timestampType int"

    def reader(self, schema):
        return FakeKafkaReader(self.options)

    def streamReader(self, schema):
        return FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(self.options)


class FakeKafkaWriter(DataSourceArrowWriter):
    def __init__(self, options):
        self.folder = Path(
            options["folder"], options["kafka.bootstrap.servers"], options["topic"]
        )

    def write(self, iterator):
        self.folder.mkdir(parents=True, exist_ok=True)
        if batches := list(iterator):
            pq.write_table(
                pa.Table.from_batches(batches),
                self.folder / str(TaskContext.get().partitionId()),
            )
        return WriterCommitMessage()


class FakeKafkaReader(DataSourceReader):
    def __init__(self, options):
        assert options["startingOffsets"] == "earliest"
        self.folder = Path(
            options["folder"], options["kafka.bootstrap.servers"], options["subscribe"]
        )

    def read(self, partition):
        for offset, record in enumerate(pq.read_table(self.folder).to_pylist()):
            yield record["key"], record["value"], self.folder.name, 0, offset, START, 1


class FakeKafkaStreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.consumer = FakeKafkaReader(options)

    def initialOffset(self):
        return {"done": False}

    def latestOffset(self):
        return {"done": True}

    def partitions(self, start, end):
        return [InputPartition(0)]

    def read(self, partition):
        return self.consumer.read(partition)


def test_publishes_and_ingests_avro_lines_via_kafka_url(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "CONNECTOR", FakeKafkaDataSource.name())
    # The broker hostname is a placeholder.
    topic = open_topic(spark, f"kafka://broker/invoices?folder={tmp_path}")
    topic.publish(
        build_invoice_messages(make_df(spark, [SAMPLE_LINE], INVOICE_SCHEMA), "avro")
    )
    assert topic.read().count() == 1
    job = AvroInvoiceJob(
        spark,
        str(tmp_path / "out"),
        str(tmp_path / "bad"),
        RunSettings(str(tmp_path / "checkpoint")),
    )
    assert collect_tuples(job.run(topic.stream()).result()) == [
        (START, "invoices", 0, 0, str(SAMPLE_LINE[6]), *SAMPLE_LINE)
    ]
