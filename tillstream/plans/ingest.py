"""Plans that ingest invoice lines from CSV exports and topics into Parquet."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.frames import union_all
from tillstream.jobs.invoice_routes import (
    publish_exports,
    run_route,
    validate_exports,
    verify_table,
)
from tillstream.operators.decoding import (
    INVOICE_PAYLOAD,
    decode_tolerant,
    invoice_lines,
)
from tillstream.operators.invoices import get_rejected_records, validate_records
from tillstream.operators.sales import compute_daily_completeness
from tillstream.operators.topic_health import audit_delivery
from tillstream.plans.workspace import (
    IncrementalFeed,
    Workspace,
    three_way_split_filters,
    first_half_filter,
)
from tillstream.schemas import INVOICE_SCHEMA, INVOICE_COLUMNS, STORED_INVOICE_SCHEMA
from tillstream.session import temporary_work, new_work_dir
from tillstream.sources.csv_exports import (
    read_exports,
    restore_exports,
    split_archived_records,
)
from tillstream.sources.parquet import read_table, stream_table, table_path
from tillstream.sources.tables import AppendTable
from tillstream.sources.topics import key_and_value_hex
from tillstream.streaming.ingest import (
    AvroInvoiceJob,
    PriceCheckJob,
    SqlInsertJob,
    SqlSummaryJob,
    build_invoice_sql_job,
)
from tillstream.streaming.job import RunSettings

INVOICE_INSERTS = {
    "all_lines": "INSERT INTO all_lines SELECT * FROM invoice_stream",
    "returned_lines": "INSERT INTO returned_lines SELECT * FROM invoice_stream WHERE quantity < 0",
    "guest_lines": "INSERT INTO guest_lines SELECT * FROM invoice_stream WHERE customer_id IS NULL",
}

PRODUCT_SUMMARY = """
SELECT stock_code, count(*) AS line_count, coalesce(sum(quantity), 0) AS net_units,
       count(DISTINCT country) AS countries, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, if(unit_price > 0 AND unit_price < double('inf'), unit_price, NULL) AS price FROM invoice_stream)
GROUP BY stock_code"""


def invoice_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed Parquet table, recording each line's source file."""
    workspace = Workspace(spark, "csv-load")
    with _restore_csv_exports(spark, data_dir) as records:
        return workspace.store(
            "lines", validate_exports(records, workspace.path("quarantine"))
        )


def invoice_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export records with their position, rejection reason and original bytes."""
    records = split_archived_records(
        read_table(spark, data_dir, "invoice_csv", spread=True)
    )
    rejects = Workspace(spark, "csv-rejects").store(
        "quarantine", get_rejected_records(validate_records(records))
    )
    return rejects.select("file_name", "record_no", "reason", "record_text")


def invoice_csv_to_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid exported lines as keyed Avro messages and return them with hex-encoded values."""
    messages = _publish_invoices(spark, data_dir, "avro")
    return messages.select(
        col("msg_key").cast("string"), F.hex("msg_value").alias("value_hex")
    )


def invoice_csv_to_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid exported lines as keyed JSON messages and return them with their decoded fields."""
    return decode_tolerant(
        _publish_invoices(spark, data_dir, "json"), INVOICE_PAYLOAD
    ).select(
        col("msg_key").cast("string"),
        col("msg_value").cast("string").alias("msg_json"),
        *INVOICE_COLUMNS,
    )


def invoice_avro_topic_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Avro invoice topic into a flat table with message metadata, quarantining malformed messages."""
    return _ingest_avro(spark, data_dir).result()


def invoice_avro_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Avro ingest's dead letters so they can be traced to their producer and resent."""
    dead_letters = _ingest_avro(spark, data_dir).quarantine.read()
    return dead_letters.select(
        "partition_no", "msg_offset", "broker_ts", *key_and_value_hex()
    )


def invoice_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Avro ingest, then check by offset that every message was written or quarantined exactly once."""
    job = _ingest_avro(spark, data_dir)
    return audit_delivery(
        read_table(spark, data_dir, "invoice_avro_topic"),
        job.result(),
        job.quarantine.read(),
    )


def invoice_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late arrivals per invoice day in the JSON topic to show how long a daily report must wait."""
    messages = read_table(spark, data_dir, "invoice_json_topic", spread=True)
    return compute_daily_completeness(decode_tolerant(messages, INVOICE_PAYLOAD))


def invoice_json_topic_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON invoice topic into a table using a SQL insert. Invalid fields become null."""
    workspace = Workspace(spark, "json-ingest")
    lines = invoice_lines(
        stream_table(spark, data_dir, "invoice_json_topic", in_order=False, spread=True)
    )
    return (
        build_invoice_sql_job(
            AppendTable(spark, workspace.output, INVOICE_SCHEMA), workspace.settings
        )
        .run(lines)
        .result()
    )


def invoice_avro_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Avro pipeline end to end: publish CSV files to a topic, ingest to Parquet and verify the table."""
    return _run_end_to_end(spark, data_dir, "avro")


def invoice_json_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON pipeline end to end: publish CSV files to a topic, ingest to Parquet via SQL and verify the table."""
    return _run_end_to_end(spark, data_dir, "json")


def invoice_json_savepoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the JSON ingest halfway and resume from a savepoint. ``run_no`` identifies the run that wrote each row."""
    workspace = Workspace(spark, "json-savepoint")
    messages = read_table(spark, data_dir, "invoice_json_topic", spread=True)
    topic = IncrementalFeed(messages, workspace.path("topic"))
    is_first_half = first_half_filter(messages, "broker_ts")
    table = AppendTable(
        spark,
        workspace.output,
        f"partition_no int, msg_offset bigint, run_no int, {INVOICE_SCHEMA}",
    )

    initial_job = build_invoice_sql_job(table, workspace.settings)
    initial_job.run(
        decode_tolerant(topic.deliver(is_first_half), INVOICE_PAYLOAD).withColumn(
            "run_no", lit(1)
        )
    )
    initial_job.take_savepoint(workspace.path("savepoint"))

    resumed_job = build_invoice_sql_job(
        table, RunSettings(workspace.path("resumed"))
    ).restore_savepoint(workspace.path("savepoint"))
    resumed_job.run(
        decode_tolerant(topic.deliver(~is_first_half), INVOICE_PAYLOAD).withColumn(
            "run_no", lit(2)
        )
    )
    return resumed_job.result()


def invoice_parquet_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the stored invoice table, returning its row count and a preview of full rows."""
    return verify_table(spark, table_path(data_dir, "invoice_lines"))


def invoice_sql_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines through SQL that calls a Python UDF, in this case the identity function."""
    workspace = Workspace(spark, "sql-function")
    job = build_invoice_sql_job(
        AppendTable(spark, workspace.output, STORED_INVOICE_SCHEMA),
        workspace.settings,
        describe=lambda text: text,
    )
    return job.run(
        stream_table(spark, data_dir, "invoice_lines", in_order=False)
    ).result()


def invoice_multi_insert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out a single read of the invoice stream to tables for all lines, returns and guest lines."""
    workspace = Workspace(spark, "multi-insert")
    targets = {
        name: AppendTable(spark, workspace.path(name), STORED_INVOICE_SCHEMA)
        for name in INVOICE_INSERTS
    }
    job = SqlInsertJob(
        "invoice_stream", targets, list(INVOICE_INSERTS.values()), workspace.settings
    )
    job.run(stream_table(spark, data_dir, "invoice_lines", in_order=False))
    return union_all(
        *(
            table.read().select(lit(name).alias("target"), "*")
            for name, table in targets.items()
        )
    )


def invoice_sql_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a SQL product summary over three increments of the JSON topic, restarting the job between them."""
    workspace = Workspace(spark, "sql-summary")
    messages = read_table(spark, data_dir, "invoice_json_topic", spread=True)
    topic = IncrementalFeed(messages, workspace.path("topic"))
    for split_filter in three_way_split_filters(messages, "broker_ts"):
        job = SqlSummaryJob(
            spark, workspace.output, workspace.settings, PRODUCT_SUMMARY
        ).run(invoice_lines(topic.deliver(split_filter)))
    return job.result()


def invoice_price_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line of the Avro topic with its product's usual price to flag new products and price outliers."""
    workspace = Workspace(spark, "price-check")
    stored_lines = read_table(spark, data_dir, "invoice_lines")
    job = PriceCheckJob(
        spark,
        workspace.output,
        workspace.path("quarantine"),
        workspace.settings,
        stored_lines,
    )
    checked_lines = job.run(
        stream_table(spark, data_dir, "invoice_avro_topic", in_order=False, spread=True)
    ).result()
    line_columns = (
        "partition_no",
        "msg_offset",
        "invoice_no",
        "stock_code",
        "unit_price",
    )
    return checked_lines.select(*line_columns, "usual_price", "verdict")


@contextmanager
def _restore_csv_exports(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Restore archived exports to temporary CSV files and yield their records, plus any that cannot be written."""
    with temporary_work(spark):
        export_dir = new_work_dir(spark, "exports")
        unwritable_records = restore_exports(
            read_table(spark, data_dir, "invoice_csv"), export_dir
        )
        yield read_exports(spark, export_dir).unionByName(unwritable_records)


def _publish_invoices(
    spark: SparkSession, data_dir: str, payload_format: str
) -> DataFrame:
    workspace = Workspace(spark, f"publish-{payload_format}")
    topic = workspace.topic(f"invoices-{payload_format}")
    with _restore_csv_exports(spark, data_dir) as records:
        publish_exports(records, topic, payload_format, workspace.path("quarantine"))
    return topic.read()


def _run_end_to_end(
    spark: SparkSession, data_dir: str, payload_format: str
) -> DataFrame:
    workspace = Workspace(spark, f"route-{payload_format}")
    topic = workspace.topic(f"invoices-{payload_format}")
    with _restore_csv_exports(spark, data_dir) as records:
        return run_route(
            records,
            topic,
            payload_format,
            workspace.output,
            workspace.settings.checkpoint,
            workspace.path("quarantine"),
        )


def _ingest_avro(spark: SparkSession, data_dir: str) -> AvroInvoiceJob:
    workspace = Workspace(spark, "avro-ingest")
    job = AvroInvoiceJob(
        spark, workspace.output, workspace.path("quarantine"), workspace.settings
    )
    return job.run(
        stream_table(spark, data_dir, "invoice_avro_topic", in_order=False, spread=True)
    )
