"""Invoice ingestion pipeline: from CSV exports through a topic to a verified Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.frames import materialize
from tillstream.operators.decoding import invoice_lines
from tillstream.operators.invoices import (
    get_rejected_records,
    get_valid_lines,
    validate_records,
)
from tillstream.operators.messages import build_invoice_messages
from tillstream.schemas import INVOICE_SCHEMA
from tillstream.sources.parquet import read_parquet
from tillstream.sources.tables import AppendTable
from tillstream.sources.topics import Topic
from tillstream.streaming.ingest import AvroInvoiceJob, build_invoice_sql_job
from tillstream.streaming.job import RunSettings

PREVIEW_ROWS = 20


def validate_exports(
    records: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Validate exported records and return the valid ones as typed invoice lines.

    Invalid records are appended to ``quarantine_path`` with a rejection reason. With ``strict``, the first one
    fails the job instead, before anything is published. The exports are read only once.
    """
    validated = materialize(validate_records(records))
    rejected = get_rejected_records(validated)
    if not strict:
        rejected.write.mode("append").parquet(quarantine_path)
    elif invalid := rejected.first():
        raise ValueError(
            f"{invalid.file_name} has an invalid record ({invalid.reason}): {invalid.record_text}"
        )
    return get_valid_lines(validated)


def publish_exports(
    records: DataFrame,
    topic: Topic,
    payload_format: str,
    quarantine_path: str,
    strict: bool = False,
    delivery_id: str | None = None,
) -> None:
    """Publish each valid exported record as a keyed Avro or JSON message.

    This is a no-op if ``delivery_id`` is already recorded for the topic.
    """
    if not (delivery_id and topic.has_delivery(delivery_id)):
        topic.publish(
            build_invoice_messages(
                validate_exports(records, quarantine_path, strict), payload_format
            ),
            delivery_id,
        )


def verify_table(
    spark: SparkSession, path: str, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Print a Parquet table's row count and an untruncated preview. Return preview rows with a ``row_count`` column."""
    table = read_parquet(spark, path)
    row_count = table.count()
    print(f"rows={row_count}")
    table.show(preview_rows, truncate=False)
    return table.limit(preview_rows).select(
        lit(row_count).cast("bigint").alias("row_count"), "*"
    )


def run_route(
    records: DataFrame,
    topic: Topic,
    payload_format: str,
    output_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    strict: bool = False,
    delivery_id: str | None = None,
) -> DataFrame:
    """Publish exported records, drain the topic into the table at ``output_path``, then verify and return the table.

    A failing stage raises and later stages do not run. Pass a ``delivery_id`` to make reruns idempotent.
    """
    spark = records.sparkSession
    settings = RunSettings(checkpoint_path, drain=True)
    publish_exports(
        records,
        topic,
        payload_format,
        f"{quarantine_path}/records",
        strict,
        delivery_id,
    )
    messages = topic.stream(in_order=False)
    if payload_format == "avro":
        job = AvroInvoiceJob(
            spark, output_path, f"{quarantine_path}/messages", settings, strict
        ).run(messages)
    else:
        job = build_invoice_sql_job(
            AppendTable(spark, output_path, INVOICE_SCHEMA), settings
        ).run(invoice_lines(messages))
    verify_table(spark, output_path)
    return job.result()
