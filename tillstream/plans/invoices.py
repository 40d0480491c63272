"""Invoice table maintenance plans: export reconciliation and merging, profiling, compaction and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import materialize
from tillstream.jobs import ledger, table_upkeep
from tillstream.jobs.invoice_routes import validate_exports
from tillstream.operators import invoices
from tillstream.plans.workspace import Workspace
from tillstream.sources.csv_exports import split_archived_records
from tillstream.sources.parquet import read_table, stream_table
from tillstream.streaming.current_tables import InvoiceTotalsJob


def invoice_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exports with the stored table by invoice to find new, missing and changed lines."""
    exported_lines = invoices.get_valid_lines(
        invoices.validate_records(_read_export_records(spark, data_dir))
    ).drop("file_name")
    return invoices.reconcile(
        materialize(exported_lines), read_table(spark, data_dir, "invoice_lines")
    )


def invoice_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports into a copy of the stored table, replacing re-exported invoices in full."""
    workspace = Workspace(spark, "export-merge")
    stored_lines = read_table(spark, data_dir, "invoice_lines")
    table = table_upkeep.invoice_table(spark, workspace.output, start_from=stored_lines)
    table_upkeep.merge_exports(
        table,
        validate_exports(
            _read_export_records(spark, data_dir), workspace.path("quarantine")
        ),
    )
    return table.read().drop("invoice_part")


def invoice_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate stored lines, exports and both topics into a validated ledger, using one source per invoice."""
    workspace = Workspace(spark, "ledger")
    sources = {
        "invoice_lines": ledger.from_stored(
            read_table(spark, data_dir, "invoice_lines")
        ),
        "invoice_csv": ledger.from_exports(_read_export_records(spark, data_dir)),
        "invoice_avro_topic": ledger.from_avro(
            read_table(spark, data_dir, "invoice_avro_topic", spread=True)
        ),
        "invoice_json_topic": ledger.from_json(
            read_table(spark, data_dir, "invoice_json_topic", spread=True)
        ),
    }
    return ledger.build_ledger(sources, workspace.output, workspace.path("quarantine"))


def invoice_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and ranges per column to check data quality after tolerant decoding."""
    return invoices.profile_table(read_table(spark, data_dir, "invoice_lines"))


def invoice_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the invoice table into a few large files per month, preserving every row."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return table_upkeep.compact_invoices(
        lines, Workspace(spark, "compaction").output
    ).read()


def invoice_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a table of invoice totals current while the lines of an invoice arrive in different batches."""
    workspace = Workspace(spark, "invoice-totals")
    lines = stream_table(spark, data_dir, "invoice_lines", in_order=False)
    return (
        InvoiceTotalsJob(spark, workspace.output, workspace.settings)
        .run(lines)
        .result()
    )


def _read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_archived_records(
        read_table(spark, data_dir, "invoice_csv", spread=True)
    )
