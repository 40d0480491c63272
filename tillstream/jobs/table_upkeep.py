"""Batch jobs for table maintenance: merging exports, compacting files and repairing window counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, pmod, when, xxhash64

from tillstream.operators.invoices import invoice_month, upsert_invoices, stored_columns
from tillstream.schemas import STORED_INVOICE_SCHEMA
from tillstream.sources.folders import Folder
from tillstream.sources.tables import KeyedTable, PlainTable

ROWS_PER_FILE = 5_000_000

# Merged table layout: invoice numbers that differ only in their last four characters share a partition.
_INVOICE_PARTITIONS = 256
_SERIAL_LENGTH = 4


def invoice_table(
    spark: SparkSession, path: str, start_from: DataFrame | None = None
) -> PlainTable:
    """Open the table maintained by :func:`merge_exports`, seeding it from ``start_from`` if it is new.

    The table is partitioned by ``invoice_part``, which co-locates invoices with nearby numbers.
    """
    table = PlainTable(
        spark, path, f"{STORED_INVOICE_SCHEMA}, origin string, invoice_part int"
    )
    if table.last_batch() < 0 and table.folder.names():
        raise ValueError(
            f"{path} holds other data. Merge into a new folder that starts from it."
        )
    if start_from is not None and table.last_batch() < 0:
        with table.staged() as staging_path:
            _write_partitioned(
                start_from.withColumn("origin", lit("stored")), staging_path
            )
    return table


def merge_exports(table: PlainTable, exported_lines: DataFrame) -> None:
    """Upsert exported invoices, rewriting only the affected partitions.

    The merge is idempotent, and the old data stays readable until the new data is fully written.
    ``exported_lines`` is scanned several times, so it should be materialized to avoid reparsing the files.
    """
    partitions = [
        partition
        for (partition,) in exported_lines.select(_invoice_partition())
        .distinct()
        .collect()
    ]
    existing_lines = (
        table.read().filter(col("invoice_part").isin(partitions)).drop("invoice_part")
    )
    with table.staged(
        replaces={f"invoice_part={partition}" for partition in partitions}
    ) as staging_path:
        _write_partitioned(
            upsert_invoices(existing_lines, exported_lines), staging_path
        )


def compact_invoices(
    lines: DataFrame, path: str, max_rows_per_file: int = ROWS_PER_FILE
) -> PlainTable:
    """Compact invoice lines into large files partitioned by ``invoice_month``, overwriting the table at ``path``.

    The output is published only if its row count matches that of ``lines``. A month is also split when it
    exceeds ``spark.sql.adaptive.advisoryPartitionSizeInBytes``; increase that setting for larger files.
    """
    spark = lines.sparkSession
    table = PlainTable(spark, path, f"{STORED_INVOICE_SCHEMA}, invoice_month string")
    # Unlike a repartition, a rebalance splits a month that is too large for one task.
    rebalanced = lines.select(
        *stored_columns(), invoice_month().alias("invoice_month")
    ).hint("rebalance", "invoice_month")
    with table.staged() as staging_path:
        rebalanced.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(
            "invoice_month"
        ).parquet(staging_path)
        expected_rows = lines.count()
        written_rows = spark.read.schema(table.schema).parquet(staging_path).count()
        if written_rows != expected_rows:
            raise RuntimeError(
                f"Compaction wrote {written_rows} rows instead of {expected_rows}; {path} is unchanged."
            )
    return table


def window_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by :func:`repair_window_counts`."""
    schema = "window_start timestamp, window_end timestamp, streamed_messages bigint, dropped_messages bigint"
    return KeyedTable(spark, path, schema, ["window_start"])


def repair_window_counts(table: KeyedTable, dropped_counts: DataFrame) -> DataFrame:
    """Upsert each window's ``dropped_messages`` count into the streamed counts and return the repaired table.

    The count is overwritten rather than incremented, so the repair is idempotent. The result also includes
    ``total_messages`` and a ``repair`` column showing whether each window was inserted, updated or unchanged.
    """
    streamed_counts = table.read().select("window_start", "streamed_messages")
    corrections = dropped_counts.select(
        "window_start", "window_end", "dropped_messages"
    ).filter("dropped_messages > 0")
    table.merge(corrections.join(streamed_counts, "window_start", "left").fillna(0))
    num_streamed = col("streamed_messages")
    num_dropped = col("dropped_messages")
    repair_action = (
        when(num_dropped == 0, "none")
        .when(num_streamed == 0, "inserted")
        .otherwise("updated")
    )
    return table.read().withColumns(
        {"total_messages": num_streamed + num_dropped, "repair": repair_action}
    )


def write_by_block_outcome(flagged_events: DataFrame, path: str) -> DataFrame:
    """Write events to the two tables ``outcome=accepted`` and ``outcome=blocked`` under a new ``path``.

    Both are written in a single pass, then read back and returned as one DataFrame.
    """
    spark = flagged_events.sparkSession
    outcome = when(col("is_blocked"), "blocked").otherwise("accepted")
    flagged_events.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
        path
    )
    folders = [
        Folder(spark, f"{path}/outcome={name}") for name in ("accepted", "blocked")
    ]
    for folder in folders:
        folder.create()
    return spark.read.schema(flagged_events.schema).parquet(
        *(folder.path for folder in folders)
    )


def _invoice_partition() -> Column:
    invoice_prefix = left("invoice_no", length("invoice_no") - _SERIAL_LENGTH)
    return (
        pmod(xxhash64(invoice_prefix), lit(_INVOICE_PARTITIONS))
        .cast("int")
        .alias("invoice_part")
    )


def _write_partitioned(lines: DataFrame, path: str) -> None:
    rebalanced = lines.select(*stored_columns(), "origin", _invoice_partition()).hint(
        "rebalance", "invoice_part"
    )
    rebalanced.write.partitionBy("invoice_part").parquet(path)
