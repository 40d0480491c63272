"""Consolidate invoice lines from all sources into a single validated ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, encode, lit, when

from tillstream.frames import materialize, union_all
from tillstream.functions.avro import avro_record
from tillstream.functions.csv_cells import ENCODING
from tillstream.functions.numbers import is_finite
from tillstream.functions.times import parse_invoice_time
from tillstream.operators.decoding import INVOICE_PAYLOAD, validate_tolerant
from tillstream.operators.invoices import stored_columns, validate_records
from tillstream.operators.skew import join_lookup
from tillstream.schemas import INVOICE_COLUMNS, INVOICE_FIELDS
from tillstream.sources.tables import PlainTable

LEDGER_COLUMNS = (
    "source_table",
    *("invoice_ts" if name == "invoice_date" else name for name in INVOICE_COLUMNS),
)


def from_stored(lines: DataFrame) -> DataFrame:
    """Convert stored invoice lines to a ledger source: the invoice columns plus ``fault`` and the ``raw`` record."""
    return lines.withColumns(
        {"fault": lit(None).cast("string"), "raw": lit(None).cast("binary")}
    )


def from_exports(records: DataFrame) -> DataFrame:
    """Convert CSV export records to a ledger source."""
    return validate_records(records).withColumns(
        {"fault": col("reason"), "raw": encode("record_text", ENCODING)}
    )


def from_avro(messages: DataFrame) -> DataFrame:
    """Convert messages from an Avro invoice topic to a ledger source."""
    payload = col("msg_value")
    decoded = messages.select(
        payload.alias("raw"), avro_record(payload, INVOICE_FIELDS).alias("line")
    )
    decode_error = when(col("line").isNull() & col("raw").isNotNull(), "malformed_avro")
    return decoded.select("line.*", decode_error.alias("fault"), "raw")


def from_json(messages: DataFrame) -> DataFrame:
    """Convert messages from a JSON invoice topic to a ledger source."""
    validated = validate_tolerant(messages, INVOICE_PAYLOAD)
    return validated.withColumns(
        {"fault": when(~col("is_object"), "not_object"), "raw": col("msg_value")}
    )


def build_ledger(
    sources: Mapping[str, DataFrame], path: str, quarantine_path: str
) -> DataFrame:
    """Write and return each invoice's valid lines, taken from the last source in ``sources`` that has any.

    A valid line has an invoice number, a stock code, a quantity, a finite price and a valid timestamp. Invalid lines
    and undecodable records go to ``quarantine_path`` with their source and a rejection reason. The ledger is published
    only if row counts reconcile for each source: written, superseded and invalid lines must add up to the lines read.
    A rerun overwrites both tables.
    """
    records = materialize(_validate_sources(sources))
    spark = records.sparkSession
    valid_lines = records.filter("reason IS NULL")
    source_ranges = valid_lines.groupBy("invoice_no").agg(
        F.min("source_no").alias("first"), F.max("source_no").alias("last")
    )
    joined = join_lookup(
        valid_lines,
        materialize(source_ranges.filter("first < last").drop("first")),
        ["invoice_no"],
    )
    is_superseded = col("source_no") < coalesce("last", "source_no")

    quarantine_table = PlainTable(spark, quarantine_path)
    quarantine_table.replace(
        records.filter("reason IS NOT NULL").drop("source_no", "invoice_ts")
    )
    ledger = PlainTable(spark, path)
    with ledger.staged() as staging_path:
        joined.filter(~is_superseded).select(*LEDGER_COLUMNS).write.parquet(
            staging_path
        )
        invalid_lines = quarantine_table.read().filter("is_line")
        actual_counts = _count_by_source(
            spark.read.parquet(staging_path),
            joined.filter(is_superseded),
            invalid_lines,
        )
        if actual_counts != (
            input_counts := _count_by_source(records.filter("is_line"))
        ):
            raise RuntimeError(
                f"Of the lines {input_counts}, {actual_counts} are accounted for; {path} is unchanged."
            )
    return ledger.read()


def _validate_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources and add a rejection ``reason``. Only undecodable records retain their ``raw`` bytes."""
    is_line = col("fault").isNull()
    columns = [
        *stored_columns(),
        "fault",
        is_line.alias("is_line"),
        when(~is_line, col("raw")).alias("raw"),
    ]
    tagged_sources = (
        records.select(
            lit(name).alias("source_table"), lit(source_no).alias("source_no"), *columns
        )
        for source_no, (name, records) in enumerate(sources.items())
    )
    reason = coalesce(
        "fault",
        *(
            when(col(name).isNull(), f"no_{name}")
            for name in ("invoice_no", "stock_code", "quantity")
        ),
        when(~is_finite("unit_price").eqNullSafe(True), "bad_unit_price"),
        when(col("invoice_ts").isNull(), "bad_invoice_date"),
    )
    with_timestamp = union_all(*tagged_sources).withColumn(
        "invoice_ts", parse_invoice_time(col("invoice_date"))
    )
    return with_timestamp.withColumn("reason", reason).drop("fault")


def _count_by_source(*dfs: DataFrame) -> dict[str, int]:
    lines = union_all(*(df.select("source_table") for df in dfs))
    return dict(lines.groupBy("source_table").count().collect())
