"""Jobs that ingest topic messages into Parquet: Avro invoices, SQL inserts and summaries, and the raw archive."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    make_valid_utf8,
    struct,
    to_json,
    udf,
    when,
)

from tillstream.frames import cached, materialize
from tillstream.functions.avro import avro_record
from tillstream.functions.times import utc_date
from tillstream.operators.prices import classify_price, compute_modal_prices
from tillstream.operators.skew import LookupJoin
from tillstream.schemas import INVOICE_SCHEMA, INVOICE_FIELDS, MESSAGE_SCHEMA
from tillstream.sources.folders import Folder
from tillstream.sources.tables import AppendTable, PlainTable
from tillstream.streaming.job import (
    ForeachBatchJob,
    FileSinkJob,
    RunSettings,
    update_state_only,
)
from tillstream.streaming.sql_checks import (
    require_row_wise,
    require_complete_mode_support,
)

TextFunction = Callable[[str | None], str | None]

# SQL identifiers for the invoice stream, the output table and the caller's UDF.
INVOICE_SOURCE = "invoice_stream"
INVOICE_TARGET = "invoice_table"
DESCRIPTION_FUNCTION = "map_description"

_QUOTED_OR_DISTINCT_COUNT = re.compile(
    r"""(['"`])(?:\\.|(?!\1).)*\1|\bcount\s*\(\s*distinct\s+([\w.]+)\s*\)""",
    re.IGNORECASE | re.DOTALL,
)


class AvroInvoiceJob(ForeachBatchJob):
    """Decode Avro invoice messages into a flat table, preserving their topic metadata.

    Malformed messages are written to ``quarantine`` unchanged; with ``strict`` they fail the job instead.
    A message with a null value produces a row with null invoice fields.
    """

    added_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        quarantine: str,
        settings: RunSettings,
        strict: bool = False,
    ):
        metadata_schema = "broker_ts timestamp, topic string, partition_no int, msg_offset bigint, msg_key string"
        super().__init__(
            AppendTable(
                spark,
                output,
                ", ".join([metadata_schema, INVOICE_SCHEMA, *self.added_columns]),
            ),
            settings,
        )
        self.quarantine = AppendTable(spark, quarantine, MESSAGE_SCHEMA)
        self.strict = strict

    def enrich(self, invoice_lines: DataFrame) -> DataFrame:
        """Add ``added_columns`` to the decoded invoice lines without dropping any rows."""
        return invoice_lines

    def process(self, batch: DataFrame, batch_id: int) -> None:
        invoice_lines = batch.withColumn(
            "line", avro_record(col("msg_value"), INVOICE_FIELDS)
        ).select("*", "line.*")
        is_malformed = col("line").isNull() & col("msg_value").isNotNull()
        # To write all rows in one pass, store a malformed message's raw fields in its unused description column.
        raw_message_json = to_json(struct("ts_type", "msg_key", "msg_value"))
        column_updates = {
            "malformed": is_malformed,
            "description": when(is_malformed, raw_message_json).otherwise(
                col("description")
            ),
            "msg_key": make_valid_utf8(col("msg_key").cast("string")),
        }
        output_df = self.enrich(invoice_lines.withColumns(column_updates)).select(
            *self.table.columns, "malformed"
        )
        with self.table.staged(batch_id) as path, (
            folder := Folder(self.spark, path)
        ).scratch() as temp_dir:
            output_df.write.partitionBy("malformed").parquet(f"{path}/{temp_dir}/rows")
            if folder.exists(malformed_dir := f"{temp_dir}/rows/malformed=true"):
                self._set_aside(
                    self.spark.read.schema(self.table.schema).parquet(
                        f"{path}/{malformed_dir}"
                    ),
                    batch_id,
                )
            for name in folder.names(valid_dir := f"{temp_dir}/rows/malformed=false"):
                folder.move(f"{valid_dir}/{name}", name)
            if not folder.names():
                output_df.drop("malformed").limit(0).write.mode("append").parquet(path)

    def _set_aside(self, malformed_df: DataFrame, batch_id: int) -> None:
        if self.strict:
            bad_record = malformed_df.first()
            raise ValueError(
                f"Malformed Avro at offset {bad_record.msg_offset} of partition {bad_record.partition_no}."
            )
        raw_message = from_json(
            "description", "ts_type int, msg_key binary, msg_value binary"
        ).alias("original")
        self.quarantine.append(
            malformed_df.drop("msg_key")
            .select("*", raw_message)
            .select("*", "original.*"),
            batch_id,
        )


class PriceCheckJob(AvroInvoiceJob):
    """Ingest Avro invoices, adding ``usual_price`` (the modal price in ``stored``) and a price ``verdict`` to each line.

    Modal prices are computed once, when the job is created, and are not updated from the stream.
    """

    added_columns = ("usual_price double", "verdict string")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        quarantine: str,
        settings: RunSettings,
        stored: DataFrame,
        strict: bool = False,
    ):
        super().__init__(spark, output, quarantine, settings, strict)
        self._usual = materialize(compute_modal_prices(stored))
        # Use the hot keys in the historical data as an estimate of the stream's hot keys.
        self._lookup = LookupJoin.choose(stored, self._usual, ["stock_code"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("msg_value").isNotNull())

    def enrich(self, invoice_lines: DataFrame) -> DataFrame:
        return self._lookup.join(invoice_lines, self._usual).withColumn(
            "verdict", classify_price()
        )


class SqlInsertJob(ForeachBatchJob):
    """Run ``INSERT INTO target SELECT ... FROM source`` statements on each micro-batch of one stream.

    The stream is declared as the view ``source``, each of ``targets`` as a table over its folder, and
    each of ``functions`` as a SQL function from text to text. The stream is read once for all statements,
    and nothing is published before all of them have succeeded. A statement that spans rows, and so would depend on
    where batches end, is refused; see :class:`SqlSummaryJob` for aggregations.
    """

    def __init__(
        self,
        source: str,
        targets: Mapping[str, AppendTable],
        statements: Sequence[str],
        settings: RunSettings,
        udfs: Mapping[str, TextFunction] | None = None,
    ):
        if not targets or not statements:
            raise ValueError("A SQL job needs at least one target and one statement.")
        super().__init__(next(iter(targets.values())), settings)
        self.source = source
        self.targets = dict(targets)
        self.statements = list(statements)
        self.functions = dict(udfs or {})

    def prepare(self, stream: DataFrame) -> DataFrame:
        for statement in self.statements:
            require_row_wise(statement, self.source, stream, self.functions)
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch's session is private to this query, so view and UDF names cannot collide with other queries.
        session = batch.sparkSession
        for name, function in self.functions.items():
            session.udf.register(name, udf(function, "string", useArrow=True))
        with ExitStack() as stack:
            source_df = (
                stack.enter_context(cached(batch))
                if len(self.statements) > 1
                else batch
            )
            source_df.createOrReplaceTempView(self.source)
            for name, table in self.targets.items():
                staging_path = stack.enter_context(table.staged(batch_id))
                session.read.schema(table.schema).parquet(
                    staging_path
                ).createOrReplaceTempView(name)
            for statement in self.statements:
                session.sql(statement)

    def last_written_batch(self) -> int:
        return max(table.last_batch() for table in self.targets.values())


class SqlSummaryJob(ForeachBatchJob):
    """Maintain a plain Parquet table with the result of an aggregate ``SELECT`` over all rows seen in the view ``source``.

    The statement runs as a streaming query, so aggregates are kept in Spark's state store and no row is read twice.
    Queries unsupported in complete output mode are rejected before anything is written. ``count(DISTINCT column)``
    keeps each group's distinct values in state, so it is best suited to low-cardinality columns.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        statement: str,
        source: str = INVOICE_SOURCE,
    ):
        super().__init__(PlainTable(spark, output), settings)
        self.statement = statement
        self.source = source

    def state_settings(self) -> Mapping[str, object]:
        return {"statement": hashlib.sha256(self.statement.encode()).hexdigest()[:16]}

    def prepare(self, stream: DataFrame) -> DataFrame:
        def rewrite_count_distinct(match: re.Match) -> str:
            return f"bigint(size(collect_set({match[2]})))" if match[2] else match[0]

        stream.createTempView(self.source)
        try:
            summary = self.spark.sql(
                _QUOTED_OR_DISTINCT_COUNT.sub(rewrite_count_distinct, self.statement)
            )
        finally:
            self.spark.catalog.dropTempView(self.source)
        require_complete_mode_support(summary)
        return summary

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            update_state_only(batch)
            self.table.finish_swap()
        else:
            self.table.replace(batch, batch_id)


def build_invoice_sql_job(
    table: AppendTable,
    settings: RunSettings,
    statement: str | None = None,
    describe: TextFunction | None = None,
) -> SqlInsertJob:
    """Build a job that inserts from ``invoice_stream`` into ``invoice_table``, selecting all target columns by default.

    If given, ``describe`` is registered as the ``map_description`` UDF, and the default statement applies it to the
    description column. Otherwise the plan contains no Python UDFs.
    """
    column_exprs = (
        {"description": f"{DESCRIPTION_FUNCTION}(description)"} if describe else {}
    )
    select_list = ", ".join(
        column_exprs.get(column, column) for column in table.columns
    )
    statement = (
        statement
        or f"INSERT INTO {INVOICE_TARGET} SELECT {select_list} FROM {INVOICE_SOURCE}"
    )
    udfs = {DESCRIPTION_FUNCTION: describe} if describe else None
    return SqlInsertJob(
        INVOICE_SOURCE, {INVOICE_TARGET: table}, [statement], settings, udfs
    )


class ArchiveJob(FileSinkJob):
    """Append raw messages unchanged to an archive partitioned by ``source_table`` and UTC date."""

    schema = f"{MESSAGE_SCHEMA}, source_table string, broker_date date"
    partition_columns = ("source_table", "broker_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("broker_date", utc_date("broker_ts"))
