"""Validate exported invoice records, reconcile them with the stored table, and profile that table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    stack,
    substring,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from tillstream.frames import evaluate_once, literal_df, union_all
from tillstream.functions.csv_cells import is_plain_decimal, null_if_missing, whole_part
from tillstream.functions.numbers import is_finite, sum_or_zero
from tillstream.functions.times import parse_shop_time
from tillstream.operators.skew import join_lookup
from tillstream.schemas import INVOICE_COLUMNS, INVOICE_FIELDS, STORED_INVOICE_SCHEMA


def validate_records(records: DataFrame) -> DataFrame:
    """Cast the string fields of exported records to their types, and add a rejection ``reason``.

    The reason is null for a valid record. Otherwise it is the first failed check, in order: bad_shape,
    missing_cell, bad_number, out_of_range. Only rejected records keep their ``record_text``. Values are not
    trimmed, and the invoice date remains a string.
    """
    raw_columns = {field: col(f"_{field.column}") for field in INVOICE_FIELDS}
    checks_by_reason = {
        "bad_shape": [~col("well_shaped")],
        "missing_cell": [
            text.isNull() for field, text in raw_columns.items() if not field.optional
        ],
        "bad_number": [
            ~is_plain_decimal(text)
            for field, text in raw_columns.items()
            if field.type != "string"
        ],
        "out_of_range": [
            text.isNotNull() & whole_part(text).isNull()
            for field, text in raw_columns.items()
            if field.type == "int"
        ],
    }
    reason = coalesce(
        *(
            when(reduce(or_, checks), reason_code)
            for reason_code, checks in checks_by_reason.items()
        )
    )
    normalised = records.withColumns(
        {f"_{column}": null_if_missing(col(column)) for column in INVOICE_COLUMNS}
    )
    validated = evaluate_once(normalised.withColumn("reason", reason), ["reason"])

    converters = {
        "string": lambda text: text,
        "int": whole_part,
        "double": lambda text: text.try_cast("double"),
    }
    metadata_columns = [
        column
        for column in records.columns
        if column not in (*INVOICE_COLUMNS, "well_shaped", "record_text")
    ]
    record_text = when(col("reason").isNotNull(), col("record_text"))
    return validated.select(
        *metadata_columns,
        record_text.alias("record_text"),
        *(
            converters[field.type](text).alias(field.column)
            for field, text in raw_columns.items()
        ),
        "reason",
    )


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the invoice lines that passed validation, each with its file_name."""
    return validated.filter(col("reason").isNull()).select(
        "file_name", *INVOICE_COLUMNS
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their source metadata, raw text and reason."""
    return validated.filter(col("reason").isNotNull()).drop(*INVOICE_COLUMNS)


def reconcile(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each exported invoice's line counts on both sides, multiset match count and status (new, same, changed)."""
    existing = join_lookup(
        stored, exported.select("invoice_no").distinct(), ["invoice_no"], "left_semi"
    )
    combined = union_all(
        exported.withColumn("is_export", lit(True)),
        existing.withColumn("is_export", lit(False)),
    )
    is_unchanged = (col("matched_lines") == col("export_lines")) & (
        col("matched_lines") == col("stored_lines")
    )
    return (
        combined.groupBy(*INVOICE_COLUMNS)
        .agg(
            count_if("is_export").alias("exported"),
            count_if(~col("is_export")).alias("stored"),
        )
        .groupBy("invoice_no")
        .agg(
            F.sum("exported").alias("export_lines"),
            F.sum("stored").alias("stored_lines"),
            F.sum(least("exported", "stored")).alias("matched_lines"),
        )
        .withColumn(
            "status",
            when(col("stored_lines") == 0, "new")
            .when(is_unchanged, "same")
            .otherwise("changed"),
        )
    )


def upsert_invoices(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert the exported invoices into ``stored``, replacing whole invoices; upserted lines get origin 'export'."""
    retained = join_lookup(
        stored, exported.select("invoice_no").distinct(), ["invoice_no"], "left_anti"
    )
    return retained.unionByName(
        exported.select(*INVOICE_COLUMNS, lit("export").alias("origin"))
    )


def stored_columns() -> list[Column]:
    """Return the invoice line columns, cast to the stored table's schema."""
    return [
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(STORED_INVOICE_SCHEMA)
    ]


def invoice_month() -> Column:
    """Return the yyyy-MM of invoice_date, or 'undated' if it is not a valid timestamp in the expected format."""
    date = col("invoice_date")
    return when(parse_shop_time(date).isNotNull(), substring(date, 1, 7)).otherwise(
        "undated"
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column: row, null and exact distinct counts, finite numeric range and maximum string length."""
    null_number = lit(None).cast("double")
    null_length = lit(None).cast("int")
    stack_args = []
    for field in df.schema:
        value = col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        number = (
            when(is_finite(value.cast("double")), value.cast("double"))
            if is_numeric
            else null_number
        )
        length = (
            F.length(value) if isinstance(field.dataType, StringType) else null_length
        )
        # Adding zero turns -0.0 into 0.0, so that the two count as one distinct value.
        text = (value + 0 if is_numeric else value).cast("string")
        stack_args.extend([lit(field.name), text, number, length])
    value_counts = (
        df.select(
            stack(lit(len(df.columns)), *stack_args).alias(
                "column_name", "text", "number", "length"
            )
        )
        .groupBy("column_name", "text", "number", "length")
        .agg(count("*").alias("rows"))
    )
    column_names = literal_df(
        df.sparkSession,
        [{"column_name": name} for name in df.columns],
        "column_name string",
    )
    return (
        union_all(value_counts, column_names)
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(col("text").isNull(), col("rows"))).alias("null_count"),
            count("text").alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max("length").alias("max_length"),
        )
    )
