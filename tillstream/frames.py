"""Small DataFrame helpers used throughout the library."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tillstream.session import new_work_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared work directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives later scans
    column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def evaluate_once(rows: DataFrame, expensive_cols: Sequence[str]) -> DataFrame:
    """Prevent predicate pushdown from re-evaluating ``expensive_cols`` in a downstream filter.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it.
    It never does this for generator output, so the columns are passed through a generator.
    """
    other_cols = [column for column in rows.columns if column not in expensive_cols]
    return rows.select(*other_cols, inline(array(struct(*expensive_cols))))


def literal_struct_array(records: Sequence[Mapping], schema: str) -> Column:
    """Build a literal array of structs with the fields in the DDL string ``schema``."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this does not start a Python worker."""
    df = spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(records, schema))
    )
    return df if records else df.limit(0)


def union_all(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def replicate_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk: int = 100_000
) -> DataFrame:
    """Replicate each row ``count_col`` times (must be at least 1), adding a 1-based index in ``index_col``.

    Large counts are split into chunks and repartitioned before exploding to avoid task skew.
    """
    chunks_df = rows.withColumn(
        "_first", explode(sequence(lit(1), col(count_col), lit(chunk)))
    )
    chunk_end = least(col("_first") + (chunk - 1), col(count_col))
    return (
        chunks_df.repartition(*chunks_df.columns)
        .withColumn(index_col, explode(sequence("_first", chunk_end)))
        .drop("_first")
    )
