"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled bounds. Spark's external sort makes equal texts adjacent within
a partition, and each text is compared in full with the previous one. The partition key is salted with a hash of the
id, so a very large group of duplicates is spread over several partitions. The few runs that touch a partition
boundary are merged in a second sort.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    lag,
    lit,
    replace,
    row_number,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from tillstream.frames import materialize
from tillstream.llm.documents import deduplicate_by_key, row_key, text_bytes
from tillstream.operators.skew import MAX_SLICES, with_slice
from tillstream.session import get_parallelism

_SAMPLES_PER_RANGE = 24
_RANGE_BOUND_BYTES = 16


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    normalise: Callable[[Column], Column] = without_whitespace,
    prefer: Column | None = None,
) -> DataFrame:
    """Return each document's id, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    Each duplicate group keeps the row with the highest ``prefer`` value, breaking ties by smallest id.
    Null text is treated as empty, and null ids sort last. Identical rows each count towards ``group_size``, and at
    most one of them is ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    groups = _group_duplicates(docs, id_col, text_col, normalise, prefer)
    digest = col("digest").alias("text_sha256")
    return groups.select(
        col("id").alias(id_col), "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    normalise: Callable[[Column], Column] = without_whitespace,
    prefer: Column | None = None,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, preserving all columns."""
    return deduplicate_by_key(
        docs,
        row_key(id_col, text_col),
        _group_duplicates(docs, id_col, text_col, normalise, prefer),
    )


def _group_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    normalise: Callable[[Column], Column],
    prefer: Column | None,
) -> DataFrame:
    def prepare_for_sort(df: DataFrame) -> DataFrame:
        return df.select(
            col(id_col).alias("id"),
            row_key(id_col, text_col).alias("key"),
            normalise(text_bytes(text_col).cast("string"))
            .cast("binary")
            .alias("content"),
            (lit(0) if prefer is None else prefer).alias("merit"),
            lit(1).alias("group_size"),
        ).withColumn("digest", sha2("content", 256))

    num_partitions = min(get_parallelism(docs.sparkSession), MAX_SLICES)
    sample_fraction = min(
        1.0, num_partitions * _SAMPLES_PER_RANGE / max(docs.count(), 1)
    )
    bounds = _compute_range_bounds(
        prepare_for_sort(docs.sample(sample_fraction, seed=1)), num_partitions
    )
    with_range = with_slice(
        prepare_for_sort(docs), bounds, _sort_key_columns()
    ).withColumnRenamed("_slice", "range")
    at_boundary = col("digest").isin({bound.digest for bound in bounds})
    runs = materialize(
        _find_duplicate_runs(
            with_range.repartitionById(num_partitions, "range"), "range", at_boundary
        )
    )
    return _merge_boundary_runs(runs)


def _sort_key_columns() -> list[Column]:
    prefix = F.hex(substring("content", 1, _RANGE_BOUND_BYTES))
    return [prefix.alias("head"), col("digest"), xxhash64("id").alias("salt")]


def _compute_range_bounds(sample: DataFrame, num_partitions: int) -> list[Row]:
    sort_keys = sorted(sample.select(*_sort_key_columns()).collect())
    return [
        sort_keys[len(sort_keys) * i // num_partitions]
        for i in range(1, num_partitions)
        if sort_keys
    ]


def _find_duplicate_runs(
    df: DataFrame, partition_col: str, may_continue: Column
) -> DataFrame:
    """Find runs of equal content per partition. Only the first row of a ``may_continue`` run retains its content."""
    content_window = Window.partitionBy(partition_col).orderBy(
        "content", desc("merit"), asc_nulls_last("id"), "key"
    )
    is_run_start = ~lag("content").over(content_window).eqNullSafe(col("content"))
    cumulative_window = Window.partitionBy(partition_col).orderBy("place")
    run_window = Window.partitionBy(partition_col, "run")
    return (
        df.withColumns(
            {"place": row_number().over(content_window), "kept": is_run_start}
        )
        .withColumn("content", when(col("kept") & may_continue, col("content")))
        .withColumn(
            "run", F.max(when(col("kept"), col("place"))).over(cumulative_window)
        )
        .withColumn("keep_id", F.max(when(col("kept"), col("id"))).over(run_window))
        .withColumn("group_size", F.sum("group_size").over(run_window))
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs of the same text across partitions. Each partition has at most two, so they are broadcast."""
    boundary_runs = runs.filter("content IS NOT NULL").withColumnRenamed(
        "run", "own_run"
    )
    merged = _find_duplicate_runs(
        boundary_runs, "digest", may_continue=lit(False)
    ).select(
        "range",
        col("own_run").alias("run"),
        struct("keep_id", "group_size", "kept").alias("merged"),
    )
    return runs.join(broadcast(merged), ["range", "run"], "left").withColumns(
        {
            "keep_id": when(isnull("merged"), col("keep_id")).otherwise(
                col("merged.keep_id")
            ),
            "group_size": coalesce("merged.group_size", "group_size"),
            "kept": col("kept") & coalesce("merged.kept", lit(True)),
        }
    )
