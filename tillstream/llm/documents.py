"""Column expressions and key-based filters for document tables with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tillstream.frames import materialize
from tillstream.operators.skew import join_lookup


def text_bytes(text_col: str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def sanitize_text(text_col: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key from the id and a text hash, which distinguishes rows with null or duplicate ids."""
    return concat_ws(":", col(id_col).cast("string"), xxhash64(text_bytes(text_col)))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_rows_by_key(
    docs: DataFrame, key: Column, keys_to_drop: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is in ``keys_to_drop``, a single-column DataFrame that should be cheap to read."""
    key_col = unique_column_name(docs, "row_key")
    return join_lookup(
        docs.withColumn(key_col, key),
        keys_to_drop.toDF(key_col),
        [key_col],
        "left_anti",
    ).drop(key_col)


def deduplicate_by_key(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Keep one row for each ``key`` marked ``kept`` at least once. ``keep_flags`` has one row per row of ``docs``."""
    key_stats = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    unaffected_docs = drop_rows_by_key(docs, key, affected_keys.select("key"))
    key_col = unique_column_name(docs, "row_key")
    duplicate_keys = affected_keys.filter("kept").select(col("key").alias(key_col))
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = join_lookup(
        docs.withColumn(key_col, key), duplicate_keys, [key_col], "left_semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates([key_col]).drop(key_col))
