"""Read stored Parquet tables, as a batch or as a stream."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.session import BATCH_BYTES_PER_CORE, get_setting
from tillstream.sources.folders import Folder

# Schemas of the tables in a data directory. Each table is a file or directory named <table>.parquet.
TABLE_SCHEMAS = {
    "invoice_csv": schemas.EXPORT_RECORD_SCHEMA,
    "invoice_avro_topic": schemas.MESSAGE_SCHEMA,
    "invoice_json_topic": schemas.MESSAGE_SCHEMA,
    "activity_topic": schemas.MESSAGE_SCHEMA,
    "value_topic": schemas.MESSAGE_SCHEMA,
    "rule_topic": schemas.MESSAGE_SCHEMA,
    "invoice_lines": schemas.STORED_INVOICE_SCHEMA,
    "activity_log": schemas.ACTIVITY_SCHEMA,
    "value_log": schemas.VALUE_EVENT_SCHEMA,
    "rule_log": schemas.RULE_SCHEMA,
    "events": schemas.SITE_EVENT_SCHEMA,
}

# In compressed bytes: Spark's default minimum split size, and the minimum input that justifies a parsing task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read a table listed in :data:`TABLE_SCHEMAS` as a batch.

    Set ``spread`` if expensive parsing follows; see :func:`repartition_single_file`.
    """
    path = table_path(data_dir, table)
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    return repartition_single_file(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    in_order: bool = True,
    spread: bool = False,
) -> DataFrame:
    """Stream a table listed in :data:`TABLE_SCHEMAS`; see :func:`stream_parquet` and :func:`repartition_single_file`."""
    path = table_path(data_dir, table)
    df = stream_parquet(spark, path, TABLE_SCHEMAS[table], in_order)
    return repartition_single_file(df, path) if spread else df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table, inferring the schema from its files."""
    return spark.read.parquet(Folder(spark, path).require("Parquet table").path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, in_order: bool = True
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files in a directory.

    Backlog files are unordered, so with ``in_order`` each micro-batch reads all available files. This
    ensures that no row is seen before an earlier one. Otherwise micro-batches are bounded in size.
    """
    source = Folder(spark, path).require("Parquet input")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if not in_order:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option(
            "maxBytesPerTrigger", num_cores * get_setting(spark, BATCH_BYTES_PER_CORE)
        )
    if source.is_file():
        # The file stream source rejects a path to a single file, but accepts a glob matching only that file.
        parent, separator, file_name = source.path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{file_name}}}")
    return reader.parquet(source.path)


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across the cores if its source ``path`` is a single file with few input splits.

    Each row group is read by one task, which would otherwise do all of its parsing too. Directories and
    large files already provide enough parallelism and are not shuffled.
    """
    spark = df.sparkSession
    source = Folder(spark, path)
    if not source.is_file():
        return df
    size_bytes = source.file_bytes()
    read_tasks = min(source.row_groups(), ceil(size_bytes / _MIN_SPLIT_BYTES))
    parse_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(parse_tasks, *df.columns)
        if parse_tasks >= 2 * read_tasks > 0
        else df
    )
