"""Scratch workspace for a plan run, and helpers to stream a stored table incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from tillstream.session import new_work_dir
from tillstream.sources.parquet import stream_parquet
from tillstream.sources.tables import AppendTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.job import RunSettings, TimeSpan


class Workspace:
    """A new working directory in shared storage, with output and checkpoint paths for a job."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self.output = self.path("output")
        self.settings = RunSettings(self.path("checkpoint"), drain=True)

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self.root}/{name}"

    def topic(self, name: str) -> FolderTopic:
        """Return a folder-backed topic inside the workspace."""
        return FolderTopic(self.spark, self.path(name))

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a Parquet table and read it back."""
        rows.write.parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))


class IncrementalFeed:
    """A streaming source that exposes only the table rows appended so far by :meth:`deliver`."""

    def __init__(self, rows: DataFrame, path: str):
        self._rows = rows
        self._inbox = AppendTable(
            rows.sparkSession, path, ", ".join(map(" ".join, rows.dtypes))
        )

    def deliver(self, condition: Column) -> DataFrame:
        """Append the rows matching ``condition`` as a new batch and return a stream of all batches."""
        staging_table = self._inbox
        staging_table.append(
            self._rows.filter(condition), staging_table.last_batch() + 1
        )
        return stream_parquet(
            staging_table.spark, staging_table.folder.path, staging_table.schema
        )


def first_half_filter(rows: DataFrame, timestamp_col: str) -> Column:
    """Return a filter for timestamps at or before the midpoint of the time range in ``rows``."""
    span = TimeSpan.of(rows, timestamp_col) or TimeSpan(0, 0)
    return col(timestamp_col) <= timestamp_micros(lit((span.first + span.last) // 2))


def three_way_split_filters(rows: DataFrame, timestamp_col: str) -> list[Column]:
    """Return filters splitting ``rows`` into three time ranges, all non-empty given 3+ distinct timestamps."""
    span = TimeSpan.of(rows, timestamp_col) or TimeSpan(0, 0)
    ts_micros = unix_micros(timestamp_col)
    interior_rows = rows.filter((ts_micros > span.first) & (ts_micros < span.last))
    lower_bound, upper_bound = (
        interior_rows.agg(percentile_approx(ts_micros, [1 / 3, 2 / 3])).first()[0]
        or span
    )
    return [
        ts_micros < lower_bound,
        ts_micros.between(lower_bound, upper_bound),
        ts_micros > upper_bound,
    ]
