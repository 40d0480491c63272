"""Base classes for the streaming job lifecycle: start, stop, savepoint and resume."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.session import get_parallelism, session_defaults
from tillstream.sources.folders import Folder
from tillstream.sources.tables import AppendTable, KeyedTable, PlainTable

log = logging.getLogger(__name__)

_STREAM_DEFAULTS = {
    # Keep state off-heap in RocksDB. Changelog checkpointing uploads only each batch's changes, and disabling
    # row count tracking avoids a read before every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let AQE coalesce cached plans; otherwise a small aggregate runs a task and writes a file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_POLL_SECONDS = 0.2
_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class RunSettings:
    """How a job runs. With ``drain`` it processes what is there and ends. Otherwise it runs until it is
    stopped, starting a micro-batch, and with it a checkpoint, every ``interval_ms``. A job that needs arrival order
    works off a backlog in steps of at most ``step_rows`` rows."""

    checkpoint: str
    name: str | None = None
    interval_ms: int = 5_000
    drain: bool = True
    step_rows: int = 50_000_000

    def __post_init__(self):
        if not self.checkpoint.strip():
            raise ValueError("A streaming job needs a checkpoint path.")
        if self.interval_ms <= 0:
            raise ValueError("The checkpoint interval must be positive.")
        if self.step_rows <= 0:
            raise ValueError("A step must hold at least one row.")


class TimeSpan(NamedTuple):
    """An inclusive time range in epoch microseconds."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> TimeSpan | None:
        """Return the min-to-max range of a timestamp column, or None if there are no rows."""
        min_ts, max_ts = df.agg(
            unix_micros(F.min(column)), unix_micros(F.max(column))
        ).first()
        return None if min_ts is None else cls(min_ts, max_ts)

    def holds(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that can be pushed down to Parquet."""
        return col(column).between(*(timestamp_micros(lit(bound)) for bound in self))


class StreamJob(ABC):
    """A streaming query that resumes from its checkpoint on restart.

    If ``needs_order`` is set, input rows must be in arrival order across micro-batches.
    """

    needs_order = False

    def __init__(self, spark: SparkSession, settings: RunSettings):
        self.spark = spark
        self.settings = settings
        self.checkpoint = Folder(spark, settings.checkpoint)
        self._reported = -1

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's query and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    @abstractmethod
    def last_written_batch(self) -> int:
        """Return the id of the last micro-batch in the output, or -1 if there is none."""

    def last_begun_batch(self) -> int:
        """Return the id of the last micro-batch in the checkpoint's offset log, or -1 if there is none."""
        return _get_last_batch_id(self.checkpoint, "offsets")

    def state_settings(self) -> Mapping[str, object]:
        """Return the settings that the job's state depends on. Changing them requires a new checkpoint."""
        return {}

    def start(self, stream: DataFrame, poll_ms: int | None = None) -> StreamingQuery:
        """Start the job in the background. If ``poll_ms`` is set, poll for input at that interval until stopped."""
        settings = self.settings
        interval = f"{poll_ms or settings.interval_ms} milliseconds"
        trigger = (
            {"availableNow": True}
            if settings.drain and not poll_ms
            else {"processingTime": interval}
        )
        writer = (
            self.writer(stream)
            .option("checkpointLocation", settings.checkpoint)
            .trigger(**trigger)
        )
        if settings.name:
            writer = writer.queryName(settings.name)
        self.claim_checkpoint()
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with session_defaults(self.spark, {**_STREAM_DEFAULTS, **shuffle_conf}):
            return writer.start()

    @contextmanager
    def running(
        self, stream: DataFrame, poll_ms: int | None = None
    ) -> Iterator[StreamingQuery]:
        """Start the job and stop it when the context exits."""
        self._reported = _get_last_batch_id(self.checkpoint, "commits")
        query = self.start(stream, poll_ms)
        try:
            yield query
        finally:
            query.stop()
        self.report(query)

    def run(self, stream: DataFrame, until: Callable[[], bool] = lambda: False) -> Self:
        """Run the job until its input is drained or ``until`` returns true. Raise if a batch fails."""
        with self.running(stream) as query:
            while not query.awaitTermination(_POLL_SECONDS) and not until():
                self.report(query)
            self._await_running_batch(query)
        return self

    def batch_finished(self, progress: StreamingQueryProgress) -> None:
        """Log batch progress. Called by :meth:`report` once per completed micro-batch."""
        log.info(
            "Batch %d read %d rows in %d ms.",
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )

    def take_savepoint(self, path: str) -> None:
        """Copy the stopped job's offsets and state to a new folder, from which it can be resumed."""
        self.checkpoint.require("checkpoint", "metadata").copy_to(path)

    def restore_savepoint(self, path: str) -> Self:
        """Copy a savepoint to this job's checkpoint path, which must not exist yet. The savepoint is not modified."""
        Folder(self.spark, path).require("savepoint", "metadata").copy_to(
            self.checkpoint.path
        )
        return self

    def claim_checkpoint(self) -> None:
        """Check that the checkpoint would not skip batches or load incompatible state, then record the state settings."""
        checkpoint = self.checkpoint
        if self.last_written_batch() > self.last_begun_batch():
            raise RuntimeError(
                f"The output holds batches that the checkpoint {checkpoint.path} does not know. "
                "Resume from the latest checkpoint or savepoint, or write to a new folder."
            )
        if expected := ",".join(
            f"{name}={value}" for name, value in self.state_settings().items()
        ):
            if conflicts := set(checkpoint.names("settings")) - {expected}:
                raise RuntimeError(
                    f"The checkpoint {checkpoint.path} was made with {conflicts.pop()}, not {expected}."
                )
            checkpoint.create(f"settings/{expected}")

    def report(self, query: StreamingQuery) -> None:
        """Call :meth:`batch_finished` for each batch completed since the last report."""
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self._reported:
            return
        for progress in (
            [last_progress]
            if last_progress.batchId == self._reported + 1
            else query.recentProgress
        ):
            # Skip idle progress updates, which carry the id of a batch that has not run yet.
            if progress.batchId > self._reported and "addBatch" in progress.durationMs:
                self.batch_finished(progress)
                self._reported = progress.batchId

    def _await_running_batch(self, query: StreamingQuery) -> None:
        """Wait, up to a timeout, for the in-flight batch. Interrupting it is safe but would require reprocessing."""
        batch_id = _get_last_batch_id(self.checkpoint, "offsets")
        deadline = time.monotonic() + _TIMEOUT_SECONDS
        while (
            batch_id >= 0
            and not self.checkpoint.exists(f"commits/{batch_id}")
            and time.monotonic() < deadline
        ):
            if query.awaitTermination(_POLL_SECONDS / 10):
                return


class FileSinkJob(StreamJob):
    """A job that appends to one folder using Spark's built-in Parquet sink."""

    schema: str
    partition_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, output: str, settings: RunSettings):
        super().__init__(spark, settings)
        self.output = Folder(spark, output)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream into the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            self.prepare(stream)
            .writeStream.format("parquet")
            .option("path", self.output.path)
        )
        return writer.partitionBy(*self.partition_columns)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.output.path)

    def last_written_batch(self) -> int:
        return _get_last_batch_id(self.output, "_spark_metadata")


class ForeachBatchJob(StreamJob):
    """A job that processes each micro-batch with the batch DataFrame API and writes to ``table``."""

    output_mode = "append"

    def __init__(
        self, table: AppendTable | KeyedTable | PlainTable, settings: RunSettings
    ):
        super().__init__(table.spark, settings)
        self.table = table

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, the batch is replayed with the same rows and id."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def last_written_batch(self) -> int:
        return self.table.last_batch()

    def state_path(self, name: str) -> str:
        """Return a path for cross-batch state, inside the checkpoint so that savepoints include it."""
        return f"{self.checkpoint.path}/carried/{name}"


def update_state_only(batch: DataFrame) -> None:
    """Replay an already written batch to the noop sink, since Spark only saves state when the rows are consumed."""
    batch.write.format("noop").mode("append").save()


def print_lines(df: DataFrame, line_expr: Column, *order_by: str) -> None:
    """Print one line per row, fetching one partition at a time."""
    for (text,) in df.orderBy(*order_by).select(line_expr).toLocalIterator():
        print(text, flush=True)


def _get_last_batch_id(folder: Folder, log_name: str) -> int:
    """Return the last batch id in a Spark metadata log (one file per micro-batch), or -1 if it is empty."""
    return max(
        (int(name.removesuffix(".compact")) for name in folder.names(log_name)),
        default=-1,
    )
