"""Backlog processing for jobs whose results depend on arrival order.

A backlog's partitions and files are read at different speeds, so its order is unknown until it has been read in
full. A large micro-batch is therefore staged once, range-partitioned by arrival time, and then processed in
bounded steps. Each step writes its own output and state and is then marked as done in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from math import ceil
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.frames import union_all
from tillstream.operators.skew import (
    RunningAggregate,
    with_running_aggregates,
    with_slice,
)
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.folders import Folder
from tillstream.sources.tables import AppendTable
from tillstream.streaming.job import ForeachBatchJob, RunSettings, StreamJob

# Leave headroom in each step, because each of its two approximate boundaries may be off by 10% of a step.
_TARGET_STEP_FILL_RATIO = 0.8
_STEP_BOUNDARY_ERROR = 0.1
_STEP_POLL_MS = 200

Job = TypeVar("Job", bound=StreamJob)


class OrderedJob(ForeachBatchJob):
    """A job that calls ``process`` once per step in ``arrival`` order, with consecutive step ids across batches.

    Steps are materialized as Parquet, so repeated scans are cheap. A step has at most ``step_rows`` rows, except that
    rows with the same arrival timestamp are never split across steps. A micro-batch within the limit is a single step.
    """

    needs_order = True
    arrival = "received_at"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.prepare(stream).writeStream.foreachBatch(self._take_steps)

    def last_begun_batch(self) -> int:
        return self._first_step(super().last_begun_batch() + 1) - 1

    def begin_step(self, step_df: DataFrame, step_id: int) -> DataFrame:
        """Return the rows to process for one step of a multi-step backlog."""
        return step_df

    def _take_steps(self, batch: DataFrame, batch_id: int) -> None:
        backlog = Folder(self.spark, f"{self.checkpoint.path}/backlog")
        batch_dir = str(batch_id)
        first_step_id = self._first_step(batch_id)
        reader = batch.sparkSession.read.schema(batch.schema)
        if batch_id not in self._step_counts():
            with backlog.scratch() as temp_dir:
                observation = Observation()
                path = f"{backlog.path}/{temp_dir}/rows"
                batch.observe(observation, count("*").alias("rows")).write.parquet(path)
                # A batch that started as a single step is replayed as one, even if step_rows has since changed.
                if (
                    observation.get["rows"] <= self.settings.step_rows
                    or self.last_written_batch() >= first_step_id
                ):
                    self.process(reader.parquet(path), first_step_id)
                    return
                with backlog.staged(batch_dir) as staging_path:
                    self._lay_out(
                        reader.parquet(path), observation.get["rows"], staging_path
                    )
            self.checkpoint.create(
                f"steps/planned/{batch_id}-{len(backlog.names(batch_dir))}"
            )
        step_dirs = sorted(
            backlog.names(batch_dir), key=lambda name: int(name.removeprefix("step="))
        )
        for step_id, step_dir in enumerate(step_dirs, start=first_step_id):
            if not self.checkpoint.exists(f"steps/done/{step_id}"):
                self.process(
                    self.begin_step(
                        reader.parquet(f"{backlog.path}/{batch_dir}/{step_dir}"),
                        step_id,
                    ),
                    step_id,
                )
                self.checkpoint.create(f"steps/done/{step_id}")
        backlog.discard_own(batch_dir)

    def _lay_out(self, df: DataFrame, row_count: int, path: str) -> None:
        num_steps = ceil(
            row_count / (_TARGET_STEP_FILL_RATIO * self.settings.step_rows)
        )
        arrival_micros = unix_micros(self.arrival).alias("instant")
        quantiles = [step / num_steps for step in range(1, num_steps)]
        bounds = (
            df.select(arrival_micros)
            .agg(
                percentile_approx(
                    "instant", quantiles, ceil(num_steps / _STEP_BOUNDARY_ERROR)
                )
            )
            .first()[0]
        )
        partitioned_df = with_slice(
            df, [Row(instant=bound) for bound in sorted(set(bounds))], [arrival_micros]
        )
        partitioned_df = partitioned_df.withColumnRenamed("_slice", "step").hint(
            "rebalance", "step"
        )
        partitioned_df.write.mode("append").partitionBy("step").parquet(path)

    def _step_counts(self) -> dict[int, int]:
        """Return the step count for each micro-batch that was split, keyed by batch id."""
        return dict(
            map(int, name.split("-")) for name in self.checkpoint.names("steps/planned")
        )

    def _first_step(self, batch_id: int) -> int:
        return batch_id + sum(
            num_steps - 1
            for split_batch_id, num_steps in self._step_counts().items()
            if split_batch_id < batch_id
        )


def run_in_steps(
    job: Job, stream: DataFrame, output: str, until: Callable[[], bool] = lambda: False
) -> Job:
    """Run any job so that, if it needs arrival order, it commits a backlog in bounded steps.

    Spark's own watermarks and state advance only from one micro-batch to the next. For a job that uses these, a
    second query cuts the steps and passes them through the hidden folder ``_steps`` of its ``output``, where the job
    finds one at a time. That folder is not in the checkpoint, since the job knows files by path and savepoints move.
    """
    if not job.needs_order or isinstance(job, OrderedJob):
        return job.run(stream, until)
    steps = AppendTable(
        job.spark, f"{output}/_steps", ", ".join(map(" ".join, stream.dtypes))
    )
    _StepForwarder(job, steps).feed(stream, until)
    return job


class _StepForwarder(OrderedJob):
    """Forward each step to a running downstream job and wait for that job to commit it."""

    _consumer: StreamingQuery

    def __init__(self, job: StreamJob, steps: AppendTable):
        super().__init__(
            steps,
            replace(
                job.settings, checkpoint=f"{job.checkpoint.path}/intake", name=None
            ),
        )
        self._job = job
        self._receipts = Folder(self.spark, self.state_path("receipts"))

    def feed(self, stream: DataFrame, until: Callable[[], bool]) -> None:
        """Run both jobs until the stream is drained or ``until`` returns true."""
        if self._job.last_begun_batch() >= 0 > self.last_begun_batch():
            raise RuntimeError(
                f"The checkpoint {self._job.checkpoint.path} was made without steps; use a new one."
            )
        self.claim_checkpoint()
        reader = self.spark.readStream.schema(self.table.schema).option(
            "recursiveFileLookup", True
        )
        # Unlike a plain folder path, a glob tolerates having no matches and steps being deleted during listing.
        with self._job.running(
            reader.parquet(f"{self.table.folder.path}/batch=*"), _STEP_POLL_MS
        ) as self._consumer:
            self.run(stream, until)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._last_receipt():
            with self._receipts.staged(str(batch_id)):
                self.table.append(batch, batch_id)
                self._consumer.processAllAvailable()
            self._job.report(self._consumer)
        self._receipts.discard_own(str(batch_id - 1))
        self.table.folder.discard_own(f"batch={batch_id}")

    def batch_finished(self, progress: StreamingQueryProgress) -> None:
        """Do nothing; the downstream job reports batch progress."""

    def last_written_batch(self) -> int:
        return max(self.table.last_batch(), self._last_receipt())

    def _last_receipt(self) -> int:
        return max(map(int, self._receipts.names()), default=-1)


class MergedLogJob(OrderedJob):
    """Append messages from several topics to one log in arrival order, with gapless sequence numbers starting at 1.

    The input comes from :func:`union_topics`. Each output row's batch id is the id of the step that committed it.
    """

    arrival = "broker_ts"

    def __init__(self, spark: SparkSession, output: str, settings: RunSettings):
        super().__init__(
            AppendTable(
                spark,
                output,
                f"sequence_no bigint, source_table string, {MESSAGE_SCHEMA}",
            ),
            settings,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        prev_batch_id = self.table.last_batch(before=batch_id)
        last_sequence_no = (
            self.table.read_batch(prev_batch_id).agg(F.max("sequence_no")).first()[0]
            if prev_batch_id >= 0
            else 0
        )
        order_by = ["broker_ts", "topic_no", "partition_no", "msg_offset"]
        numbered_df = with_running_aggregates(
            batch, [], order_by, place=RunningAggregate("sum", lit(1))
        )
        self.table.append(
            numbered_df.withColumn("sequence_no", col("place") + last_sequence_no),
            batch_id,
        )


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union message streams, tagging each row with its source. The order of ``topics`` breaks ties in arrival time."""
    tags = (
        {"source_table": lit(name), "topic_no": lit(topic_no)}
        for topic_no, name in enumerate(topics)
    )
    return union_all(
        *(messages.withColumns(tag) for messages, tag in zip(topics.values(), tags))
    )
