"""Streaming counts per event-time window, with a watermark and allowed lateness."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.frames import cached, literal_df, union_all
from tillstream.functions.log_lines import format_firing_line
from tillstream.functions.numbers import sum_or_zero
from tillstream.operators import lateness
from tillstream.operators.lateness import WindowPolicy, get_arrival_order_columns
from tillstream.operators.traffic import aggregate_windows
from tillstream.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tillstream.streaming.job import FileSinkJob, RunSettings, print_lines
from tillstream.streaming.ordered import OrderedJob

log = logging.getLogger(__name__)

WINDOW_COUNT_SCHEMA = (
    "window_start timestamp, window_end timestamp, total_messages bigint"
)


class _WatermarkedJob(OrderedJob):
    """Base job that classifies each record by lateness and tracks the maximum event time across batches."""

    def __init__(self, table: AppendTable, settings: RunSettings, policy: WindowPolicy):
        super().__init__(table, settings)
        self.policy = policy
        state_schema = "latest bigint, window_end timestamp, messages bigint"
        self._state = SnapshotTable(
            self.spark, self.state_path("windows"), state_schema
        )

    def state_settings(self) -> Mapping[str, object]:
        return asdict(self.policy)

    @abstractmethod
    def handle(
        self, classified_events: DataFrame, max_event_time: int, batch_id: int
    ) -> None:
        """Write the batch's output and state, given the maximum event time up to and including this batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self._state.read(before=batch_id).first()
        previous_max_time = previous_state.latest if previous_state else None
        batch_max_time = batch.agg(F.max(unix_micros("event_ts"))).first()[0]
        if batch_max_time is not None:
            max_event_time = (
                batch_max_time
                if previous_max_time is None
                else max(batch_max_time, previous_max_time)
            )
            self.handle(
                lateness.classify_lateness(batch, self.policy, previous_max_time),
                max_event_time,
                batch_id,
            )


class WindowCountJob(_WatermarkedJob):
    """Append a row whenever a window fires: once when the watermark reaches its end, and again per late event.

    The state holds the maximum event time and the counts of the few windows still within their allowed lateness.
    If ``counts`` is set, the job also upserts every window's current count into that table, even before it fires.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        policy: WindowPolicy = WindowPolicy(),
        counts: str | None = None,
        echo: bool = False,
    ):
        schema = "window_start timestamp, window_end timestamp, kind string, total_messages bigint, watermark timestamp"
        super().__init__(AppendTable(spark, output, schema), settings, policy)
        self.counts = (
            KeyedTable(spark, counts, WINDOW_COUNT_SCHEMA, ["window_start"])
            if counts
            else None
        )
        self.echo = echo

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*get_arrival_order_columns(stream), "event_ts")

    def handle(
        self, classified_events: DataFrame, max_event_time: int, batch_id: int
    ) -> None:
        policy = self.policy
        previous_counts = self._state.read(before=batch_id).drop("latest")
        with cached(
            lateness.aggregate_window_counts(classified_events, policy, previous_counts)
        ) as window_counts:
            self.table.append(
                lateness.compute_window_firings(window_counts, policy), batch_id
            )
            totals = (
                window_counts.groupBy("window_end")
                .agg(F.sum("messages").alias("messages"))
                .filter("messages > 0")
            )
            if self.counts:
                self.counts.merge(
                    totals.select(
                        *policy.bounds(), col("messages").alias("total_messages")
                    ),
                    batch_id,
                )
            is_open = (
                unix_micros("window_end") + policy.lateness
                > max_event_time - policy.disorder
            )
            self._state.replace(
                totals.filter(is_open).withColumn(
                    "latest", lit(max_event_time).cast("bigint")
                ),
                batch_id,
            )
        if self.echo:
            print_lines(
                self.table.read_batch(batch_id),
                format_firing_line(),
                "watermark",
                "window_start",
                "total_messages",
            )


class LateEventJob(_WatermarkedJob):
    """Append the events that :class:`WindowCountJob` drops. ``dropped`` is their count for the current run."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        policy: WindowPolicy = WindowPolicy(),
    ):
        schema = (
            "record_id bigint, event_id string, user_id bigint, event_type string, event_ts timestamp, "
            "window_end timestamp, missed_by_ms bigint"
        )
        super().__init__(AppendTable(spark, output, schema), settings, policy)
        self.dropped = 0

    def handle(
        self, classified_events: DataFrame, max_event_time: int, batch_id: int
    ) -> None:
        self.table.append(
            lateness.get_dropped_events(classified_events, self.policy), batch_id
        )
        self._state.replace(
            literal_df(self.spark, [{"latest": max_event_time}], self._state.schema),
            batch_id,
        )
        dropped_count = self.table.read_batch(batch_id).count()
        self.dropped += dropped_count
        log.info("Batch %d dropped %d records as too late.", batch_id, dropped_count)


class FinalWindowJob(FileSinkJob):
    """Append each window's count once, when its allowed lateness has elapsed, using Spark's built-in watermark.

    This is the cheapest way to count. The watermark advances only between micro-batches, so a record that is
    slightly too late may still be counted. After :meth:`run`, ``dropped`` is the number of late records dropped.
    """

    needs_order = True
    schema = WINDOW_COUNT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        policy: WindowPolicy = WindowPolicy(),
    ):
        super().__init__(spark, output, settings)
        self.policy = policy
        self.dropped = 0
        self._received = 0

    def state_settings(self) -> Mapping[str, object]:
        return {"size": self.policy.size}

    def prepare(self, stream: DataFrame) -> DataFrame:
        watermark_delay = f"{self.policy.disorder + self.policy.lateness} microseconds"
        events = stream.select("event_ts").observe(
            "received", count("*").alias("records")
        )
        return aggregate_windows(
            events.withWatermark("event_ts", watermark_delay), self.policy.size
        )

    @contextmanager
    def running(
        self, stream: DataFrame, poll_ms: int | None = None
    ) -> Iterator[StreamingQuery]:
        self._received = self.dropped = 0
        count_before = self._counted()
        with super().running(stream, poll_ms) as query:
            yield query
        # Spark's late-row metric counts partial aggregates, not records. If nonzero, recompute it as received minus counted.
        if self.dropped and (count_after := self._counted()) is not None:
            self.dropped = self._received - (count_after - count_before)
        log.info("This run dropped %d records as too late.", self.dropped)

    def batch_finished(self, progress: StreamingQueryProgress) -> None:
        super().batch_finished(progress)
        self.dropped += sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if "received" in progress.observedMetrics:
            self._received += progress.observedMetrics["received"]["records"]

    def _counted(self) -> int | None:
        """Return the total record count across closed and open windows, or None if the state store is unreadable."""
        if not self.checkpoint.names("commits"):
            return 0
        if quote(self.checkpoint.path, safe="/:@=+,") != self.checkpoint.path:
            log.warning(
                "Spark cannot inspect state under a path that needs escaping; drops are a lower bound."
            )
            return None
        open_windows = self.spark.read.format("statestore").load(self.checkpoint.path)
        counts = union_all(
            self.result(),
            open_windows.select(col("value.count").alias("total_messages")),
        )
        return counts.agg(sum_or_zero("total_messages")).first()[0]
