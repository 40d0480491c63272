"""Tables maintained incrementally by streaming aggregations.

Running aggregates are kept in Spark's state store. Each task does a partial aggregation before the shuffle, so
hot keys do not cause skew. By default there is no watermark: late records are never dropped, and a backlog
can be read in any order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.frames import union_all
from tillstream.functions.times import SECOND
from tillstream.operators.blocking import summarise_rules
from tillstream.operators.lateness import get_arrival_order_columns
from tillstream.operators.sales import HLL_LG_CONFIG_K, compute_invoice_totals
from tillstream.operators.traffic import aggregate_windows
from tillstream.schemas import ACTIVITY_SCHEMA
from tillstream.sources.tables import DELETED_COLUMN, AppendTable, KeyedTable
from tillstream.streaming.job import ForeachBatchJob, RunSettings, update_state_only

log = logging.getLogger(__name__)


class AggregationJob(ForeachBatchJob):
    """Upsert each micro-batch's updated aggregation rows into a keyed table."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str, settings: RunSettings):
        super().__init__(KeyedTable(spark, output, self.schema, self.keys), settings)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            update_state_only(batch)
        self.table.merge(batch, batch_id)


class WindowAggregationJob(AggregationJob):
    """Aggregate by event-time window. Uses tumbling windows unless ``slide`` is given.

    ``horizon`` sets the watermark delay: a window is evicted from state once the latest event is that far past its end.
    Its row stays in the table, but further late events are dropped. ``dropped_updates`` counts the partial aggregates,
    each covering one or more events, that the watermark dropped during this run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        size: int = 10 * SECOND,
        slide: int | None = None,
        horizon: int | None = None,
    ):
        super().__init__(spark, output, settings)
        self.size = size
        self.slide = slide
        self.horizon = horizon
        self.needs_order = horizon is not None
        self.dropped_updates = 0

    def batch_finished(self, progress: StreamingQueryProgress) -> None:
        super().batch_finished(progress)
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            self.dropped_updates += dropped_count
            log.warning(
                "Batch %d dropped %d updates to windows beyond the horizon.",
                progress.batchId,
                dropped_count,
            )

    def state_settings(self) -> Mapping[str, object]:
        return {"size": self.size, "slide": self.slide or self.size}

    def per_window(
        self, stream: DataFrame, agg_expr: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the event count and ``agg_expr``, grouped by window and the ``by`` columns."""
        if self.horizon is not None:
            stream = stream.withWatermark("event_ts", f"{self.horizon} microseconds")
        return aggregate_windows(stream, self.size, agg_expr, slide=self.slide, by=by)


class WindowUpdatesJob(WindowAggregationJob):
    """Count events per window and event type."""

    schema = (
        "window_start timestamp, window_end timestamp, event_type string, total_messages bigint, "
        "last_received_at timestamp"
    )
    keys = ("window_start", "event_type")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.per_window(
            stream, F.max("received_at").alias("last_received_at"), by=["event_type"]
        )


class WindowUsersJob(WindowAggregationJob):
    """Count events and approximate distinct users per window, keeping one bounded-size HLL sketch per window."""

    schema = "window_start timestamp, window_end timestamp, total_messages bigint, approx_users bigint"
    keys = ("window_start",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        approx_users = hll_sketch_estimate(hll_sketch_agg("user_id", HLL_LG_CONFIG_K))
        return self.per_window(stream, approx_users.alias("approx_users"))


class InvoiceTotalsJob(AggregationJob):
    """Maintain totals per invoice. An invoice's lines may arrive in different batches."""

    schema = "invoice_no string, line_count bigint, unpriced_lines bigint, net_amount double, customer_id bigint"
    keys = ("invoice_no",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_invoice_totals(stream)


class BlockRegistryJob(AggregationJob):
    """Maintain the first and last rule timestamps and the rule count for each blocked user."""

    schema = "blocked_user bigint, blocked_since timestamp, last_rule_at timestamp, rule_count bigint"
    keys = ("blocked_user",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return summarise_rules(stream)


class UserTotalsJob(AggregationJob):
    """Maintain lifetime totals per user from events and rules. A rule permanently deletes its user's row."""

    schema = "user_id bigint, event_count bigint, total_amount double, last_received_at timestamp"
    keys = ("user_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_blocked = bool_or("is_rule")
        return stream.groupBy("user_id").agg(
            is_blocked.alias(DELETED_COLUMN),
            when(~is_blocked, count("*")).alias("event_count"),
            when(~is_blocked, F.sum("amount")).alias("total_amount"),
            when(~is_blocked, F.max("received_at")).alias("last_received_at"),
        )


class LatestPerKeyJob(AggregationJob):
    """Keep a topic's latest message per key. A tombstone (null value) deletes the key until a newer value arrives."""

    schema = "msg_key binary, msg_value binary, broker_ts timestamp, partition_no int, msg_offset bigint"
    keys = ("msg_key",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(col("msg_key").isNotNull())
            .groupBy("msg_key")
            .agg(
                F.max(
                    struct("broker_ts", "partition_no", "msg_offset", "msg_value")
                ).alias("latest")
            )
            .select("msg_key", "latest.*")
            .withColumn(DELETED_COLUMN, col("msg_value").isNull())
        )


class DeduplicationJob(ForeachBatchJob):
    """Deduplicate by event_id with no time limit, keeping the first arrival and all events with a null id.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one
    task. Taking the minimum per id keeps the first arrival and allows partial aggregation before the shuffle.
    """

    output_mode = "update"
    needs_order = True

    def __init__(self, spark: SparkSession, output: str, settings: RunSettings):
        super().__init__(AppendTable(spark, output, ACTIVITY_SCHEMA), settings)

    def prepare(self, stream: DataFrame) -> DataFrame:
        record = struct(
            *get_arrival_order_columns(stream), "user_id", "event_type", "event_ts"
        )
        has_id = col("event_id").isNotNull()
        cumulative = (
            stream.filter(has_id)
            .groupBy("event_id")
            .agg(F.min(record).alias("first"), count("*").alias("copies"))
        )
        current_batch = stream.select(
            "event_id",
            when(~has_id, record).alias("without_id"),
            lit(-1).alias("copies"),
        )
        return union_all(cumulative, current_batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            update_state_only(batch)
        # An id is new if its cumulative count minus its count in this batch is zero.
        net_counts = batch.groupBy("event_id", "without_id").agg(
            F.min("first").alias("first"), F.sum("copies").alias("n")
        )
        repeat_count = when(col("n") == 0, 1).otherwise(-col("n")).cast("int")
        records = array_repeat(coalesce("first", "without_id"), repeat_count)
        self.table.append(
            net_counts.filter("n <= 0").select("event_id", inline(records)), batch_id
        )
