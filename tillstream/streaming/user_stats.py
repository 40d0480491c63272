"""Per-user count and sum of unexpired values, with blocking rules and periodic reports.

A keyed state operator would process all of a user's events in one task, and one account can send a
third of the traffic. Each micro-batch therefore uses the skew-safe batch operators instead. The state needed
across batches is small and stored in the checkpoint: unexpired values, pending timers, and the block list.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    timestamp_millis,
    unix_micros,
)

from tillstream.frames import cached, union_all
from tillstream.functions.log_lines import format_user_stats_line
from tillstream.operators.blocking import filter_before_block
from tillstream.operators.skew import LookupJoin
from tillstream.operators.timers import (
    ReportPolicy,
    generate_ticks,
    build_timer_runs,
    get_pending_timers,
)
from tillstream.operators.user_stats import apply_blocks, compute_ttl_totals
from tillstream.sources.tables import AppendTable, SnapshotTable
from tillstream.streaming.blocks import BlockList
from tillstream.streaming.job import RunSettings, TimeSpan, print_lines
from tillstream.streaming.ordered import OrderedJob

CLOCK_COLUMN = "emitted_at"


class UserStatsJob(OrderedJob):
    """Append each user's activity as rows of kind event, ignored_event, rule or tick.

    The input comes from :func:`tillstream.streaming.blocks.union_events_and_rules`. The job uses arrival time,
    so a replay produces the same rows as the live run. Timestamp ties are ordered as events, rules, then timers.

    If ``reports`` is false, no timers are set and no ticks are emitted. If ``echo`` is true, every row is also printed.

    Step n is written as output batch 2n. Odd batch IDs are reserved for :meth:`finish`.
    """

    clock = "broker"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        policy: ReportPolicy = ReportPolicy(),
        echo: bool = False,
        reports: bool = True,
    ):
        schema = (
            f"kind string, user_id bigint, {CLOCK_COLUMN} timestamp, record_id bigint, event_type string, amount double, "
            "event_time string, values_count bigint, current_sum double"
        )
        super().__init__(AppendTable(spark, output, schema), settings)
        self.policy = policy
        self.echo = echo
        self.reports = reports
        self._blocks = BlockList(spark, self.state_path("blocks"))
        # Each state row is either an unexpired value (timestamp and amount) or a pending timer (due time).
        state_schema = (
            f"user_id bigint, {CLOCK_COLUMN} timestamp, amount double, due bigint"
        )
        self.state = SnapshotTable(spark, self.state_path("users"), state_schema)

    def state_settings(self) -> Mapping[str, object]:
        return {**asdict(self.policy), "clock": self.clock, "reports": self.reports}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(CLOCK_COLUMN, col("received_at"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if span := TimeSpan.of(batch, CLOCK_COLUMN):
            self._advance(batch, span.last, batch_id)

    def finish(self) -> Self:
        """Signal end of input and fire the remaining timers until all values have expired.

        Skip this call if the job will be resumed and its unexpired values should still be counted.
        """
        last_batch_id = self.state.last_batch()
        if last_batch_id >= 0 and not self.table.has_batch(2 * last_batch_id + 1):
            values, timers = self._carried(last_batch_id + 1)
            expiry = F.max(unix_micros(CLOCK_COLUMN)) + self.policy.lifetime
            timer_runs = (
                values.groupBy("user_id")
                .agg(expiry.alias("expiry"))
                .join(timers, "user_id")
            )
            with cached(
                filter_before_block(
                    generate_ticks(timer_runs, self.policy),
                    self._blocks.table.read(),
                    "tick_at",
                )
            ) as ticks:
                empty_events = (
                    self.table.read()
                    .limit(0)
                    .drop("kind", "values_count", "current_sum")
                )
                self._emit(
                    compute_ttl_totals(
                        empty_events, CLOCK_COLUMN, self.policy.lifetime, values, ticks
                    ),
                    2 * last_batch_id + 1,
                )
        return self

    def last_written_batch(self) -> int:
        return self.table.last_batch() // 2

    def _advance(self, batch: DataFrame, now: int, batch_id: int) -> None:
        """Process a batch and fire timers due strictly before ``now``, since more messages may still arrive at ``now``."""
        policy = self.policy
        previous_values, timers = self._carried(batch_id)
        events = batch.filter("NOT is_rule").drop("is_rule")
        values = events.select(*previous_values.columns).unionByName(previous_values)
        with (
            self._blocks.updated(
                batch, batch_id, also_of=union_all(previous_values, timers)
            ) as blocks,
            cached(
                build_timer_runs(
                    values if self.reports else values.limit(0),
                    CLOCK_COLUMN,
                    policy,
                    timers,
                )
            ) as timer_runs,
        ):
            lookup = LookupJoin.choose(values, blocks, ["user_id"])
            totals = compute_ttl_totals(
                events,
                CLOCK_COLUMN,
                policy.lifetime,
                previous_values,
                due=generate_ticks(timer_runs, policy, before=now),
            )
            rules = batch.filter("is_rule").withColumn("kind", lit("rule"))
            self._emit(
                union_all(apply_blocks(totals, blocks, CLOCK_COLUMN, lookup), rules),
                2 * batch_id,
            )

            unexpired_values = values.filter(
                unix_micros(CLOCK_COLUMN) > now - policy.lifetime
            )
            state = union_all(
                unexpired_values, get_pending_timers(timer_runs, timers, policy, now)
            )
            blocked_users = blocks.filter(unix_micros("blocked_since") < now)
            self.state.replace(lookup.join(state, blocked_users, "left_anti"), batch_id)

    def _carried(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the unexpired values and pending timers at the start of a batch."""
        state = self.state.read(before=batch_id)
        if self.table.has_batch(2 * self.state.last_batch(before=batch_id) + 1):
            state = state.limit(0)
        return state.filter("due IS NULL").drop("due"), state.filter(
            "due IS NOT NULL"
        ).select("user_id", "due")

    def _emit(self, df: DataFrame, output_batch_id: int) -> None:
        self.table.append(df, output_batch_id)
        if self.echo:
            print_lines(
                self.table.read_batch(output_batch_id),
                format_user_stats_line(),
                CLOCK_COLUMN,
                "kind",
                "values_count",
            )


class WallClockUserStatsJob(UserStatsJob):
    """Processing-time variant of :class:`UserStatsJob`: the wall clock drives value expiry and reports.

    All messages in a micro-batch or backlog step use its start time as their timestamp. That time is checkpointed,
    so it is the same on retry. Messages with the same timestamp keep their arrival order. ``settled`` is true while
    no user has an unexpired value.
    """

    clock = "wall"
    settled = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        # One heartbeat row per trigger keeps micro-batches running, so timers still fire while the topics are idle.
        heartbeat = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return union_all(stream, heartbeat.select()).withColumn(
            CLOCK_COLUMN, current_timestamp()
        )

    def begin_step(self, step: DataFrame, step_id: int) -> DataFrame:
        # Timestamp each step separately; otherwise all values in a backlog would fall within the same TTL window.
        start_time_dir = f"steps/begun/{step_id}"
        if not self.checkpoint.names(start_time_dir):
            self.checkpoint.create(f"{start_time_dir}/{time.time_ns() // 1_000_000}")
        return step.withColumn(
            CLOCK_COLUMN,
            timestamp_millis(lit(int(self.checkpoint.names(start_time_dir)[0]))),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        now, message_count = batch.agg(
            F.max(unix_micros(CLOCK_COLUMN)), count("user_id")
        ).first()
        state = self.state.read(before=batch_id)
        is_unexpired = unix_micros(CLOCK_COLUMN) > now - self.policy.lifetime
        due_timer_count, unexpired_count = state.agg(
            count_if(col("due") < now), count_if(is_unexpired)
        ).first()
        if message_count or due_timer_count:
            self._advance(batch, now, batch_id)
        self.settled = not message_count and not unexpired_count
