"""Streaming jobs that apply blocking rules to windowed totals and generate rules from threshold breaches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, unix_micros, when

from tillstream.frames import cached, join_null_safe, union_all
from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import MINUTE, floor_time
from tillstream.operators.blocking import (
    find_first_breaches,
    mark_blocked,
    find_breach_candidates,
)
from tillstream.operators.lateness import get_arrival_order_columns
from tillstream.operators.lifetime import VALUE_TTL
from tillstream.operators.messages import rule_messages
from tillstream.operators.skew import join_lookup
from tillstream.operators.user_stats import compute_ttl_totals
from tillstream.sources.tables import KeyedTable, SnapshotTable
from tillstream.sources.topics import Topic
from tillstream.streaming.job import RunSettings, TimeSpan
from tillstream.streaming.ordered import OrderedJob


def union_events_and_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Union value events and rules into one stream, distinguished by ``is_rule``.

    Each rule applies to one user, so it is partitioned with that user's events instead of being broadcast.
    """
    rules = rules.withColumnsRenamed(
        {"rule_id": "record_id", "blocked_user": "user_id"}
    )
    return union_all(
        events.withColumn("is_rule", lit(False)), rules.withColumn("is_rule", lit(True))
    )


class BlockList:
    """State table of the users blocked by a stream's rules. Each batch writes only newly blocked users."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, "user_id bigint, blocked_since timestamp", ["user_id"]
        )

    @contextmanager
    def updated(
        self, batch_df: DataFrame, batch_id: int, also_of: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Upsert the rules in a micro-batch of :func:`union_events_and_rules`, using a single state lookup.

        Yield the block list entries for the users in ``batch_df`` and ``also_of``.
        """
        user_ids = (
            batch_df if also_of is None else union_all(batch_df, also_of)
        ).select("user_id")
        existing_blocks = self.table.look_up(user_ids, before=batch_id)
        rules = batch_df.filter("is_rule").select(
            "user_id", col("received_at").alias("blocked_since")
        )
        combined_df = union_all(
            rules, existing_blocks.withColumn("known_since", col("blocked_since"))
        )
        min_exprs = (
            F.min(name).alias(name) for name in ("blocked_since", "known_since")
        )
        with cached(combined_df.groupBy("user_id").agg(*min_exprs)) as blocks:
            new_blocks = blocks.filter("NOT blocked_since <=> known_since")
            if not new_blocks.isEmpty():
                self.table.merge(new_blocks, batch_id)
            yield blocks.drop("known_since")


class UnblockedTotalsJob(OrderedJob):
    """Aggregate accepted events, their users and amount, and ignored events by arrival minute and event type.

    The input comes from :func:`union_events_and_rules`. Distinct user counts are exact, because the users seen
    in each minute are kept in state.
    """

    KEYS = ("minute_start", "event_type")
    TOTALS = ("accepted_events", "accepted_users", "accepted_amount", "ignored_events")

    def __init__(self, spark: SparkSession, output: str, settings: RunSettings):
        keys_ddl = "minute_start timestamp, event_type string"
        totals_ddl = "accepted_events bigint, accepted_users bigint, accepted_amount double, ignored_events bigint"
        super().__init__(
            KeyedTable(spark, output, f"{keys_ddl}, {totals_ddl}", self.KEYS), settings
        )
        self._blocks = BlockList(spark, self.state_path("blocks"))
        self._seen = KeyedTable(
            spark,
            self.state_path("seen"),
            f"{keys_ddl}, user_id bigint",
            [*self.KEYS, "user_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "is_rule", "received_at", "user_id", "event_type", "amount"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.filter("NOT is_rule").withColumn(
            "minute_start", floor_time("received_at", MINUTE)
        )
        with self._blocks.updated(batch_df, batch_id) as blocks:
            if span := TimeSpan.of(events, "minute_start"):
                with cached(
                    self._per_user(mark_blocked(events, blocks), span, batch_id)
                ) as user_deltas:
                    stored_df = self.table.read(before=batch_id).filter(
                        span.holds("minute_start")
                    )
                    sum_exprs = (F.sum(name).alias(name) for name in self.TOTALS)
                    self.table.merge(
                        union_all(user_deltas, stored_df)
                        .groupBy(*self.KEYS)
                        .agg(*sum_exprs),
                        batch_id,
                    )
                    self._seen.merge(user_deltas.filter("accepted_users = 1"), batch_id)

    def _per_user(self, events: DataFrame, span: TimeSpan, batch_id: int) -> DataFrame:
        """Compute per-user deltas to the totals. ``accepted_users`` is 1 only on a user's first acceptance per key."""
        is_accepted = ~col("is_blocked")
        user_deltas = events.groupBy(*self._seen.keys).agg(
            count_if(is_accepted).alias("accepted_events"),
            sum_or_zero(when(is_accepted, col("amount"))).alias("accepted_amount"),
            count_if(~is_accepted).alias("ignored_events"),
        )
        seen_df = (
            self._seen.read(before=batch_id)
            .filter(span.holds("minute_start"))
            .withColumn("seen", lit(True))
        )
        new_user_flag = expr("bigint(accepted_events > 0 AND seen IS NULL)")
        return join_null_safe(user_deltas, seen_df, self._seen.keys, "left").withColumn(
            "accepted_users", new_user_flag
        )


class ThresholdRuleJob(OrderedJob):
    """Publish a blocking rule to ``rules`` the first time the sum of a user's unexpired values exceeds ``limit``.

    The output table has one row per blocked user, with the event that caused the breach.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        rules: Topic,
        limit: float = 500.0,
        lifetime: int = VALUE_TTL,
    ):
        schema = "blocked_user bigint, record_id bigint, breached_at timestamp, values_count bigint, current_sum double"
        super().__init__(KeyedTable(spark, output, schema, ["blocked_user"]), settings)
        self.rules = rules
        self.limit = limit
        self.lifetime = lifetime
        state_schema = "user_id bigint, received_at timestamp, amount double"
        self._values = SnapshotTable(spark, self.state_path("values"), state_schema)
        self._sender = hashlib.sha256(self.table.folder.path.encode()).hexdigest()[:16]

    def state_settings(self) -> Mapping[str, object]:
        return {"lifetime": self.lifetime}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *get_arrival_order_columns(stream_df), "user_id", "amount"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        span = TimeSpan.of(batch_df, "received_at")
        if not span:
            return
        previous_values = self._values.read(before=batch_id)
        all_values = union_all(batch_df, previous_values)
        with (
            cached(
                find_breach_candidates(all_values, self.limit, self.lifetime)
            ) as candidates,
            cached(self._without_rule(candidates, batch_id)) as unblocked_candidates,
        ):
            candidate_events = join_lookup(
                batch_df, unblocked_candidates, ["user_id"], "left_semi"
            )
            totals = compute_ttl_totals(
                candidate_events, "received_at", self.lifetime, previous_values
            )
            self.table.merge(find_first_breaches(totals, self.limit), batch_id)
        self._values.replace(
            all_values.filter(unix_micros("received_at") > span.last - self.lifetime),
            batch_id,
        )
        self._publish(batch_id)

    def _without_rule(self, users: DataFrame, batch_id: int) -> DataFrame:
        blocked_users = self.table.look_up(users.select("user_id"), before=batch_id)
        return users.join(
            blocked_users.select(col("blocked_user").alias("user_id")),
            "user_id",
            "left_anti",
        )

    def _publish(self, batch_id: int) -> None:
        breaches = self.table.read_batch(batch_id)
        if not breaches.isEmpty():
            rules = breaches.withColumnsRenamed(
                {"record_id": "rule_id", "breached_at": "received_at"}
            )
            self.rules.publish(
                rule_messages(rules), delivery=f"{self._sender}-{batch_id}"
            )
