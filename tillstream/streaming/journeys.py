"""Sessions and checkout matches kept current by event time, however late an event arrives.

Spark's session windows and stream-stream joins need a watermark and drop what is behind it. These jobs
instead revise the stored rows that a batch can affect: those of its users, near its time span.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from tillstream.frames import cached, union_all
from tillstream.operators import journeys
from tillstream.operators.journeys import (
    CHECKOUT,
    CHECKOUT_TIMEOUT,
    PURCHASE,
    SESSION_GAP,
)
from tillstream.operators.skew import join_lookup
from tillstream.sources.tables import DELETED_COLUMN, KeyedTable
from tillstream.streaming.job import ForeachBatchJob, RunSettings, TimeSpan


class SessionJob(ForeachBatchJob):
    """Maintain one row per user session. A late event can extend a session or merge two adjacent sessions."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        gap: int = SESSION_GAP,
    ):
        schema = "user_id bigint, session_start timestamp, session_end timestamp, event_count bigint, purchases bigint"
        super().__init__(
            KeyedTable(spark, output, schema, ["user_id", "session_end"]), settings
        )
        self.gap = gap

    def state_settings(self) -> Mapping[str, object]:
        return {"gap": self.gap}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("user_id", "event_type", "event_ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            journeys.build_partial_sessions(batch, self.gap)
        ) as partial_sessions:
            span = TimeSpan.of(partial_sessions, "session_start")
            if not span:
                return
            # session_end is part of the key, so this filter is pushed down to the file scan and skips older sessions.
            is_recent = col("session_end") >= timestamp_micros(
                lit(span.first - self.gap)
            )
            affected = (
                self.table.read(before=batch_id)
                .filter(is_recent)
                .join(partial_sessions, "user_id", "left_semi")
            )
            with cached(
                journeys.merge_sessions(
                    partial_sessions.unionByName(affected), self.gap
                )
            ) as sessions:
                tombstones = affected.join(
                    sessions, self.table.keys, "left_anti"
                ).withColumn(DELETED_COLUMN, lit(True))
                self.table.merge(
                    sessions.withColumn(DELETED_COLUMN, lit(False)).unionByName(
                        tombstones
                    ),
                    batch_id,
                )


class CheckoutMatchJob(ForeachBatchJob):
    """Maintain one row per checkout with its subsequent purchase. Purchase columns are null until a match arrives."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: RunSettings,
        patience: int = CHECKOUT_TIMEOUT,
    ):
        schema = (
            "checkout_record_id bigint, user_id bigint, checkout_ts timestamp, purchase_record_id bigint, "
            "purchase_ts timestamp"
        )
        super().__init__(
            KeyedTable(
                spark, output, schema, ["checkout_record_id", "user_id", "checkout_ts"]
            ),
            settings,
        )
        self.patience = patience
        self._purchases = KeyedTable(
            spark,
            self.state_path("purchases"),
            "record_id bigint, user_id bigint, event_ts timestamp",
            keys=["record_id", "user_id", "event_ts"],
        )

    def state_settings(self) -> Mapping[str, object]:
        return {"patience": self.patience}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("event_type").isin(CHECKOUT, PURCHASE)).select(
            *self._purchases.keys, "event_type"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as events:
            span = TimeSpan.of(events, "event_ts")
            if not span:
                return
            # Load checkouts that could match a new purchase, and purchases that could match those or new checkouts.
            checkout_span = TimeSpan(span.first - self.patience, span.last)
            purchase_span = TimeSpan(
                span.first - self.patience, span.last + self.patience
            )
            checkouts = (
                self.table.read(before=batch_id)
                .select(*self.table.keys)
                .toDF(*self._purchases.keys)
            )
            purchases = self._purchases.read(before=batch_id)
            candidates = union_all(
                checkouts.filter(checkout_span.holds("event_ts")).withColumn(
                    "event_type", lit(CHECKOUT)
                ),
                purchases.filter(purchase_span.holds("event_ts")).withColumn(
                    "event_type", lit(PURCHASE)
                ),
            )
            with cached(
                join_lookup(
                    candidates,
                    events.select("user_id").distinct(),
                    ["user_id"],
                    "left_semi",
                )
            ) as stored_events:
                self.table.merge(
                    journeys.match_checkouts(
                        events.unionByName(stored_events), self.patience
                    ),
                    batch_id,
                )
            self._purchases.merge(
                events.filter(col("event_type") == PURCHASE), batch_id
            )
