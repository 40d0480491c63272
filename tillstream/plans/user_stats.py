"""Plans for per-user rolling counts and sums, and user blocking rules.

Values have a 10-second TTL. Users with unexpired values are reported every 5 seconds.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillstream.functions.log_lines import format_tick_line, format_user_stats_line
from tillstream.functions.times import SECOND
from tillstream.jobs.table_upkeep import write_by_block_outcome
from tillstream.operators import blocking, lifetime, sizing
from tillstream.operators.decoding import block_rules, decode_value_events
from tillstream.operators.timers import ReportPolicy
from tillstream.operators.user_stats import (
    replay_events_and_rules,
    build_periodic_reports,
)
from tillstream.plans.workspace import IncrementalFeed, Workspace, first_half_filter
from tillstream.sources.parquet import read_table, stream_table
from tillstream.streaming.blocks import (
    ThresholdRuleJob,
    UnblockedTotalsJob,
    union_events_and_rules,
)
from tillstream.streaming.current_tables import BlockRegistryJob, UserTotalsJob
from tillstream.streaming.user_stats import UserStatsJob, WallClockUserStatsJob

POLICY = ReportPolicy(lifetime=10 * SECOND, interval=5 * SECOND)


def ttl_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and sum of the user's unexpired values as of each stored event's arrival."""
    events = read_table(spark, data_dir, "value_log")
    totals = lifetime.with_ttl_totals(
        events, ["received_at", "record_id"], POLICY.lifetime
    )
    return totals.select("record_id", "user_id", "values_count", "current_sum")


def ttl_stats_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user rolling counts and sums by event time, so delays and replays do not affect them."""
    totals = lifetime.compute_ttl_totals_by_event_time(
        read_table(spark, data_dir, "value_log"), POLICY.lifetime
    )
    return totals.select(
        "record_id", "user_id", "event_ts", "values_count", "current_sum"
    )


def split_blocked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored events into accepted and blocked tables using the rules in effect at arrival time."""
    events, rules = _read_log_tables(spark, data_dir)
    marked_events = blocking.mark_blocked(events, blocking.blocks_from_rules(rules))
    output_df = write_by_block_outcome(
        marked_events, Workspace(spark, "block-split").output
    )
    return output_df.select(
        "record_id", "user_id", "amount", "is_blocked", "blocked_since"
    )


def block_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each blocked user's events accepted before the block, discarded by it and ignored after it."""
    return blocking.compute_block_impact(
        *_read_log_tables(spark, data_dir), POLICY.lifetime
    )


def user_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the count, sum and next expiry of each user's unexpired values at every minute boundary."""
    events, rules = _read_log_tables(spark, data_dir)
    return blocking.build_state_snapshots(
        events, blocking.blocks_from_rules(rules), lifetime=POLICY.lifetime
    )


def user_stats_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each user's periodic reports and their log lines from stored events."""
    return build_periodic_reports(
        *_read_log_tables(spark, data_dir), POLICY
    ).withColumn("line", format_tick_line())


def user_stats_console_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocking job's text log, with one line per stored event or rule."""
    workspace = Workspace(spark, "console-lines")
    replayed_df = replay_events_and_rules(
        *_read_log_tables(spark, data_dir), POLICY.lifetime
    )
    source_id = col("record_id").alias("source_id")
    lines = workspace.store(
        "lines",
        replayed_df.select("kind", source_id, format_user_stats_line().alias("line")),
    )
    lines.select("line").write.text(workspace.path("log"))
    return lines


def user_stats_blocking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user statistics job on the raw value and rule topics, using broker timestamps as the clock."""
    workspace = Workspace(spark, "user-stats")
    job = UserStatsJob(spark, workspace.output, workspace.settings, POLICY).run(
        _read_topic_stream(spark, data_dir)
    )
    return _read_topic_output(job.finish())


def user_stats_wall_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user statistics job on wall-clock time until the topics are drained and all values have expired."""
    workspace = Workspace(spark, "user-stats-live")
    job = WallClockUserStatsJob(
        spark,
        workspace.output,
        replace(workspace.settings, drain=False, interval_ms=1_000),
        POLICY,
    )
    return _read_topic_output(
        job.run(_read_topic_stream(spark, data_dir), until=lambda: job.settled)
    )


def user_stats_blocking_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the user statistics job halfway and resume it. ``run_no`` identifies the run that processed each event."""
    workspace = Workspace(spark, "user-stats-restart")
    events, rules = _read_log_tables(spark, data_dir)
    event_feed = IncrementalFeed(events, workspace.path("events"))
    rule_feed = IncrementalFeed(rules, workspace.path("rules"))
    in_first_half = first_half_filter(events, "received_at")
    last_batch_ids = []
    for condition in (in_first_half, ~in_first_half):
        job = UserStatsJob(
            spark, workspace.output, workspace.settings, POLICY, reports=False
        )
        job.run(
            union_events_and_rules(
                event_feed.deliver(condition), rule_feed.deliver(condition)
            )
        )
        last_batch_ids.append(job.table.last_batch())
    run_no = when(col("batch") <= last_batch_ids[0], 1).otherwise(2).alias("run_no")
    processed_events = job.table.read(with_batch=True).filter(
        col("kind").isin("event", "ignored_event")
    )
    return processed_events.select(
        "record_id", "user_id", run_no, "kind", "values_count", "current_sum"
    )


def blocked_user_registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of blocked users from the raw rule topic."""
    workspace = Workspace(spark, "block-registry")
    rules = block_rules(
        stream_table(spark, data_dir, "rule_topic", in_order=False, spread=True)
    )
    registry = (
        BlockRegistryJob(spark, workspace.output, workspace.settings)
        .run(rules)
        .result()
    )
    return registry.withColumn("blocked_user", col("blocked_user").cast("int"))


def blocked_user_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time totals per user and permanently delete them when the user is blocked."""
    workspace = Workspace(spark, "user-totals")
    return (
        UserTotalsJob(spark, workspace.output, workspace.settings)
        .run(_read_log_stream(spark, data_dir, in_order=False))
        .result()
    )


def threshold_block_rules_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a blocking rule when a user's rolling sum first exceeds 500, and return those breaches."""
    workspace = Workspace(spark, "threshold-rules")
    job = ThresholdRuleJob(
        spark,
        workspace.output,
        workspace.settings,
        workspace.topic("block-rules"),
        500.0,
        POLICY.lifetime,
    )
    return job.run(stream_table(spark, data_dir, "value_log")).result()


def unblocked_window_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted events and count blocked events per minute and event type."""
    workspace = Workspace(spark, "unblocked-totals")
    job = UnblockedTotalsJob(spark, workspace.output, workspace.settings)
    return job.run(_read_log_stream(spark, data_dir, in_order=True)).result()


def user_state_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of values in the user statistics job's state per minute, for capacity planning."""
    events, rules = _read_log_tables(spark, data_dir)
    return sizing.compute_state_size_by_minute(
        events, blocking.blocks_from_rules(rules), POLICY.lifetime
    )


def threshold_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users flagged by each of six rolling sum thresholds, and how many were actually blocked."""
    events, rules = _read_log_tables(spark, data_dir)
    limits = (50, 100, 250, 500, 1_000, 2_500)
    return sizing.sweep_limits(
        events, blocking.blocks_from_rules(rules), limits, POLICY.lifetime
    )


def _read_log_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "value_log"), read_table(
        spark, data_dir, "rule_log"
    )


def _read_log_stream(spark: SparkSession, data_dir: str, in_order: bool) -> DataFrame:
    return union_events_and_rules(
        *(
            stream_table(spark, data_dir, table, in_order)
            for table in ("value_log", "rule_log")
        )
    )


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    events = decode_value_events(
        stream_table(spark, data_dir, "value_topic", spread=True)
    )
    return union_events_and_rules(
        events, block_rules(stream_table(spark, data_dir, "rule_topic", spread=True))
    )


def _read_topic_output(job: UserStatsJob) -> DataFrame:
    """Conform the job's output to the topic payloads, which have 32-bit user IDs and no record IDs."""
    return (
        job.result().drop("record_id").withColumn("user_id", col("user_id").cast("int"))
    )
