"""Plans to count user events per event-time window and measure the impact of out-of-order events.

Unless stated otherwise, plans use 10-second windows, a 2-second watermark delay and an additional
5 seconds of allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.frames import materialize
from tillstream.functions.log_lines import format_firing_line
from tillstream.functions.times import MINUTE, SECOND
from tillstream.jobs.table_upkeep import repair_window_counts, window_count_table
from tillstream.operators import lateness, traffic
from tillstream.operators.decoding import activity_events
from tillstream.operators.lateness import WindowPolicy
from tillstream.plans.workspace import IncrementalFeed, Workspace, first_half_filter
from tillstream.sources.parquet import read_table, stream_table
from tillstream.streaming.current_tables import WindowUpdatesJob, WindowUsersJob
from tillstream.streaming.ordered import run_in_steps
from tillstream.streaming.windows import FinalWindowJob, LateEventJob, WindowCountJob

POLICY = WindowPolicy(size=10 * SECOND, disorder=2 * SECOND, lateness=5 * SECOND)


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored events per tumbling window, regardless of arrival order."""
    return traffic.aggregate_windows(
        read_table(spark, data_dir, "activity_log"), POLICY.size
    )


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored event as on time, late but counted, or dropped, and include the watermark cutoff used."""
    return _read_classified_events(spark, data_dir).select(
        "record_id", "window_end", "mark", "lateness_class"
    )


def window_firing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every window firing and its log line from stored events."""
    firings = lateness.compute_window_firings(
        lateness.aggregate_window_counts(
            _read_classified_events(spark, data_dir), POLICY
        ),
        POLICY,
    )
    return firings.select(
        "window_start", "total_messages", "kind", format_firing_line().alias("line")
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark's lag behind arrival time and the out-of-order event count per minute."""
    return lateness.compute_watermark_by_minute(
        read_table(spark, data_dir, "activity_log"), POLICY
    )


def lateness_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropped events across 20 combinations of watermark delay and allowed lateness, for tuning."""
    events = read_table(spark, data_dir, "activity_log")
    return lateness.sweep_lateness_settings(
        events, POLICY.size, (0, 2, 5, 15, 60), (0, 5, 30, 300)
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles for tuning the watermark delay and allowed lateness."""
    return traffic.compute_delay_quantiles(read_table(spark, data_dir, "activity_log"))


def window_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the window counts the stream would have produced, then backfill them with the dropped events."""
    window_counts = materialize(
        lateness.count_dropped_by_window(
            _read_classified_events(spark, data_dir), POLICY
        )
    )
    table = window_count_table(spark, Workspace(spark, "backfill").output)
    table.merge(
        window_counts.filter("streamed_messages > 0").withColumn(
            "dropped_messages", lit(0)
        )
    )
    return repair_window_counts(table, window_counts)


def activity_window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw activity topic events per window, emitting a row per on-time firing and per accepted late event."""
    workspace = Workspace(spark, "window-count")
    events = activity_events(
        stream_table(spark, data_dir, "activity_topic", spread=True)
    )
    return (
        WindowCountJob(spark, workspace.output, workspace.settings, POLICY)
        .run(events)
        .result()
    )


def activity_window_count_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the window count job halfway and resume it. ``after_restart`` is the count added by the second run."""
    workspace = Workspace(spark, "window-restart")
    events = read_table(spark, data_dir, "activity_log").select(
        "record_id", "received_at", "event_ts"
    )
    feed = IncrementalFeed(events, workspace.path("feed"))
    in_first_half = first_half_filter(events, "received_at")
    snapshots = []
    for condition in (in_first_half, ~in_first_half):
        job = WindowCountJob(
            spark,
            workspace.output,
            workspace.settings,
            POLICY,
            counts=workspace.path("counts"),
        )
        snapshots.append(job.run(feed.deliver(condition)).counts.read())
    counts_at_stop, final_counts = snapshots
    counts_at_stop = counts_at_stop.select(
        "window_start", col("total_messages").alias("at_stop")
    )
    return final_counts.join(counts_at_stop, "window_start", "left").selectExpr(
        *final_counts.columns, "total_messages - coalesce(at_stop, 0) AS after_restart"
    )


def window_final_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each window's count once, after its allowed lateness expires, and print the dropped event count."""
    workspace = Workspace(spark, "window-final")
    events = stream_table(spark, data_dir, "activity_log").select(
        "received_at", "event_ts"
    )
    job = run_in_steps(
        FinalWindowJob(spark, workspace.output, workspace.settings, POLICY),
        events,
        workspace.output,
    )
    print(f"dropped={job.dropped}")
    return job.result()


def late_event_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dropped late events to a side output for auditing and backfill, and print their count."""
    workspace = Workspace(spark, "late-events")
    job = LateEventJob(spark, workspace.output, workspace.settings, POLICY).run(
        stream_table(spark, data_dir, "activity_log")
    )
    print(f"dropped={job.dropped}")
    return job.result()


def window_updates_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts per window and event type as events arrive, with no lateness limit."""
    workspace = Workspace(spark, "window-updates")
    job = WindowUpdatesJob(spark, workspace.output, workspace.settings, POLICY.size)
    return job.run(
        stream_table(spark, data_dir, "activity_log", in_order=False)
    ).result()


def sliding_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in one-minute event-time windows that slide every 10 seconds."""
    workspace = Workspace(spark, "sliding-counts")
    job = WindowUpdatesJob(
        spark, workspace.output, workspace.settings, size=MINUTE, slide=10 * SECOND
    )
    return (
        job.run(stream_table(spark, data_dir, "activity_log", in_order=False))
        .result()
        .drop("last_received_at")
    )


def approx_window_distinct_users_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count events and estimate distinct users per five-minute window, using a bounded-size sketch for each."""
    workspace = Workspace(spark, "window-users")
    job = WindowUsersJob(spark, workspace.output, workspace.settings, size=5 * MINUTE)
    return job.run(
        stream_table(spark, data_dir, "activity_log", in_order=False)
    ).result()


def _read_classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.classify_lateness(
        read_table(spark, data_dir, "activity_log"), POLICY
    )
