"""User activity plans: deduplication, sessionization, checkout matching, funnel analysis and traffic anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import journeys, traffic
from tillstream.plans.workspace import Workspace
from tillstream.sources.parquet import read_table, stream_table
from tillstream.streaming.current_tables import DeduplicationJob
from tillstream.streaming.journeys import CheckoutMatchJob, SessionJob
from tillstream.streaming.ordered import run_in_steps


def activity_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first arrival of each."""
    workspace = Workspace(spark, "dedup")
    events = stream_table(spark, data_dir, "activity_log")
    return run_in_steps(
        DeduplicationJob(spark, workspace.output, workspace.settings),
        events,
        workspace.output,
    ).result()


def activity_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events by event time. A gap of more than five minutes starts a new session."""
    workspace = Workspace(spark, "sessions")
    events = stream_table(spark, data_dir, "activity_log", in_order=False)
    return SessionJob(spark, workspace.output, workspace.settings).run(events).result()


def checkout_purchase_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each checkout to the next purchase within ten minutes; abandoned checkouts have a null purchase."""
    workspace = Workspace(spark, "checkout-match")
    events = stream_table(spark, data_dir, "activity_log", in_order=False)
    return (
        CheckoutMatchJob(spark, workspace.output, workspace.settings)
        .run(events)
        .result()
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user counts and time between steps for the product view, cart, checkout and purchase funnel."""
    return journeys.compute_funnel(read_table(spark, data_dir, "activity_log"))


def purchase_path_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each event type leads to a purchase before the session ends."""
    return journeys.compute_purchase_probabilities(
        read_table(spark, data_dir, "activity_log")
    )


def window_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active users per minute as candidates for blocking."""
    return traffic.find_top_users(read_table(spark, data_dir, "activity_log"))


def window_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes whose event count is over three standard deviations from the trailing 30-minute mean."""
    return traffic.detect_volume_anomalies(read_table(spark, data_dir, "activity_log"))


def event_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weeks of site events into hourly and daily counts, distinct users and value sums per type."""
    return traffic.roll_up_values(read_table(spark, data_dir, "events"))
