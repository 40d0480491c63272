"""CLI handlers, each taking a Spark session and parsed arguments. Handler docstrings are used as help text."""

from __future__ import annotations

import pkgutil
import signal
from argparse import Namespace
from collections.abc import Callable
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream import schemas
from tillstream.frames import union_all
from tillstream.jobs import invoice_routes, ledger, table_upkeep
from tillstream.operators import messages
from tillstream.operators.decoding import (
    activity_events,
    block_rules,
    invoice_lines,
    decode_value_events,
)
from tillstream.operators.lateness import WindowPolicy
from tillstream.operators.timers import ReportPolicy
from tillstream.plans.catalog import get_all_plans
from tillstream.sources.csv_exports import read_exports
from tillstream.sources.folders import Folder
from tillstream.sources.parquet import read_parquet
from tillstream.sources.tables import AppendTable
from tillstream.sources.topics import open_topic
from tillstream.streaming import current_tables
from tillstream.streaming.blocks import (
    ThresholdRuleJob,
    UnblockedTotalsJob,
    union_events_and_rules,
)
from tillstream.streaming.ingest import (
    ArchiveJob,
    AvroInvoiceJob,
    PriceCheckJob,
    SqlSummaryJob,
    build_invoice_sql_job,
)
from tillstream.streaming.job import RunSettings, StreamJob
from tillstream.streaming.journeys import CheckoutMatchJob, SessionJob
from tillstream.streaming.ordered import MergedLogJob, union_topics, run_in_steps
from tillstream.streaming.user_stats import UserStatsJob, WallClockUserStatsJob
from tillstream.streaming.windows import FinalWindowJob, LateEventJob, WindowCountJob


class MaintainedTableSpec(NamedTuple):
    """Job class, input topic count (None for any number) and decoder for a table managed by ``maintain``."""

    job: type[StreamJob]
    topics: int | None
    decode: Callable[..., DataFrame]


def _decode_values_and_rules(values: DataFrame, rules: DataFrame) -> DataFrame:
    return union_events_and_rules(decode_value_events(values), block_rules(rules))


REPLAY_ENCODERS = {
    "activity": messages.activity_messages,
    "values": messages.value_messages,
    "rules": messages.rule_messages,
}

MAINTAINED_TABLES = {
    "archive": MaintainedTableSpec(ArchiveJob, None, union_all),
    "latest-per-key": MaintainedTableSpec(current_tables.LatestPerKeyJob, 1, union_all),
    "invoice-totals": MaintainedTableSpec(
        current_tables.InvoiceTotalsJob, 1, invoice_lines
    ),
    "unique-events": MaintainedTableSpec(
        current_tables.DeduplicationJob, 1, activity_events
    ),
    "window-counts": MaintainedTableSpec(
        current_tables.WindowUpdatesJob, 1, activity_events
    ),
    "window-users": MaintainedTableSpec(
        current_tables.WindowUsersJob, 1, activity_events
    ),
    "sessions": MaintainedTableSpec(SessionJob, 1, activity_events),
    "checkout-matches": MaintainedTableSpec(CheckoutMatchJob, 1, activity_events),
    "blocked-users": MaintainedTableSpec(
        current_tables.BlockRegistryJob, 1, block_rules
    ),
    "user-totals": MaintainedTableSpec(
        current_tables.UserTotalsJob, 2, _decode_values_and_rules
    ),
    "unblocked-totals": MaintainedTableSpec(
        UnblockedTotalsJob, 2, _decode_values_and_rules
    ),
}


def publish_invoices(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of CSV exports to a topic as keyed Avro or JSON messages."""
    exports_df = read_exports(spark, args.input, args.single_line)
    topic = open_topic(spark, args.topic)
    invoice_routes.publish_exports(
        exports_df, topic, args.format, args.quarantine, args.strict, args.delivery
    )


def ingest_avro(spark: SparkSession, args: Namespace) -> None:
    """Stream an Avro invoice topic into a Parquet table."""
    job = AvroInvoiceJob(
        spark, args.output, args.quarantine, _run_settings(args), args.strict
    )
    _run_streaming_job(job, _read_topic_stream(job, args.topic), args)


def ingest_json(spark: SparkSession, args: Namespace) -> None:
    """Stream a JSON invoice topic through a SQL insert into a Parquet table."""
    description_mapper = (
        pkgutil.resolve_name(args.map_description) if args.map_description else None
    )
    job = build_invoice_sql_job(
        AppendTable(spark, args.output, schemas.INVOICE_SCHEMA),
        _run_settings(args),
        args.sql,
        description_mapper,
    )
    _run_streaming_job(job, invoice_lines(_read_topic_stream(job, args.topic)), args)


def summarise(spark: SparkSession, args: Namespace) -> None:
    """Keep the result of an aggregating SQL statement over a whole JSON invoice topic current."""
    job = SqlSummaryJob(spark, args.output, _run_settings(args), args.sql)
    _run_streaming_job(job, invoice_lines(_read_topic_stream(job, args.topic)), args)


def check_prices(spark: SparkSession, args: Namespace) -> None:
    """Stream an Avro invoice topic into Parquet, comparing each line with its product's usual price."""
    reference_df = read_parquet(spark, args.stored)
    job = PriceCheckJob(
        spark,
        args.output,
        args.quarantine,
        _run_settings(args),
        reference_df,
        args.strict,
    )
    _run_streaming_job(job, _read_topic_stream(job, args.topic), args)


def route_invoices(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV exports, drain the topic into a Parquet table, and check that table."""
    exports_df = read_exports(spark, args.input, args.single_line)
    topic = open_topic(spark, args.topic)
    invoice_routes.run_route(
        exports_df,
        topic,
        args.format,
        args.output,
        args.checkpoint,
        args.quarantine,
        args.strict,
        args.delivery,
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Print a Parquet table's row count and a preview."""
    invoice_routes.verify_table(spark, args.table, args.rows)


def merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV exports into an invoice table, replacing the invoices that were exported again."""
    exports_df = read_exports(spark, args.input, args.single_line)
    valid_df = invoice_routes.validate_exports(exports_df, args.quarantine, args.strict)
    initial_df = read_parquet(spark, args.start_from) if args.start_from else None
    table_upkeep.merge_exports(
        table_upkeep.invoice_table(spark, args.table, initial_df), valid_df
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite invoice lines as few large files per month."""
    table_upkeep.compact_invoices(
        read_parquet(spark, args.input), args.table, args.max_rows_per_file
    )


def build_ledger(spark: SparkSession, args: Namespace) -> None:
    """Bring stored lines, exports and both invoice topics together in one validated ledger."""
    sources = {
        "stored": ledger.from_stored(read_parquet(spark, args.stored)),
        "exports": ledger.from_exports(read_exports(spark, args.exports)),
        "avro_topic": ledger.from_avro(open_topic(spark, args.avro_topic).read()),
        "json_topic": ledger.from_json(open_topic(spark, args.json_topic).read()),
    }
    ledger.build_ledger(sources, args.table, args.quarantine)


def merge_topics(spark: SparkSession, args: Namespace) -> None:
    """Append the messages of several topics to one log in arrival order, catching up in bounded steps."""
    streams_by_topic = {
        topic.name: topic.stream()
        for topic in (open_topic(spark, address) for address in args.topics)
    }
    if len(streams_by_topic) < len(args.topics):
        raise ValueError("The topics must have different names.")
    _run_streaming_job(
        MergedLogJob(spark, args.output, _run_settings(args)),
        union_topics(streams_by_topic),
        args,
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish a stored log of events or rules to a topic as keyed JSON messages."""
    open_topic(spark, args.topic).publish(
        REPLAY_ENCODERS[args.kind](read_parquet(spark, args.table))
    )


def replay_archive(spark: SparkSession, args: Namespace) -> None:
    """Publish the archived messages of one topic again, byte for byte and in their order of arrival."""
    archive_df = read_parquet(spark, args.archive)
    replay_df = messages.select_archived_messages(
        archive_df, args.source, args.first_day, args.last_day
    )
    open_topic(spark, args.topic).publish(replay_df)


def count_windows(spark: SparkSession, args: Namespace) -> None:
    """Count user events per event-time window, with a watermark and an allowed lateness."""
    job_args = (
        spark,
        args.output,
        _run_settings(args),
        WindowPolicy(args.window, args.disorder, args.lateness),
    )
    if args.emit == "firings":
        job = WindowCountJob(*job_args, counts=args.counts, echo=args.print)
    else:
        job = (
            FinalWindowJob(*job_args)
            if args.emit == "final"
            else LateEventJob(*job_args)
        )
    _run_streaming_job(job, activity_events(_read_topic_stream(job, args.topic)), args)


def user_stats(spark: SparkSession, args: Namespace) -> None:
    """Keep each user's count and sum of live values, ignore blocked users, and report periodically."""
    job_class = WallClockUserStatsJob if args.clock == "wall" else UserStatsJob
    job = job_class(
        spark,
        args.output,
        _run_settings(args),
        ReportPolicy(args.lifetime, args.interval),
        args.print,
    )
    _run_streaming_job(
        job,
        _decode_values_and_rules(
            _read_topic_stream(job, args.events_topic),
            _read_topic_stream(job, args.rules_topic),
        ),
        args,
    )
    if args.finish:
        job.finish()


def block_over_limit(spark: SparkSession, args: Namespace) -> None:
    """Publish a blocking rule the first time the sum of a user's live values passes a limit."""
    rules_topic = open_topic(spark, args.rules_topic)
    job = ThresholdRuleJob(
        spark, args.output, _run_settings(args), rules_topic, args.limit, args.lifetime
    )
    _run_streaming_job(
        job, decode_value_events(_read_topic_stream(job, args.events_topic)), args
    )


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the derived tables current from topics."""
    spec = MAINTAINED_TABLES[args.table]
    if spec.topics not in (None, len(args.topics)):
        raise ValueError(
            f"The table {args.table} is made from {spec.topics} topic(s), not {len(args.topics)}."
        )
    window_kwargs = {
        name: value
        for name in ("size", "slide", "horizon")
        if (value := getattr(args, name)) is not None
    }
    if window_kwargs and not issubclass(spec.job, current_tables.WindowAggregationJob):
        raise ValueError(f"The table {args.table} has no windows.")
    job = spec.job(spark, args.output, _run_settings(args), **window_kwargs)
    _run_streaming_job(
        job,
        spec.decode(*(_read_topic_stream(job, address) for address in args.topics)),
        args,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the current rows of a maintained table as plain Parquet, for readers that know nothing of its changes."""
    Folder(spark, args.output).require(f"{args.table} table")
    job = MAINTAINED_TABLES[args.table].job(
        spark, args.output, RunSettings(args.checkpoint)
    )
    job.result().write.parquet(args.to)


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named plans on a data folder."""
    result_df = get_all_plans()[args.plan](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _run_settings(args: Namespace) -> RunSettings:
    return RunSettings(
        args.checkpoint,
        args.name,
        args.checkpoint_interval_ms,
        args.drain,
        args.step_rows,
    )


def _read_topic_stream(job: StreamJob, address: str) -> DataFrame:
    topic = open_topic(job.spark, address)
    return topic.stream(job.needs_order).withColumn("source_table", lit(topic.name))


def _run_streaming_job(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    """Run a job until its input is drained, or until SIGINT or SIGTERM stops it between micro-batches."""
    if args.from_savepoint:
        job.restore_savepoint(args.from_savepoint)
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        run_in_steps(job, stream_df, args.output, until=stop_event.is_set)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    if args.savepoint_to:
        job.take_savepoint(args.savepoint_to)
