"""CLI subcommand definitions and argument parsing. See :mod:`tillstream.commands` for the handlers."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from tillstream import commands
from tillstream.functions.times import MILLISECOND, SECOND
from tillstream.jobs.invoice_routes import PREVIEW_ROWS
from tillstream.jobs.table_upkeep import ROWS_PER_FILE
from tillstream.operators.lifetime import VALUE_TTL
from tillstream.operators.messages import INVOICE_FORMATS
from tillstream.plans.catalog import get_all_plans
from tillstream.session import build_session, temporary_work
from tillstream.streaming.job import RunSettings

_TOPIC = "a folder, or kafka://host:port/name"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit before starting Spark if an argument is missing or malformed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = build_session(
        getattr(args, "name", None) or f"tillstream {args.command}", dict(args.conf)
    )
    try:
        with temporary_work(spark):
            args.handler(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError, RuntimeError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="tillstream", description="Stream and batch jobs for an online shop."
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler, add_arguments in (
        ("publish-invoices", commands.publish_invoices, _configure_publish_invoices),
        ("ingest-avro", commands.ingest_avro, _configure_ingest_avro),
        ("ingest-json", commands.ingest_json, _configure_ingest_json),
        ("summarise", commands.summarise, _configure_summarise),
        ("check-prices", commands.check_prices, _configure_check_prices),
        ("route-invoices", commands.route_invoices, _configure_route_invoices),
        ("verify", commands.verify, _configure_verify),
        ("merge-exports", commands.merge_exports, _configure_merge_exports),
        ("compact", commands.compact, _configure_compact),
        ("build-ledger", commands.build_ledger, _configure_build_ledger),
        ("merge-topics", commands.merge_topics, _configure_merge_topics),
        ("replay", commands.replay, _configure_replay),
        ("replay-archive", commands.replay_archive, _configure_replay_archive),
        ("count-windows", commands.count_windows, _configure_count_windows),
        ("user-stats", commands.user_stats, _configure_user_stats),
        ("block-over-limit", commands.block_over_limit, _configure_block_over_limit),
        ("maintain", commands.maintain, _configure_maintain),
        ("export", commands.export, _configure_export),
        ("run-plan", commands.run_plan, _configure_run_plan),
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        add_arguments(command)
    return parser


def _configure_publish_invoices(command: ArgumentParser) -> None:
    _add_export_args(command)
    _add_required_arg(command, "--topic", _TOPIC)
    command.add_argument(
        "--format",
        choices=INVOICE_FORMATS,
        required=True,
        help="the encoding of the messages",
    )
    command.add_argument(
        "--delivery",
        type=_text,
        help="a name for these exports; a folder topic takes each name once",
    )


def _configure_ingest_avro(command: ArgumentParser) -> None:
    _add_required_arg(command, "--topic", _TOPIC)
    _add_quarantine_args(command)
    _add_stream_args(command)


def _configure_ingest_json(command: ArgumentParser) -> None:
    _add_required_arg(command, "--topic", _TOPIC)
    command.add_argument(
        "--sql",
        type=_text,
        help="an INSERT INTO invoice_table SELECT ... FROM invoice_stream",
    )
    command.add_argument(
        "--map-description",
        type=_text,
        metavar="MODULE:FUNCTION",
        help="a function on text",
    )
    _add_stream_args(command, explicit=True)


def _configure_summarise(command: ArgumentParser) -> None:
    _add_required_arg(command, "--topic", _TOPIC)
    _add_required_arg(command, "--sql", "an aggregating SELECT ... FROM invoice_stream")
    _add_stream_args(command)


def _configure_check_prices(command: ArgumentParser) -> None:
    _configure_ingest_avro(command)
    _add_required_arg(
        command, "--stored", "the invoice lines that give each product its usual price"
    )


def _configure_route_invoices(command: ArgumentParser) -> None:
    _configure_publish_invoices(command)
    _add_required_arg(command, "--output", "the Parquet table")
    _add_required_arg(command, "--checkpoint", "the folder for the ingest's offsets")


def _configure_verify(command: ArgumentParser) -> None:
    _add_required_arg(command, "--table", "the Parquet table")
    command.add_argument(
        "--rows",
        type=_number(minimum=0),
        default=PREVIEW_ROWS,
        help="the size of the preview",
    )


def _configure_merge_exports(command: ArgumentParser) -> None:
    _add_export_args(command)
    _add_required_arg(command, "--table", "the merged table")
    command.add_argument(
        "--start-from",
        type=_text,
        help="invoice lines to copy into the table if it is new",
    )


def _configure_compact(command: ArgumentParser) -> None:
    _add_required_arg(command, "--input", "the invoice lines")
    _add_required_arg(command, "--table", "the compacted table")
    command.add_argument(
        "--max-rows-per-file", type=_number(minimum=1), default=ROWS_PER_FILE
    )


def _configure_build_ledger(command: ArgumentParser) -> None:
    _add_required_arg(command, "--stored", "the stored invoice lines")
    _add_required_arg(command, "--exports", "a CSV file or a folder of them")
    _add_required_arg(command, "--avro-topic", _TOPIC)
    _add_required_arg(command, "--json-topic", _TOPIC)
    _add_required_arg(command, "--table", "the ledger")
    _add_required_arg(
        command,
        "--quarantine",
        "where undecodable records and unusable lines are set aside",
    )


def _configure_merge_topics(command: ArgumentParser) -> None:
    command.add_argument(
        "--topics",
        type=_text,
        nargs="+",
        required=True,
        help=f"each {_TOPIC}; ties go to the first",
    )
    _add_stream_args(command)


def _configure_replay(command: ArgumentParser) -> None:
    _add_required_arg(command, "--table", "the stored log")
    _add_required_arg(command, "--topic", _TOPIC)
    command.add_argument(
        "--kind",
        choices=list(commands.REPLAY_ENCODERS),
        required=True,
        help="what the log holds",
    )


def _configure_replay_archive(command: ArgumentParser) -> None:
    _add_required_arg(command, "--archive", "the folder that 'maintain archive' writes")
    _add_required_arg(command, "--source", "the name of the archived topic")
    _add_required_arg(command, "--topic", _TOPIC)
    command.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="the first UTC day of arrival, as yyyy-MM-dd",
    )
    command.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="the last UTC day of arrival, as yyyy-MM-dd",
    )


def _configure_count_windows(command: ArgumentParser) -> None:
    _add_required_arg(command, "--topic", _TOPIC)
    command.add_argument(
        "--window-seconds", dest="window", type=_number(1, SECOND), required=True
    )
    command.add_argument(
        "--disorder-seconds", dest="disorder", type=_number(0, SECOND), required=True
    )
    command.add_argument(
        "--lateness-seconds", dest="lateness", type=_number(0, SECOND), required=True
    )
    command.add_argument(
        "--emit",
        choices=("firings", "final", "dropped"),
        default="firings",
        help="what to write",
    )
    command.add_argument(
        "--counts",
        type=_text,
        help="with firings, also keep a table of every window's count",
    )
    command.add_argument(
        "--print", action="store_true", help="with firings, also print them"
    )
    _add_stream_args(command)


def _configure_user_stats(command: ArgumentParser) -> None:
    _add_value_topic_args(command)
    command.add_argument(
        "--emit-interval-ms",
        dest="interval",
        type=_number(1, MILLISECOND),
        required=True,
    )
    command.add_argument(
        "--clock",
        choices=("broker", "wall"),
        default="broker",
        help="what drives expiry and reports",
    )
    command.add_argument("--print", action="store_true", help="also print the rows")
    command.add_argument(
        "--finish",
        action="store_true",
        help="when the job stops, let the timers run out",
    )
    _add_stream_args(command, explicit=True)


def _configure_block_over_limit(command: ArgumentParser) -> None:
    _add_value_topic_args(command)
    command.add_argument(
        "--limit",
        type=float,
        required=True,
        help="the greatest allowed sum of live values",
    )
    _add_stream_args(command)


def _configure_maintain(command: ArgumentParser) -> None:
    command.add_argument(
        "table",
        choices=list(commands.MAINTAINED_TABLES),
        metavar="TABLE",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--topics",
        type=_text,
        nargs="+",
        required=True,
        help=f"each {_TOPIC}; events before rules",
    )
    window_group = command.add_argument_group(
        "windows, for window-counts and window-users"
    )
    window_group.add_argument(
        "--window-seconds", dest="size", type=_number(1, SECOND), help="10 by default"
    )
    window_group.add_argument(
        "--slide-seconds",
        dest="slide",
        type=_number(1, SECOND),
        help="by default windows tumble",
    )
    window_group.add_argument(
        "--horizon-seconds",
        dest="horizon",
        type=_number(0, SECOND),
        help="stop updating windows that are this old",
    )
    _add_stream_args(command)


def _configure_export(command: ArgumentParser) -> None:
    command.add_argument(
        "table",
        choices=list(commands.MAINTAINED_TABLES),
        metavar="TABLE",
        help="one of: %(choices)s",
    )
    _add_required_arg(command, "--output", "the output folder given to 'maintain'")
    _add_required_arg(
        command, "--checkpoint", "the checkpoint folder given to 'maintain'"
    )
    _add_required_arg(command, "--to", "a new Parquet folder")


def _configure_run_plan(command: ArgumentParser) -> None:
    command.add_argument(
        "plan",
        choices=sorted(get_all_plans()),
        metavar="PLAN",
        help="one of: %(choices)s",
    )
    _add_required_arg(
        command, "--data", "the data folder, with one <table>.parquet per table"
    )
    command.add_argument(
        "--output",
        type=_text,
        help="write the result to this new Parquet folder instead of showing",
    )


def _add_export_args(command: ArgumentParser) -> None:
    _add_required_arg(command, "--input", "a CSV file or a folder of them")
    command.add_argument(
        "--single-line",
        action="store_true",
        help="no cell holds a line break, which saves a shuffle",
    )
    _add_quarantine_args(command)


def _add_quarantine_args(command: ArgumentParser) -> None:
    _add_required_arg(command, "--quarantine", "where invalid input is set aside")
    command.add_argument(
        "--strict",
        action="store_true",
        help="stop at invalid input instead of setting it aside",
    )


def _add_value_topic_args(command: ArgumentParser) -> None:
    _add_required_arg(command, "--events-topic", _TOPIC)
    _add_required_arg(command, "--rules-topic", _TOPIC)
    command.add_argument(
        "--lifetime-seconds",
        dest="lifetime",
        type=_number(1, SECOND),
        default=VALUE_TTL,
    )


def _add_stream_args(command: ArgumentParser, explicit: bool = False) -> None:
    """Add the common streaming arguments. If ``explicit``, the job name and checkpoint interval are required."""
    _add_required_arg(command, "--output", "the output folder")
    group = command.add_argument_group("running")
    group.add_argument(
        "--checkpoint",
        type=_text,
        required=True,
        help="the folder for offsets and state",
    )
    group.add_argument(
        "--name",
        type=_text,
        required=explicit,
        help="the job's name in logs and metrics",
    )
    group.add_argument(
        "--checkpoint-interval-ms",
        type=_number(minimum=1),
        required=explicit,
        default=RunSettings.interval_ms,
    )
    group.add_argument(
        "--step-rows",
        type=_number(minimum=1),
        default=RunSettings.step_rows,
        help="if the job needs arrival order, the most rows of a backlog that it commits at once",
    )
    group.add_argument(
        "--drain",
        action="store_true",
        help="process what is there and end; else run until a signal",
    )
    group.add_argument(
        "--from-savepoint",
        type=_text,
        help="resume from this savepoint into a new checkpoint folder",
    )
    group.add_argument(
        "--savepoint-to",
        type=_text,
        help="when the job stops, keep a savepoint in this new folder",
    )


def _add_required_arg(command: ArgumentParser, option: str, help_text: str) -> None:
    command.add_argument(option, type=_text, required=True, help=help_text)


def _text(value: str) -> str:
    if not value.strip():
        raise ArgumentTypeError("must not be blank")
    return value


def _parse_key_value(value: str) -> tuple[str, str]:
    key, separator, conf_value = value.partition("=")
    if not key or not separator:
        raise ArgumentTypeError(f"{value!r} is not of the form KEY=VALUE")
    return key, conf_value


def _number(minimum: int, unit: int = 1) -> Callable[[str], int]:
    """Return a parser that scales a number by ``unit`` and requires an integer result of at least ``minimum``."""

    def parse(value: str) -> int:
        try:
            scaled = Decimal(value) * unit
            if scaled >= minimum and scaled == int(scaled):
                return int(scaled)
        except ArithmeticError:
            pass
        kind = "number" if unit > 1 else "whole number"
        raise ArgumentTypeError(
            f"{value!r} is not a {'positive' if minimum else 'non-negative'} {kind}"
        )

    return parse
