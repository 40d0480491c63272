"""Streaming jobs produce the same results regardless of batch boundaries or mid-batch crashes."""

import json
import time
from dataclasses import replace
from functools import partial
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests import by_hand, odd_tables
from tests.support import (
    ParquetStreamSource,
    assert_same_rows,
    timestamp_at,
    query_duckdb,
    session_settings,
    stored,
    collect_tuples,
)
from tillstream import schemas
from tillstream.functions.times import SECOND
from tillstream.operators.decoding import block_rules
from tillstream.operators.lateness import WindowPolicy
from tillstream.operators.timers import ReportPolicy
from tillstream.plans import activity_sql, invoices_sql, user_stats_sql, windows_sql
from tillstream.session import BATCH_BYTES_PER_CORE
from tillstream.sources.parquet import TABLE_SCHEMAS, stream_parquet
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import current_tables
from tillstream.streaming.blocks import (
    ThresholdRuleJob,
    UnblockedTotalsJob,
    union_events_and_rules,
)
from tillstream.streaming.ingest import ArchiveJob
from tillstream.streaming.job import RunSettings
from tillstream.streaming.journeys import CheckoutMatchJob, SessionJob
from tillstream.streaming.user_stats import UserStatsJob, WallClockUserStatsJob
from tillstream.streaming.windows import FinalWindowJob, LateEventJob, WindowCountJob

ACTIVITY = odd_tables.activity_log()
VALUES = odd_tables.value_log()
RULES = odd_tables.rule_log(VALUES)
STATS_COLUMNS = ("kind", "user_id", "emitted_at", "values_count", "current_sum")


@pytest.fixture
def places(spark, tmp_path):
    """Return the Spark session, output path and run settings that most jobs take as their first arguments."""
    return spark, str(tmp_path / "output"), RunSettings(str(tmp_path / "checkpoint"))


def split_into_batches(rows, num_batches=3):
    return [
        rows[start:end]
        for start, end in pairwise(
            len(rows) * n // num_batches for n in range(num_batches + 1)
        )
    ]


def shuffled(rows):
    return Random(1).sample(rows, len(rows))


def incremental_streams(spark, tmp_path, schema, batches):
    source = ParquetStreamSource(spark, tmp_path / "inbox", schema)
    return (source.add(batch) for batch in batches)


def value_and_rule_streams(spark, tmp_path, batches):
    event_source = ParquetStreamSource(
        spark, tmp_path / "events", schemas.VALUE_EVENT_SCHEMA
    )
    rule_source = ParquetStreamSource(spark, tmp_path / "rules", schemas.RULE_SCHEMA)
    for batch in batches:
        yield union_events_and_rules(
            event_source.add(row for row in batch if len(row) > 3),
            rule_source.add(row for row in batch if len(row) == 3),
        )


def merge_by_arrival(*logs):
    return sorted((row for log in logs for row in log), key=lambda row: row[1])


def run_with_restarts(make_job, streams):
    """Restart the job for each input batch. On the second batch, first inject a crash between write and commit."""
    for index, stream in enumerate(streams):
        if index == 1:
            failing_job = make_job()

            def process_then_fail(
                batch_df, batch_id, original_process=failing_job.process
            ):
                original_process(batch_df, batch_id)
                raise OSError("crash made up for the test")

            failing_job.process = process_then_fail
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                failing_job.run(stream)
        output_names = make_job().run(stream).table.folder.names()
    job = make_job().run(stream)
    assert job.table.folder.names() == output_names
    return job


def make_login_events(*seconds):
    return [
        (n, timestamp_at(100 + n), None, 1, "login", timestamp_at(second))
        for n, second in enumerate(seconds)
    ]


def test_window_fires_at_its_end_and_again_for_each_late_event(
    spark, tmp_path, places, capsys
):
    job = WindowCountJob(*places, echo=True)
    job.run(
        ParquetStreamSource(spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA).add(
            make_login_events(1, 2, 3, 12, 4, 16.999, 5, 17, 6, 40.001)
        )
    )
    first_window = "window_start=2025-03-09T05:00:00Z window_end=2025-03-09T05:00:10Z"
    second_window = "window_start=2025-03-09T05:00:10Z window_end=2025-03-09T05:00:20Z"
    assert capsys.readouterr().out.splitlines() == [
        f"{first_window} total_messages=3 watermark=2025-03-09T05:00:09.999000Z",
        f"{first_window} total_messages=4 watermark=2025-03-09T05:00:09.999000Z",
        f"{first_window} total_messages=5 watermark=2025-03-09T05:00:14.998000Z",
        f"{second_window} total_messages=3 watermark=2025-03-09T05:00:38Z",
    ]
    assert collect_tuples(
        spark.read.parquet(job.state_path("windows")).select("window_end", "messages")
    ) == [(timestamp_at(50), 1)]


def test_window_firings_and_counts_across_restarts(spark, tmp_path, places):
    job = run_with_restarts(
        lambda: WindowCountJob(*places, counts=str(tmp_path / "counts")),
        incremental_streams(
            spark,
            tmp_path,
            schemas.ACTIVITY_SCHEMA,
            [
                *split_into_batches(ACTIVITY[:-4]),
                [],
                *split_into_batches(ACTIVITY[-4:], 2),
            ],
        ),
    )
    expected_firings, _, expected_counts = by_hand.count_windows(
        [row[5] for row in ACTIVITY], size=10, disorder=2, lateness=5
    )
    assert_same_rows(job.result(), expected_firings)
    assert_same_rows(job.counts.read().drop("window_start"), expected_counts.items())


def test_late_events_across_restarts(spark, tmp_path, places, odd_dir):
    streams = incremental_streams(
        spark, tmp_path, schemas.ACTIVITY_SCHEMA, split_into_batches(ACTIVITY)
    )
    job = run_with_restarts(lambda: LateEventJob(*places), streams)
    assert_same_rows(
        job.result(), query_duckdb(odd_dir, windows_sql.LATE_EVENT_SIDE_OUTPUT_STREAM)
    )


def test_final_counts_are_written_once_and_dropped_records_are_counted(
    spark, tmp_path, places
):
    batches = [
        make_login_events(1, 2, 16.999),
        make_login_events(3, 17),
        make_login_events(4, 4, 5, 18, 27),
    ]
    jobs = [
        FinalWindowJob(*places).run(stream)
        for stream in incremental_streams(
            spark, tmp_path, schemas.ACTIVITY_SCHEMA, batches
        )
    ]
    assert [job.dropped for job in jobs] == [0, 0, 3]
    assert_same_rows(
        jobs[-1].result(),
        [
            (timestamp_at(0), timestamp_at(10), 3),
            (timestamp_at(10), timestamp_at(20), 3),
        ],
    )


def test_final_counts_with_space_in_checkpoint_path(spark, tmp_path, places, caplog):
    settings = RunSettings(str(tmp_path / "check point"))
    for stream in incremental_streams(
        spark,
        tmp_path,
        schemas.ACTIVITY_SCHEMA,
        [make_login_events(1, 17), make_login_events(4)],
    ):
        job = FinalWindowJob(*places[:2], settings).run(stream)
    assert collect_tuples(job.result()) == [(timestamp_at(0), timestamp_at(10), 1)]
    assert job.dropped == 1 and "lower bound" in caplog.text


def test_file_sink_rejects_new_checkpoint_that_would_skip_batches(
    spark, tmp_path, places
):
    stream = ParquetStreamSource(
        spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA
    ).add(make_login_events(1, 17))
    FinalWindowJob(*places).run(stream)
    with pytest.raises(RuntimeError, match="does not know"):
        FinalWindowJob(*places[:2], RunSettings(str(tmp_path / "new"))).run(stream)


def test_resume_from_savepoint_rejects_changed_window_size(spark, tmp_path, places):
    source = ParquetStreamSource(spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA)
    settings = RunSettings(str(tmp_path / "resumed"))
    WindowCountJob(*places).run(source.add(make_login_events(1, 2))).take_savepoint(
        str(tmp_path / "saved")
    )
    resumed_job = WindowCountJob(*places[:2], settings).restore_savepoint(
        str(tmp_path / "saved")
    )
    stream = source.add(make_login_events(12))
    with pytest.raises(RuntimeError, match="was made with size=10000000"):
        WindowCountJob(*places[:2], settings, WindowPolicy(size=60 * SECOND)).run(
            stream
        )
    assert collect_tuples(
        resumed_job.run(stream).result().select("window_start", "total_messages")
    ) == [(timestamp_at(0), 2)]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (SessionJob, partial(SessionJob, gap=SECOND)),
        (CheckoutMatchJob, partial(CheckoutMatchJob, patience=SECOND)),
        (UserStatsJob, partial(UserStatsJob, policy=ReportPolicy(lifetime=SECOND))),
        (UserStatsJob, WallClockUserStatsJob),
        (
            partial(ThresholdRuleJob, rules=None),
            partial(ThresholdRuleJob, rules=None, lifetime=SECOND),
        ),
    ],
    ids=["gap", "patience", "lifetime", "clock", "lifetime under a limit"],
)
def test_restart_rejects_config_incompatible_with_state(
    spark, tmp_path, places, first, second
):
    stream = ParquetStreamSource(
        spark, tmp_path / "inbox", f"{schemas.ACTIVITY_SCHEMA}, amount double"
    ).stream()
    first(*places).run(stream)
    with pytest.raises(RuntimeError, match="was made with"):
        second(*places).run(stream)


def test_deduplication_tolerates_clock_rollback(spark, tmp_path, places):
    source = ParquetStreamSource(spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA)
    event = (1, timestamp_at(1), "id", 1, "login", timestamp_at(0))
    current_tables.DeduplicationJob(*places).run(source.add([event]))
    # Force a replay of the first batch with a batch timestamp far in the future.
    offsets_dir = tmp_path / "checkpoint" / "offsets"
    commits_dir = tmp_path / "checkpoint" / "commits"
    (offsets_dir / "0").write_text(
        (offsets_dir / "0")
        .read_text()
        .replace('"batchTimestampMs":', '"batchTimestampMs":1')
    )
    for stale_file in (
        offsets_dir / ".0.crc",
        commits_dir / "0",
        commits_dir / ".0.crc",
    ):
        stale_file.unlink()
    job = current_tables.DeduplicationJob(*places).run(
        source.add([(2, timestamp_at(2), *event[2:])])
    )
    assert job.last_written_batch() == 1 and collect_tuples(job.result()) == [event]


def test_deduplication_across_restarts(spark, tmp_path, places, odd_dir):
    streams = incremental_streams(
        spark, tmp_path, schemas.ACTIVITY_SCHEMA, split_into_batches(ACTIVITY)
    )
    job = run_with_restarts(lambda: current_tables.DeduplicationJob(*places), streams)
    assert_same_rows(
        job.result(), query_duckdb(odd_dir, activity_sql.ACTIVITY_DEDUP_STREAM)
    )


@pytest.mark.parametrize(
    ("job_class", "table", "sql"),
    [
        (
            current_tables.WindowUpdatesJob,
            "activity_log",
            windows_sql.WINDOW_UPDATES_UPSERT_STREAM,
        ),
        (
            current_tables.InvoiceTotalsJob,
            "invoice_lines",
            invoices_sql.INVOICE_TOTALS_UPSERT_STREAM,
        ),
        (SessionJob, "activity_log", activity_sql.ACTIVITY_SESSIONS_STREAM),
        (CheckoutMatchJob, "activity_log", activity_sql.CHECKOUT_PURCHASE_MATCH_STREAM),
    ],
    ids=["window updates", "invoice totals", "sessions", "checkout matches"],
)
def test_results_are_independent_of_arrival_order(
    spark, tmp_path, places, odd_dir, job_class, table, sql
):
    streams = incremental_streams(
        spark,
        tmp_path,
        TABLE_SCHEMAS[table],
        split_into_batches(shuffled(stored(odd_dir, table))),
    )
    assert_same_rows(
        run_with_restarts(lambda: job_class(*places), streams).result(),
        query_duckdb(odd_dir, sql),
    )


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (SessionJob, activity_sql.ACTIVITY_SESSIONS_STREAM),
        (CheckoutMatchJob, activity_sql.CHECKOUT_PURCHASE_MATCH_STREAM),
    ],
    ids=["sessions", "checkout matches"],
)
def test_backlog_in_size_limited_batches_with_narrow_time_ranges(
    spark, tmp_path, places, odd_dir, job_class, sql
):
    source = ParquetStreamSource(spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA)
    for batch in shuffled(split_into_batches(ACTIVITY, 5)):
        source.add(batch)
    with session_settings(spark, {BATCH_BYTES_PER_CORE: "1"}):
        job = job_class(*places).run(
            stream_parquet(spark, str(source.folder), source.schema, in_order=False)
        )
    assert job.last_written_batch() == 4
    assert_same_rows(job.result(), query_duckdb(odd_dir, sql))


def test_horizon_evicts_state_but_retains_output_and_batches_are_logged(
    spark, tmp_path, places, caplog
):
    caplog.set_level("INFO", "tillstream")
    for stream in incremental_streams(
        spark,
        tmp_path,
        schemas.ACTIVITY_SCHEMA,
        [make_login_events(1, 61, 100), make_login_events(2, 62)],
    ):
        job = current_tables.WindowUpdatesJob(*places, horizon=60 * SECOND).run(stream)
    assert_same_rows(
        job.result().select("window_start", "total_messages"),
        [(timestamp_at(0), 1), (timestamp_at(60), 2), (timestamp_at(100), 1)],
    )
    assert spark.read.format("statestore").load(job.checkpoint.path).count() == 2
    assert [record.args[:2] for record in caplog.records] == [
        (0, 3),
        (1, 0),
        (2, 2),
        (2, 1),
    ]
    assert (
        job.dropped_updates == 1 and "beyond the horizon" in caplog.records[-1].message
    )


def test_late_event_merges_two_sessions(spark, tmp_path, places):
    streams = incremental_streams(
        spark,
        tmp_path,
        schemas.ACTIVITY_SCHEMA,
        [make_login_events(0, 600), make_login_events(300)],
    )
    assert SessionJob(*places).run(next(streams)).result().count() == 2
    assert collect_tuples(SessionJob(*places).run(next(streams)).result()) == [
        (1, timestamp_at(0), timestamp_at(600), 3, 0)
    ]


def test_tombstone_is_superseded_only_by_newer_value(spark, tmp_path, places):
    def make_message(second, key, value):
        return second, 0, "topic", timestamp_at(second), 1, key, value

    batches = [
        [make_message(1, b"a", b"old"), make_message(2, b"b", b"old")],
        [make_message(5, b"a", None), make_message(6, b"b", None)],
        [make_message(3, b"a", b"earlier"), make_message(7, b"b", b"")],
    ]
    streams = incremental_streams(spark, tmp_path, schemas.MESSAGE_SCHEMA, batches)
    job = run_with_restarts(lambda: current_tables.LatestPerKeyJob(*places), streams)
    assert collect_tuples(job.result()) == [(b"b", b"", timestamp_at(7), 0, 7)]


def test_archive_stores_raw_messages_exactly_once(spark, tmp_path, places, odd_dir):
    messages = stored(odd_dir, "rule_topic")
    for stream in incremental_streams(
        spark, tmp_path, schemas.MESSAGE_SCHEMA, [*split_into_batches(messages, 2), []]
    ):
        job = ArchiveJob(*places).run(stream.withColumn("source_table", lit("rules")))
    assert_same_rows(job.result().drop("source_table", "broker_date"), messages)
    assert (
        tmp_path / "output" / "source_table=rules" / "broker_date=2025-03-09"
    ).is_dir()


def test_block_registry_across_restarts(spark, tmp_path, places, odd_dir):
    streams = incremental_streams(
        spark,
        tmp_path,
        schemas.MESSAGE_SCHEMA,
        split_into_batches(shuffled(stored(odd_dir, "rule_topic"))),
    )
    job = run_with_restarts(
        lambda: current_tables.BlockRegistryJob(*places), map(block_rules, streams)
    )
    assert_same_rows(
        job.result(), query_duckdb(odd_dir, user_stats_sql.BLOCKED_USER_REGISTRY_STREAM)
    )


def test_blocked_user_totals_are_permanently_purged(spark, tmp_path, places, odd_dir):
    first_batch, second_batch = split_into_batches(shuffled(VALUES), 2)
    streams = value_and_rule_streams(
        spark, tmp_path, [first_batch, RULES, second_batch]
    )
    job = run_with_restarts(lambda: current_tables.UserTotalsJob(*places), streams)
    assert_same_rows(
        job.result(), query_duckdb(odd_dir, user_stats_sql.BLOCKED_USER_PURGE)
    )


def test_unblocked_totals_across_restarts(spark, tmp_path, places, odd_dir):
    streams = value_and_rule_streams(
        spark, tmp_path, split_into_batches(merge_by_arrival(RULES, VALUES))
    )
    job = run_with_restarts(lambda: UnblockedTotalsJob(*places), streams)
    assert_same_rows(
        job.result(),
        query_duckdb(odd_dir, user_stats_sql.UNBLOCKED_WINDOW_TOTALS_STREAM),
    )


def test_publishes_one_block_rule_per_user_over_threshold(
    spark, tmp_path, places, odd_dir
):
    rule_topic = FolderTopic(spark, str(tmp_path / "rules"))
    streams = incremental_streams(
        spark,
        tmp_path,
        schemas.VALUE_EVENT_SCHEMA,
        [*split_into_batches(VALUES[:30], 2), *split_into_batches(VALUES[30:], 2)],
    )
    job = run_with_restarts(lambda: ThresholdRuleJob(*places, rule_topic), streams)
    expected = query_duckdb(odd_dir, user_stats_sql.THRESHOLD_BLOCK_RULES_STREAM)
    assert_same_rows(job.result(), expected)
    published = sorted(
        (int(message.msg_key), json.loads(message.msg_value))
        for message in rule_topic.read().collect()
    )
    assert published == [
        (user_id, {"blockedUser": user_id})
        for user_id in sorted(expected["blocked_user"].to_pylist())
    ]


def test_user_statistics_across_restarts(spark, tmp_path, places):
    # Put a batch boundary between a rule and an event with the same user and timestamp; that event is not yet blocked.
    records = merge_by_arrival(RULES, VALUES)
    split_index = records.index(RULES[-3]) + 1
    streams = value_and_rule_streams(
        spark,
        tmp_path,
        [
            *split_into_batches(records[:split_index], 2),
            *split_into_batches(records[split_index:], 2),
        ],
    )
    job = run_with_restarts(lambda: UserStatsJob(*places), streams)
    expected = by_hand.user_stats(VALUES, RULES, lifetime=10, interval=5)
    assert_same_rows(job.finish().finish().result().select(*STATS_COLUMNS), expected)


def test_user_statistics_console_output_and_state_eviction(
    spark, tmp_path, places, capsys
):
    events = [
        (1, timestamp_at(0), 1, "login", 1.0, "a"),
        (2, timestamp_at(11), 2, None, 2.5, None),
        (3, timestamp_at(13), 2, "search", 7.0, "c"),
    ]
    batches = [
        [
            *events,
            (1, timestamp_at(12), 2),
            (4, timestamp_at(13.5), 3, "login", 4.0, "d"),
        ],
        [(5, timestamp_at(14), 3, "login", 1.0, "e")],
    ]
    streams = value_and_rule_streams(spark, tmp_path, batches)
    job = UserStatsJob(*places, echo=True).run(next(streams))
    assert {row.user_id for row in job.state.read().collect()} == {3}
    job.finish().run(next(streams))
    assert capsys.readouterr().out.splitlines() == [
        "event userId=1 eventType=login value=1.00 valuesCount=1 currentSum=1.00 timestamp=a",
        "userId=1 valuesCount=1 currentSum=1.00",
        "event userId=2 eventType=None value=2.50 valuesCount=1 currentSum=2.50 timestamp=None",
        "rule blockedUser=2 action=blocked_forever",
        "ignored_event userId=2 eventType=search value=7.00 reason=blocked timestamp=c",
        "event userId=3 eventType=login value=4.00 valuesCount=1 currentSum=4.00 timestamp=d",
        "userId=3 valuesCount=1 currentSum=4.00",
        "userId=3 valuesCount=1 currentSum=4.00",
        "event userId=3 eventType=login value=1.00 valuesCount=1 currentSum=1.00 timestamp=e",
    ]


def test_out_of_order_event_counts_in_future_reports_without_reemitting_past_ones(
    spark, tmp_path, places
):
    def make_event(second, amount):
        return second, timestamp_at(second), 1, "login", amount, None

    for stream in value_and_rule_streams(
        spark,
        tmp_path,
        [[make_event(0, 1.0), make_event(6, 2.0)], [make_event(4, 4.0)]],
    ):
        job = UserStatsJob(*places).run(stream)
    assert_same_rows(
        job.finish().result().select("kind", "emitted_at", "current_sum"),
        [
            ("event", timestamp_at(0), 1.0),
            ("tick", timestamp_at(5), 1.0),
            ("event", timestamp_at(6), 3.0),
        ]
        + [
            ("event", timestamp_at(4), 5.0),
            ("tick", timestamp_at(10), 6.0),
            ("tick", timestamp_at(15), 2.0),
        ],
    )


def test_wall_clock_job_expires_values_and_emits_reports_while_topics_are_idle(
    spark, tmp_path, places
):
    def make_event(record_id, user_id, amount):
        return record_id, timestamp_at(record_id), user_id, "login", amount, None

    batches = [
        [make_event(1, 1, 1.0), make_event(2, 1, 2.0)],
        [make_event(3, 1, 10.0), (1, timestamp_at(4), 1), make_event(5, 1, 7.0)],
    ]
    streams = value_and_rule_streams(spark, tmp_path, batches)
    settings = replace(places[2], drain=False, interval_ms=500)
    job = WallClockUserStatsJob(
        *places[:2], settings, ReportPolicy(lifetime=2 * SECOND + 1, interval=SECOND)
    )
    deadline = time.monotonic() + 180

    def feed_input_and_check_done():
        if job.settled:
            next(streams, None)
        return time.monotonic() > deadline or (
            job.settled and not job.result().filter("kind = 'rule'").isEmpty()
        )

    result_df = job.run(next(streams), until=feed_input_and_check_done).result()
    assert_same_rows(
        result_df.select("kind", "values_count", "current_sum"),
        [("event", 1, 1.0), ("event", 2, 3.0), ("tick", 2, 3.0), ("tick", 2, 3.0)]
        + [("event", 1, 10.0), ("rule", None, None), ("ignored_event", None, None)],
    )
    assert all(
        abs(time.time() - emitted_at.timestamp()) < 200
        for (emitted_at,) in collect_tuples(result_df.select("emitted_at"))
    )
