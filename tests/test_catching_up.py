"""An unordered backlog is processed in bounded steps and produces the same rows as a single batch."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, odd_tables
from tests.support import (
    ParquetStreamSource,
    assert_same_rows,
    timestamp_at,
    query_duckdb,
    stored,
    collect_tuples,
)
from tillstream import schemas
from tillstream.operators.timers import ReportPolicy
from tillstream.plans import activity_sql, topics
from tillstream.streaming.blocks import union_events_and_rules
from tillstream.streaming.current_tables import DeduplicationJob
from tillstream.streaming.job import RunSettings
from tillstream.streaming.ordered import run_in_steps
from tillstream.streaming.user_stats import UserStatsJob, WallClockUserStatsJob
from tillstream.streaming.windows import FinalWindowJob, WindowCountJob


def stream_from_files(source, rows, files=5):
    rows = Random(1).sample(rows, len(rows))
    for file_index in range(files):
        source.add(rows[file_index::files])
    return source.stream()


def run_with_crash_recovery(make_job, stream):
    """Crash the job after its second step is written, then restart it. Return the step IDs from both runs."""
    processed_steps = []

    def make_instrumented_job():
        job = make_job()

        def process(step_df, step_id, original_process=job.process):
            original_process(step_df, step_id)
            processed_steps.append(step_id)
            if len(processed_steps) == 2:
                raise OSError("crash made up for the test")

        job.process = process
        return job

    with pytest.raises(StreamingQueryException, match="made up for the test"):
        make_instrumented_job().run(stream)
    make_instrumented_job().run(stream)
    return processed_steps


def test_window_counts_catch_up_in_steps_then_process_live_events(spark, tmp_path):
    def make_job():
        return WindowCountJob(
            spark,
            str(tmp_path / "out"),
            RunSettings(str(tmp_path / "checkpoint"), step_rows=250),
        )

    events = odd_tables.activity_log()
    source = ParquetStreamSource(spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA)
    assert run_with_crash_recovery(
        make_job, stream_from_files(source, events[:-20])
    ) == [0, 1, 1, 2]
    live_job = make_job().run(source.add(events[-20:]))
    assert live_job.last_written_batch() == 3
    assert_same_rows(
        live_job.result(),
        by_hand.count_windows([row[5] for row in events], 10, 2, 5)[0],
    )


def test_user_stats_catch_up_in_steps_across_two_topics(spark, tmp_path):
    def make_job():
        return UserStatsJob(
            spark,
            str(tmp_path / "out"),
            RunSettings(str(tmp_path / "checkpoint"), step_rows=200),
        )

    values = odd_tables.value_log()
    rules = odd_tables.rule_log(values)
    stream = union_events_and_rules(
        stream_from_files(
            ParquetStreamSource(spark, tmp_path / "values", schemas.VALUE_EVENT_SCHEMA),
            values,
        ),
        stream_from_files(
            ParquetStreamSource(spark, tmp_path / "rules", schemas.RULE_SCHEMA),
            rules,
            files=2,
        ),
    )
    assert run_with_crash_recovery(make_job, stream) == [0, 1, 1, 2]
    stats_df = (
        make_job()
        .finish()
        .result()
        .select("kind", "user_id", "emitted_at", "values_count", "current_sum")
    )
    assert_same_rows(
        stats_df, by_hand.user_stats(values, rules, lifetime=10, interval=5)
    )


def test_wall_clock_advances_per_step_and_expires_backlog_state(spark, tmp_path):
    settings = RunSettings(str(tmp_path / "checkpoint"), step_rows=15)
    job = WallClockUserStatsJob(
        spark,
        str(tmp_path / "out"),
        settings,
        ReportPolicy(lifetime=1_000),
        reports=False,
    )
    backlog = [(i, timestamp_at(i), 1, "login", 1.0, None) for i in range(20)]
    value_stream = ParquetStreamSource(
        spark, tmp_path / "values", schemas.VALUE_EVENT_SCHEMA
    ).add(backlog)
    job.run(
        union_events_and_rules(
            value_stream,
            ParquetStreamSource(
                spark, tmp_path / "rules", schemas.RULE_SCHEMA
            ).stream(),
        )
    )
    step_counts_df = (
        job.result()
        .groupBy("emitted_at")
        .agg({"values_count": "max"})
        .orderBy("emitted_at")
    )
    (_, first_count), (_, second_count) = collect_tuples(step_counts_df)
    assert first_count + second_count == 20 and job.state.read().count() == second_count


def test_stepwise_deduplication_resumes_from_savepoint_after_crash(
    spark, tmp_path, odd_dir
):
    def make_job(checkpoint):
        return DeduplicationJob(
            spark, output_path, RunSettings(str(tmp_path / checkpoint), step_rows=250)
        )

    def process_and_fail_on_second_step(step_df, step_id):
        DeduplicationJob.process(failing_job, step_df, step_id)
        if step_id == 1:
            raise OSError("crash made up for the test")

    output_path = str(tmp_path / "out")
    savepoint_path = str(tmp_path / "saved")
    stream = stream_from_files(
        ParquetStreamSource(spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA),
        odd_tables.activity_log(),
    )
    failing_job = make_job("first")
    failing_job.process = process_and_fail_on_second_step
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_in_steps(failing_job, stream, output_path)
    failing_job.take_savepoint(savepoint_path)
    resumed_job = run_in_steps(
        make_job("second").restore_savepoint(savepoint_path), stream, output_path
    )
    assert resumed_job.last_written_batch() == 2
    assert_same_rows(
        resumed_job.result(), query_duckdb(odd_dir, activity_sql.ACTIVITY_DEDUP_STREAM)
    )


def test_final_window_job_closes_windows_per_step_and_counts_late_events(
    spark, tmp_path
):
    def run_job(stream):
        job = FinalWindowJob(
            spark,
            str(tmp_path / "out"),
            RunSettings(str(tmp_path / "checkpoint"), step_rows=50),
        )
        return run_in_steps(job, stream, job.output.path)

    events = [
        (i, timestamp_at(100 + i), None, 1, "login", timestamp_at(second))
        for i, second in enumerate([*range(60), 1, 2, 3, 67])
    ]
    source = ParquetStreamSource(spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA)
    assert run_job(stream_from_files(source, events[:-2])).dropped == 2
    live_job = run_job(source.add(events[-2:]))
    assert live_job.dropped == 1 and not any((tmp_path / "out" / "_steps").iterdir())
    assert_same_rows(
        live_job.result(),
        [
            (timestamp_at(start), timestamp_at(start + 10), 10)
            for start in range(0, 60, 10)
        ],
    )


def test_run_in_steps_rejects_checkpoint_created_without_steps(spark, tmp_path):
    job = FinalWindowJob(
        spark, str(tmp_path / "out"), RunSettings(str(tmp_path / "checkpoint"))
    )
    job.checkpoint.create("offsets/0")
    with pytest.raises(RuntimeError, match="without steps"):
        run_in_steps(
            job,
            ParquetStreamSource(
                spark, tmp_path / "inbox", schemas.ACTIVITY_SCHEMA
            ).stream(),
            job.output.path,
        )


def test_merged_log_preserves_arrival_order_and_limits_step_size(spark, data_dir):
    arrivals = sorted(
        (timestamp, table_index, partition, offset, table)
        for table_index, table in enumerate(("value_topic", "rule_topic"))
        for offset, partition, _, timestamp, *_ in stored(data_dir, table)
    )
    merged_log = sorted(
        collect_tuples(topics.backlog_catch_up_stream(spark, data_dir)),
        key=lambda row: row[4],
    )
    assert [row[:5] for row in merged_log] == [
        (row[4], *row[2:4], row[0], sequence_no)
        for sequence_no, row in enumerate(arrivals, 1)
    ]
    assert [row[5] for row in merged_log] == sorted(row[5] for row in merged_log)
    times_by_step = defaultdict(list)
    for *_, timestamp, _, step_id in merged_log:
        times_by_step[step_id].append(timestamp)
    assert all(
        sum(times[0] < timestamp < times[-1] for timestamp in times)
        <= len(merged_log) / 4
        for times in times_by_step.values()
    )
