"""End-to-end tests for the CLI commands."""

import os
import shlex
import signal
from threading import Timer

import pytest

from tests.support import assert_same_rows, query_duckdb, stored, collect_tuples
from tillstream import cli
from tillstream.plans import topics_sql, user_stats_sql, windows_sql
from tillstream.sources.csv_exports import HEADER
from tillstream.sources.topics import FolderTopic, key_and_value_hex

# Synthetic invoice records; the last is deliberately invalid.
RECORDS = [
    ",".join(HEADER),
    "1,007,cup,2,2025-01-01 10:00:00,1.5,7.0,A",
    "2,008,,1,2025-01-01 10:00:00,3,,B",
    "broken",
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    (tmp_path / "export.csv").write_text("\n".join(RECORDS))
    return lambda command: cli.main(shlex.split(command.replace("~", str(tmp_path))))


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "publish-invoices --input ~/export.csv --format avro --quarantine ~/q",
            "--topic",
        ),
        (
            "publish-invoices --input ~/absent --topic ~/t --format avro --quarantine ~/q",
            "No invoice CSV exports found",
        ),
        (
            "ingest-avro --topic ~/t --output ~/o --quarantine ~/q --checkpoint ' '",
            "must not be blank",
        ),
        (
            "ingest-json --topic ~/t --output ~/o --checkpoint ~/c --checkpoint-interval-ms 10",
            "--name",
        ),
        (
            "ingest-json --topic ~/t --output ~/o --checkpoint ~/c --name n --checkpoint-interval-ms soon",
            "whole number",
        ),
        (
            "count-windows --topic ~/t --output ~/o --checkpoint ~/c --window-seconds 10",
            "--disorder-seconds",
        ),
        (
            "count-windows --topic ~/t --output ~/o --checkpoint ~/c --window-seconds 0",
            "not a positive number",
        ),
        (
            "count-windows --topic ~/t --output ~/o --checkpoint ~/c --lateness-seconds nan",
            "not a non-negative number",
        ),
        (
            "user-stats --events-topic ~/e --rules-topic ~/r --output ~/o --checkpoint ~/c",
            "--emit-interval-ms",
        ),
        (
            "maintain user-totals --topics ~/e --output ~/o --checkpoint ~/c",
            "made from 2 topic(s)",
        ),
        (
            "maintain sessions --topics ~/e --output ~/o --checkpoint ~/c --window-seconds 5",
            "has no windows",
        ),
        ("summarise --topic ~/t --output ~/o --checkpoint ~/c", "--sql"),
        (
            "merge-topics --topics ~/t --output ~/o --checkpoint ~/c --step-rows 0",
            "positive whole number",
        ),
        ("--conf spark.master verify --table ~/t", "KEY=VALUE"),
        (
            "replay-archive --archive ~/a --source s --topic ~/t --first-day monday",
            "--first-day",
        ),
        (
            "export sessions --output ~/absent --checkpoint ~/c --to ~/copy",
            "No sessions table found",
        ),
        ("verify --table ~/absent", "No Parquet table found"),
    ],
)
def test_rejects_missing_or_invalid_arguments(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert (
        exc_info.value.code != 0
        and complaint in capsys.readouterr().err.splitlines()[-1]
    )


def test_strict_route_fails_before_downstream_stages(run, tmp_path, capsys):
    path_args = "--topic ~/t --output ~/o --checkpoint ~/c --quarantine ~/q"
    route_cmd = f"route-invoices --input ~/export.csv --format avro {path_args}"
    with pytest.raises(SystemExit):
        run(f"{route_cmd} --strict")
    assert (
        "export.csv has an invalid record (bad_shape): broken"
        in capsys.readouterr().err
    )
    assert [path.name for path in tmp_path.iterdir()] == ["export.csv"]
    run(route_cmd)
    assert "rows=2\n" in capsys.readouterr().out


def test_quarantines_only_lines_with_malformed_quotes(spark, run, tmp_path, capsys):
    # Synthetic records with deliberately malformed quoting, each followed by a valid record.
    malformed = [
        f"9,x,{field},1,d,1,,A" for field in ('7" cup', '"big" cup', '"never closed')
    ]
    valid = [
        f"{invoice_no},x,{field},1,d,1,,A"
        for invoice_no, field in enumerate(['"two\nlines"', '"a, b"', "plain"])
    ]
    (tmp_path / "export.csv").write_text(
        "".join(f"{bad}\n{good}\n" for bad, good in zip(malformed, valid))
    )
    publish_cmd = "publish-invoices --input ~/export.csv --topic ~/t --format json --quarantine ~/q"
    with pytest.raises(SystemExit):
        run(f"{publish_cmd} --strict")
    assert "(bad_shape)" in capsys.readouterr().err
    run(publish_cmd)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "q")).select("record_text"), zip(malformed)
    )
    assert_same_rows(
        FolderTopic(spark, str(tmp_path / "t")).read().select("msg_key"),
        zip([b"0", b"1", b"2"]),
    )


def test_invoice_summary_price_check_merge_and_ledger_commands(spark, run, tmp_path):
    def read_output(name, *columns):
        return spark.read.parquet(str(tmp_path / name)).select(*columns)

    for fmt in ("avro", "json"):
        run(
            f"publish-invoices --input ~/export.csv --single-line --topic ~/{fmt} --format {fmt} --quarantine ~/q"
        )
    run(
        "merge-exports --input ~/export.csv --single-line --table ~/stored --quarantine ~/q"
    )
    run(
        "summarise --topic ~/json --output ~/sum --checkpoint ~/c1 --drain --sql 'SELECT count(*) FROM invoice_stream'"
    )
    run(
        "check-prices --topic ~/avro --stored ~/stored --output ~/checked --quarantine ~/q2 --checkpoint ~/c2 --drain"
    )
    run("merge-topics --topics ~/json ~/avro --output ~/log --checkpoint ~/c3 --drain")
    source_args = "--stored ~/stored --exports ~/export.csv --avro-topic ~/avro --json-topic ~/json"
    for _ in range(2):
        run(f"build-ledger {source_args} --table ~/ledger --quarantine ~/q3")
    assert_same_rows(read_output("sum", "*"), [(2,)])
    assert_same_rows(read_output("checked", "verdict"), [("usual",)] * 2)
    assert_same_rows(
        read_output("log", "sequence_no", "source_table"),
        enumerate(["avro", "avro", "json", "json"], 1),
    )
    assert_same_rows(
        read_output("ledger", "source_table", "invoice_no"),
        [("json_topic", "1"), ("json_topic", "2")],
    )
    assert_same_rows(
        read_output("q3", "source_table", "reason", "raw"),
        [("exports", "bad_shape", b"broken")],
    )


def test_named_delivery_is_published_and_quarantined_once(spark, run, tmp_path):
    for delivery in ("2025/01: north", "2025/01: north", "2025/02"):
        run(
            f"publish-invoices --input ~/export.csv --topic ~/t --format json --quarantine ~/q --delivery '{delivery}'"
        )
    run("maintain invoice-totals --topics ~/t --output ~/o --checkpoint ~/c --drain")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "o")).select("invoice_no", "line_count"),
        [("1", 2), ("2", 2)],
    )
    assert spark.read.parquet(str(tmp_path / "q")).count() == 2


def test_json_ingest_stops_on_sigint_and_resumes_from_savepoint(spark, run, tmp_path):
    publish_cmd = "publish-invoices --input ~/export.csv --topic ~/t --format json --quarantine ~/q"
    ingest_cmd = "ingest-json --topic ~/t --output ~/o --name invoices --checkpoint-interval-ms 300"

    def interrupt_after_first_batch():
        if (tmp_path / "o" / "batch=0").exists():
            os.kill(os.getpid(), signal.SIGINT)
        else:
            timer = Timer(0.2, interrupt_after_first_batch)
            timer.daemon = True
            timer.start()

    run(publish_cmd)
    interrupt_after_first_batch()
    run(f"{ingest_cmd} --checkpoint ~/first --savepoint-to ~/saved")
    run(publish_cmd)
    run(
        f"{ingest_cmd} --checkpoint ~/second --from-savepoint ~/saved --drain --map-description builtins:repr"
    )
    descriptions_df = spark.read.parquet(str(tmp_path / "o")).select("description")
    assert_same_rows(descriptions_df, zip(["cup", None, "'cup'", "None"]))

    for _ in range(3):
        run(
            "merge-exports --input ~/export.csv --table ~/merged --start-from ~/o --quarantine ~/q"
        )
        run("compact --input ~/o --table ~/compacted")
    assert spark.read.parquet(str(tmp_path / "merged")).count() == 2
    assert (
        collect_tuples(
            spark.read.parquet(str(tmp_path / "compacted")).select("invoice_month")
        )
        == [("2025-01",)] * 4
    )


def test_count_windows_on_replayed_log(spark, run, tmp_path, shop_dir):
    run(f"replay --kind activity --table {shop_dir}/activity_log.parquet --topic ~/t")
    window_args = "--window-seconds 10 --disorder-seconds 0 --lateness-seconds 86400"
    run(
        f"count-windows --topic ~/t --output ~/o --counts ~/counts --checkpoint ~/c --drain {window_args}"
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts")).select(
        "window_start", "window_end", "total_messages"
    )
    assert_same_rows(
        counts_df, query_duckdb(shop_dir, windows_sql.TUMBLING_WINDOW_COUNTS)
    )


def test_threshold_rules_block_users_in_user_stats(spark, run, tmp_path, shop_dir):
    topic_args = "--events-topic ~/values --rules-topic ~/rules --drain"
    run(f"replay --kind values --table {shop_dir}/value_log.parquet --topic ~/values")
    run(
        f"block-over-limit {topic_args} --limit 500 --output ~/breaches --checkpoint ~/c1"
    )
    interval_args = "--emit-interval-ms 5000 --checkpoint-interval-ms 1"
    run(
        f"user-stats {topic_args} --output ~/o --checkpoint ~/c2 --name s {interval_args}"
    )
    run(
        "maintain blocked-users --topics ~/rules --output ~/blocked --checkpoint ~/c3 --drain"
    )
    breaches = query_duckdb(shop_dir, user_stats_sql.THRESHOLD_BLOCK_RULES_STREAM)
    expected = collect_tuples(breaches.select(["blocked_user", "breached_at"]))
    rules_df = spark.read.parquet(str(tmp_path / "o")).filter("kind = 'rule'")
    assert_same_rows(rules_df.select("user_id", "emitted_at"), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "blocked")).select(
            "blocked_user", "blocked_since"
        ),
        expected,
    )


def test_wall_clock_user_stats_supports_drain_and_finish(spark, run, tmp_path, odd_dir):
    topic_args = f"--events-topic {odd_dir}/value_topic.parquet --rules-topic {odd_dir}/rule_topic.parquet"
    interval_args = "--emit-interval-ms 5000 --checkpoint-interval-ms 1"
    run(
        f"user-stats {topic_args} --output ~/o --checkpoint ~/c --name s {interval_args} --clock wall --drain --finish"
    )
    kinds_df = spark.read.parquet(str(tmp_path / "o")).select("kind")
    expected_kinds = query_duckdb(odd_dir, user_stats_sql.USER_STATS_BLOCKING_JOB)[
        "kind"
    ].to_pylist()
    assert_same_rows(
        kinds_df.filter("kind != 'tick'"),
        [(kind,) for kind in expected_kinds if kind != "tick"],
    )
    assert not kinds_df.filter("kind = 'tick'").isEmpty()


def test_window_table_uses_size_and_slide_arguments(spark, run, tmp_path, shop_dir):
    run(f"replay --kind activity --table {shop_dir}/activity_log.parquet --topic ~/t")
    window_args = "--window-seconds 60 --slide-seconds 10 --horizon-seconds 3600"
    run(
        f"maintain window-counts --topics ~/t --output ~/o --checkpoint ~/c --drain {window_args}"
    )
    run("export window-counts --output ~/o --checkpoint ~/c --to ~/plain")
    counts_df = spark.read.parquet(str(tmp_path / "plain")).drop("last_received_at")
    assert_same_rows(
        counts_df, query_duckdb(shop_dir, windows_sql.SLIDING_WINDOW_COUNTS_STREAM)
    )


def test_replays_archive_and_exports_maintained_table(spark, run, tmp_path, odd_dir):
    run(
        f"maintain archive --topics {odd_dir}/value_topic.parquet --output ~/archive --checkpoint ~/c1 --drain"
    )
    for date_args in (
        "--last-day 2025-03-08",
        "--first-day 2025-03-10",
        "--first-day 2025-03-09 --last-day 2025-03-09",
    ):
        run(
            f"replay-archive --archive ~/archive --source value_topic --topic ~/t {date_args}"
        )
    assert FolderTopic(spark, str(tmp_path / "t")).read().count() == len(
        stored(odd_dir, "value_topic")
    )
    run(
        "maintain latest-per-key --topics ~/t --output ~/latest --checkpoint ~/c2 --drain"
    )
    run("export latest-per-key --output ~/latest --checkpoint ~/c2 --to ~/plain")
    expected = query_duckdb(odd_dir, topics_sql.TOPIC_LATEST_PER_KEY_STREAM).select(
        ["key_hex", "value_hex", "broker_ts"]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "plain")).select(
            *key_and_value_hex(), "broker_ts"
        ),
        expected,
    )


def test_run_plan_writes_to_output_directory(spark, run, tmp_path, shop_dir):
    run(f"run-plan tumbling_window_counts --data {shop_dir} --output ~/o")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "o")),
        query_duckdb(shop_dir, windows_sql.TUMBLING_WINDOW_COUNTS),
    )
