"""Tests for invoice ingestion through topics into tables, and for table maintenance."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand, odd_tables
from tests.support import (
    ParquetStreamSource,
    assert_same_rows,
    query_duckdb,
    make_df,
    stored,
    collect_tuples,
)
from tillstream.jobs import table_upkeep
from tillstream.operators.decoding import invoice_lines
from tillstream.plans import ingest, ingest_sql
from tillstream.schemas import (
    INVOICE_SCHEMA,
    INVOICE_COLUMNS,
    MESSAGE_SCHEMA,
    STORED_INVOICE_SCHEMA,
)
from tillstream.sources.tables import AppendTable
from tillstream.streaming.ingest import (
    AvroInvoiceJob,
    SqlInsertJob,
    build_invoice_sql_job,
)
from tillstream.streaming.job import RunSettings


def keyed_lines(data_dir):
    lines = collect_tuples(query_duckdb(data_dir, ingest_sql.INVOICE_JSON_END_TO_END))
    return [(line[0] if line[6] is None else str(line[6]), *line) for line in lines]


def json_messages(*invoice_numbers):
    return odd_tables.make_messages(
        [
            json.dumps({"invoice_no": invoice_no}).encode()
            for invoice_no in invoice_numbers
        ]
    )


def test_exports_are_encoded_as_keyed_avro_messages(spark, data_dir):
    expected = [
        (key, by_hand.avro_bytes(line).hex().upper())
        for key, *line in keyed_lines(data_dir)
    ]
    assert_same_rows(ingest.invoice_csv_to_avro_topic(spark, data_dir), expected)


def test_exports_are_encoded_as_keyed_json_messages(spark, data_dir):
    messages = collect_tuples(ingest.invoice_csv_to_json_topic(spark, data_dir))
    assert_same_rows(
        [(key, *line) for key, _, *line in messages], keyed_lines(data_dir)
    )
    assert all(
        json.loads(payload) == dict(zip(INVOICE_COLUMNS, line))
        for _, payload, *line in messages
    )


def test_avro_topic_splits_into_lines_and_dead_letters(spark, data_dir):
    lines, dead_letters = [], []
    for offset, partition, topic, timestamp, _, key, value in stored(
        data_dir, "invoice_avro_topic"
    ):
        if line := (None,) * 8 if value is None else by_hand.decode_avro_line(value):
            lines.append(
                (
                    timestamp,
                    topic,
                    partition,
                    offset,
                    None if key is None else key.decode(errors="replace"),
                    *line,
                )
            )
        else:
            dead_letters.append(
                (
                    partition,
                    offset,
                    timestamp,
                    None if key is None else key.hex().upper(),
                    value.hex().upper(),
                )
            )
    assert_same_rows(ingest.invoice_avro_topic_to_parquet(spark, data_dir), lines)
    assert_same_rows(ingest.invoice_avro_dead_letters(spark, data_dir), dead_letters)


def test_avro_round_trip_preserves_lines(spark, data_dir, capsys):
    rows = collect_tuples(ingest.invoice_avro_end_to_end(spark, data_dir))
    expected = keyed_lines(data_dir)
    assert_same_rows([row[4:] for row in rows], expected)
    assert all(timestamp and topic == "invoices-avro" for timestamp, topic, *_ in rows)
    assert len({row[2:4] for row in rows}) == len(rows)
    assert len({(row[2], row[4]) for row in rows}) == len({row[4] for row in rows})
    assert f"rows={len(expected)}\n" in capsys.readouterr().out


def test_verification_counts_all_rows_and_previews_twenty(spark, data_dir):
    lines = stored(data_dir, "invoice_lines")
    preview = collect_tuples(ingest.invoice_parquet_verify(spark, data_dir))
    assert [row[0] for row in preview] == [len(lines)] * 20
    assert Counter(repr(row[1:]) for row in preview) <= Counter(map(repr, lines))


def test_strict_avro_ingest_fails_and_permissive_restart_loses_no_data(spark, tmp_path):
    payloads = [by_hand.avro_bytes(odd_tables.SAMPLE_LINE), b""]
    stream = ParquetStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA).add(
        odd_tables.make_messages(payloads)
    )
    job_args = (
        spark,
        str(tmp_path / "out"),
        str(tmp_path / "bad"),
        RunSettings(str(tmp_path / "checkpoint")),
    )
    with pytest.raises(StreamingQueryException, match="Malformed Avro at offset"):
        AvroInvoiceJob(*job_args, strict=True).run(stream)
    assert AvroInvoiceJob(*job_args).result().isEmpty()
    job = AvroInvoiceJob(*job_args).run(stream).run(stream)
    assert (job.result().count(), job.quarantine.read().count()) == (1, 1)


def test_sql_statement_can_call_custom_udf(spark, tmp_path):
    lines = [
        ("1", "a", "cup", 2, "d", 1.5, 7, "A"),
        ("2", "a", None, 3, "d", 1.5, 7, "A"),
        ("3", "a", "x", -1, "", 0, 7, "A"),
    ]
    statement = """
        INSERT INTO invoice_table
        SELECT invoice_no, map_description(stock_code), map_description(description), quantity * 2,
               invoice_date, unit_price, customer_id, country
        FROM invoice_stream WHERE quantity > 0"""
    table = AppendTable(spark, str(tmp_path / "out"), INVOICE_SCHEMA)
    settings = RunSettings(str(tmp_path / "checkpoint"))
    job = build_invoice_sql_job(
        table, settings, statement, describe=lambda text: text and text.upper()
    )
    job.run(ParquetStreamSource(spark, tmp_path / "in", INVOICE_SCHEMA).add(lines))
    assert_same_rows(
        job.result(),
        [("1", "A", "CUP", 4, "d", 1.5, 7, "A"), ("2", "A", None, 6, "d", 1.5, 7, "A")],
    )
    assert not spark.catalog.tableExists("invoice_stream")


def test_multiple_inserts_commit_together_exactly_once(spark, tmp_path):
    stream = ParquetStreamSource(spark, tmp_path / "in", "n int").add([(1,), (-2,)])
    targets = {
        name: AppendTable(spark, str(tmp_path / name), "n int")
        for name in ("every", "negative")
    }
    settings = RunSettings(str(tmp_path / "checkpoint"))
    insert_all = "INSERT INTO every SELECT n FROM source"
    with pytest.raises(StreamingQueryException):
        SqlInsertJob(
            "source",
            targets,
            [insert_all, "INSERT INTO negative SELECT typo FROM source"],
            settings,
        ).run(stream)
    assert targets["every"].read().isEmpty()

    # Simulate a crash after committing the first table but before committing the second.
    targets["every"].append(make_df(spark, [(1,), (-2,)], "n int"), 0)
    insert_negative = "INSERT INTO negative SELECT n FROM source WHERE n < 0"
    SqlInsertJob("source", targets, [insert_all, insert_negative], settings).run(stream)
    assert_same_rows(targets["every"].read(), [(1,), (-2,)])
    assert_same_rows(targets["negative"].read(), [(-2,)])


def test_savepoint_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    topic = ParquetStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    table = AppendTable(spark, str(tmp_path / "out"), INVOICE_SCHEMA)
    savepoint_path = str(tmp_path / "savepoints" / "first")

    def make_job(checkpoint):
        return build_invoice_sql_job(table, RunSettings(str(tmp_path / checkpoint)))

    make_job("one").run(
        invoice_lines(topic.add(json_messages("a", "b")))
    ).take_savepoint(savepoint_path)
    resumed_job = (
        make_job("two")
        .restore_savepoint(savepoint_path)
        .run(invoice_lines(topic.add(json_messages("c"))))
    )
    resumed_job.run(invoice_lines(topic.stream()))
    assert_same_rows(
        table.read(with_batch=True).select("invoice_no", "batch"),
        [("a", 0), ("b", 0), ("c", 1)],
    )

    with pytest.raises(FileNotFoundError, match="No savepoint"):
        make_job("three").restore_savepoint(str(tmp_path / "savepoints" / "absent"))
    with pytest.raises(FileExistsError):
        make_job("two").restore_savepoint(savepoint_path)
    for stale_job in (
        make_job("fresh"),
        make_job("stale").restore_savepoint(savepoint_path),
    ):
        with pytest.raises(RuntimeError, match="does not know"):
            stale_job.run(invoice_lines(topic.stream()))


def test_merge_exports_is_idempotent(spark, tmp_path):
    def make_lines_df(*pairs):
        return make_df(
            spark,
            [
                (invoice_no, stock_code, None, 1, "d", 1.0, None, "A")
                for invoice_no, stock_code in pairs
            ],
            STORED_INVOICE_SCHEMA,
        )

    table = table_upkeep.invoice_table(
        spark,
        str(tmp_path),
        make_lines_df(("1", "old"), ("01", "kept"), (None, "kept")),
    )
    expected = [("01", "kept", "stored"), (None, "kept", "stored")]
    expected += [("1", "new", "export"), ("1", "new", "export"), ("2", "new", "export")]
    for _ in range(2):
        table_upkeep.merge_exports(
            table, make_lines_df(("1", "new"), ("1", "new"), ("2", "new"))
        )
        assert_same_rows(
            table.read().select("invoice_no", "stock_code", "origin"), expected
        )


def test_small_export_rewrites_only_affected_partition(spark, tmp_path):
    def make_lines_df(*invoice_numbers):
        return make_df(
            spark,
            [
                (str(invoice_no), "a", None, 1, "d", 1.0, None, "A")
                for invoice_no in invoice_numbers
            ],
            STORED_INVOICE_SCHEMA,
        )

    table = table_upkeep.invoice_table(
        spark, str(tmp_path), make_lines_df(*range(100_000, 160_000, 500))
    )
    files_before = set(table.read().inputFiles())
    table_upkeep.merge_exports(table, make_lines_df(150_000, 150_001))
    assert (
        len(files_before) == 6
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert spark.read.parquet(str(tmp_path)).count() == 121


def test_compaction_limits_rows_per_file_and_overwrites_table(spark, tmp_path):
    lines = odd_tables.invoice_lines()
    for _ in range(2):
        table = table_upkeep.compact_invoices(
            make_df(spark, lines, STORED_INVOICE_SCHEMA),
            str(tmp_path),
            max_rows_per_file=25,
        )
    assert_same_rows(table.read().drop("invoice_month"), lines)
    files = [file.removeprefix("file:") for file in table.read().inputFiles()]
    assert max(pq.read_metadata(file).num_rows for file in files) == 25
    assert {"invoice_month=2024-03", "invoice_month=undated"} < {
        file.split("/")[-2] for file in files
    }
