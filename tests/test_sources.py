"""Tests for tables, topics, CSV exports and the shared directory."""

import re
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    session_settings,
    collect_tuples,
)
from tillstream.frames import materialize
from tillstream.operators.invoices import (
    get_rejected_records,
    get_valid_lines,
    validate_records,
)
from tillstream.schemas import EXPORT_RECORD_SCHEMA, MESSAGE_SCHEMA
from tillstream.session import get_shared_dir, temporary_work
from tillstream.sources.csv_exports import HEADER, read_exports, restore_exports
from tillstream.sources.folders import Folder
from tillstream.sources.parquet import repartition_single_file
from tillstream.sources.tables import AppendTable, KeyedTable, PlainTable, SnapshotTable
from tillstream.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tillstream.streaming.job import TimeSpan


def make_int_df(spark, *values):
    return make_df(spark, zip(values), "n int")


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "n int")
    assert table.read().isEmpty()
    for batch_id, value in ((0, 1), (1, 2), (1, 99)):
        table.append(make_int_df(spark, value), batch_id)
    assert_same_rows(table.read(), [(1,), (2,)])
    assert_same_rows(spark.read.parquet(table.folder.path), [(1, 0), (2, 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "n int")
    table.replace(make_int_df(spark, 1))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(8).select(
                when(col("id") == 7, raise_error(lit("on purpose"))).alias("n")
            )
        )
    assert_same_rows(table.read(), [(1,)])
    assert table.folder.names() == ["batch=0"]


def test_cleanup_preserves_snapshots_from_other_runs(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "n int").replace(make_int_df(spark, 0))
    table = SnapshotTable(spark, str(tmp_path), "n int")
    for value in range(1, 5):
        table.replace(make_int_df(spark, value))
    assert table.folder.names() == ["batch=0", "batch=3", "batch=4"]
    assert collect_tuples(table.read()) == [(4,)] and collect_tuples(
        table.read(before=4)
    ) == [(3,)]


def test_keyed_table_matches_dict_across_compactions_and_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD", 2)
    keys, expected = [None, "a", "b", "c", "d"], {}
    for batch_id in range(11):
        if batch_id in (0, 6):
            table = KeyedTable(spark, str(tmp_path), "key string, n int", ["key"])
        upserted_key = keys[batch_id % 5]
        deleted_key = keys[(batch_id + 1 + batch_id % 3) % 5]
        changes = [(upserted_key, batch_id, False), (deleted_key, None, True)]
        changes_df = make_df(spark, changes, "key string, n int, is_deleted boolean")
        table.merge(changes_df, batch_id)
        table.merge(changes_df.withColumn("n", lit(-1)), batch_id)
        assert_same_rows(table.read(before=batch_id), expected.items())
        expected[upserted_key] = batch_id
        expected.pop(deleted_key, None)
    assert_same_rows(table.read(), expected.items())
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 3


def test_recent_key_scan_size_is_constant_as_history_grows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "seen_at timestamp, n int", ["seen_at"])
    scanned_row_counts = []
    for batch_id in range(10):
        table.merge(
            make_df(
                spark,
                [(timestamp_at(100 * batch_id + n), n) for n in range(100)],
                table.schema,
            ),
            batch_id,
        )
        recent_df = table.read().filter(
            TimeSpan.of(table.read_batch(batch_id), "seen_at").holds("seen_at")
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert len(recent_df.collect()) == 100
        scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
    assert scanned_row_counts == [100] * 10


def test_plain_table_completes_interrupted_swap(spark, tmp_path, monkeypatch):
    table = PlainTable(spark, str(tmp_path), "n int")
    original_move = Folder.move
    table.replace(make_int_df(spark, 1))

    def fail_on_staged_move(folder, name, new_name):
        if "/new/" in name:
            raise OSError("crash made up for the test")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "move", fail_on_staged_move)
        table.replace(make_int_df(spark, 2))
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.read.parquet(str(tmp_path)))
        == [(2,)]
    )


def test_distributed_copy_preserves_files_and_empty_subdirectories(spark, tmp_path):
    def read_tree(root):
        return {
            path.relative_to(root): path.is_file() and path.read_bytes()
            for path in root.rglob("*")
        }

    source = tmp_path / "check point"
    target = tmp_path / "saved" / "first"
    (source / "state" / "batch=0").mkdir(parents=True)
    (source / "state" / "_é 1.zip").write_bytes(b"state")
    (source / "metadata").write_bytes(b"")
    Folder(spark, str(source)).copy_to(str(target), parallel_from_bytes=0)
    assert read_tree(target) == read_tree(source)


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "orders"))
    batches = [
        [(b"%d" % (n % 7), b"%03d" % n) for n in values]
        for values in (range(50), (), range(50, 90))
    ]
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            topic.publish(
                make_df(spark, batch, "msg_key binary, msg_value binary"),
                delivery=f"test-{batch_id}",
            )
    messages = sorted(topic.read().collect())
    assert [message.msg_value for message in messages] == [
        b"%03d" % n for n in range(90)
    ]
    assert len({message.msg_offset for message in messages}) == 90
    assert len({(message.msg_key, message.partition_no) for message in messages}) == 7
    assert {message.topic for message in messages} == {"orders"}


def test_missing_topic_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No topic found at .*nowhere"):
        open_topic(spark, str(tmp_path / "nowhere")).stream()


def test_kafka_url_is_parsed_into_connector_options(spark):
    # Placeholder broker names; no connection is made.
    topic = open_topic(
        spark,
        "kafka://one:9092,two:9092/clicks?kafka.group.id=shop&maxOffsetsPerTrigger=5",
    )
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options == {
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.group.id": "shop",
        "maxOffsetsPerTrigger": "5",
    }
    with pytest.raises(ValueError, match="arrival order"):
        topic.stream(in_order=True)
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_rows_map_to_messages_and_back(spark):
    base_schema = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_schema = f"{base_schema}, timestamp timestamp, timestampType int"
    messages_df = from_kafka(
        make_df(spark, [(b"k", b"v", "clicks", 2, 9, timestamp_at(1), 1)], kafka_schema)
    )
    assert messages_df.schema == make_df(spark, [], MESSAGE_SCHEMA).schema
    assert collect_tuples(messages_df) == [
        (9, 2, "clicks", timestamp_at(1), 1, b"k", b"v")
    ]
    kafka_row = to_kafka(messages_df.withColumn("source_id", lit(5))).first()
    assert (kafka_row.key, kafka_row.value, kafka_row.partition) == (b"k", b"v", 2)
    assert dict(kafka_row.headers) == {
        "source_id": b"5",
        "broker_ts": b"%d000000" % timestamp_at(1).timestamp(),
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_files_are_read_as_latin_1_with_quoted_line_breaks(
    spark, tmp_path, line_end
):
    # Synthetic records; the last three are deliberately invalid.
    records = [
        ",".join(HEADER),
        'C01,007,"Crème ""7"", \\ big\nbox",-2.9,12/1/2024 8:26,2.50,17850.0,Côte',
        "",
        "2,a,NA,1,x,1,,B",
        "3,a,b,1,x,1,1",
        "4,a,b,many,x,1,1,B",
        "5,a,b,1,x,1,1,",
    ]
    (tmp_path / "jan +1.csv").write_bytes(line_end.join(records).encode("latin-1"))
    validated_df = validate_records(read_exports(spark, str(tmp_path)))
    assert_same_rows(
        get_valid_lines(validated_df),
        [
            (
                "jan +1.csv",
                "C01",
                "007",
                'Crème "7", \\ big\nbox',
                -2,
                "12/1/2024 8:26",
                2.5,
                17850,
                "Côte",
            ),
            ("jan +1.csv", "2", "a", None, 1, "x", 1.0, None, "B"),
        ],
    )
    reject_reasons = {
        row.record_text.strip(): row.reason
        for row in get_rejected_records(validated_df).collect()
    }
    assert reject_reasons == dict(
        zip(records[-3:], ["bad_shape", "bad_number", "missing_cell"])
    )


def test_single_line_export_is_read_in_multiple_partitions(spark, tmp_path):
    # Synthetic records.
    records = [
        ",".join(HEADER),
        *(f'{invoice_no},a,"Crème, ""x""",1,d,1,,Côte' for invoice_no in range(500)),
    ]
    (tmp_path / "large.csv").write_bytes("\n".join(records).encode("latin-1"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        valid_df = get_valid_lines(
            validate_records(read_exports(spark, str(tmp_path), single_line=True))
        )
        rows = collect_tuples(
            valid_df.select(spark_partition_id(), "invoice_no", "description")
        )
    assert_same_rows(
        [row[1:] for row in rows],
        [(str(invoice_no), 'Crème, "x"') for invoice_no in range(500)],
    )
    assert len({partition_id for partition_id, *_ in rows}) > 1


def expected_csv_records(lines):
    """Yield each record as the shortest run of lines with valid CSV quoting, falling back to a single line."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\n]*+)'
    match_record, start = (
        re.compile(f"{field_pattern}(?:,{field_pattern})*").fullmatch,
        0,
    )
    while start < len(lines):
        stops = range(start + 1, len(lines) + 1)
        stop = next(
            (stop for stop in stops if match_record("\n".join(lines[start:stop]))),
            start + 1,
        )
        yield "\n".join(lines[start:stop])
        start = stop


def test_handles_multiline_records_and_malformed_quotes_across_splits(
    spark, tmp_path, as_if_huge
):
    # Synthetic lines, most with deliberately malformed quoting.
    templates = [
        "#,é",
        "#",
        "",
        '#,"a,b"',
        '#,"open',
        'shut",#',
        '#,7" cup',
        '"big" cup,#',
        'x""#',
        '#","',
        '",#,',
        '"',
    ]
    rng = Random(1)
    lines = [
        rng.choice(templates).replace("#", str(line_no)) for line_no in range(1200)
    ]
    lines += [
        '"a",1',
        'long,"cell',
        *["more"] * 600,
        'end"',
        'never,"closed',
        *["plain"] * 300,
    ]
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode("latin-1"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_exports(spark, str(tmp_path)).select("record_text")
    assert_same_rows(
        records_df, [(record,) for record in expected_csv_records(lines) if record]
    )


def test_restore_splits_only_large_exports_into_multiple_files(spark, tmp_path):
    records = [
        ("small", 2, b"\xe9,2"),
        ("small", 1, b"a,1"),
        *(("large", n, b"%d" % n) for n in range(1, 200)),
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        restore_exports(
            make_df(spark, records, EXPORT_RECORD_SCHEMA),
            str(tmp_path / "files"),
            run_length=10,
        )
    small_export_files, large_export_files = (
        list((tmp_path / "files" / f"export={name}").glob("part-*"))
        for name in ("small", "large")
    )
    assert [file.read_bytes() for file in small_export_files] == [b"a,1\n\xe9,2\n"]
    assert len(large_export_files) > 1
    assert sorted(
        int(line) for file in large_export_files for line in file.read_text().split()
    ) == list(range(1, 200))


def test_missing_exports_error_includes_path(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="No invoice CSV exports found at .*absent.csv"
    ):
        read_exports(spark, str(tmp_path / "absent.csv"))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(make_int_df(spark, 1)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_work_removes_only_its_own_directories(spark):
    before_df = materialize(make_int_df(spark, 1))
    with temporary_work(spark):
        temp_files = materialize(before_df).inputFiles()
    after_df = materialize(before_df)
    assert temp_files and not any(Folder(spark, file).exists() for file in temp_files)
    assert collect_tuples(before_df) == collect_tuples(after_df) == [(1,)]


@pytest.mark.parametrize(
    ("splits_per_core", "row_groups_per_core", "is_shuffled"),
    [(0.1, 2, True), (1, 0, True), (1, 2, False), (0.0001, 0, False)],
    ids=["few splits", "one row group", "parallel already", "tiny"],
)
def test_repartitions_only_files_with_low_read_parallelism(
    spark, tmp_path, splits_per_core, row_groups_per_core, is_shuffled
):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "rows.parquet")
    row_count = int(splits_per_core * cores * (4 << 20) / 8)
    row_group_size = row_count // max(row_groups_per_core * cores, 1)
    pq.write_table(
        pa.table({"n": np.arange(row_count)}),
        path,
        row_group_size,
        compression="none",
        use_dictionary=False,
    )
    df = spark.read.parquet(path)
    result_df = repartition_single_file(df, path)
    assert (result_df is not df) == (is_shuffled and cores > 1)
    assert tuple(result_df.agg(count("*"), F.sum("n")).first()) == (
        row_count,
        sum(range(row_count)),
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
