import gzip
from functools import partial
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, substring_index

from tests.llm.corpus import CONFLICTING_COLUMNS, query_duckdb, random_text
from tests.support import START, assert_same_rows, make_df
from tillstream.frames import materialize
from tillstream.llm import queries, queries_sql
from tillstream.llm.warc import (
    PAGE_ID_FIELD,
    read_archives,
    resolve_revisits,
    write_archives,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(payload: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(payload), payload)
    )


def adversarial_payloads() -> list[bytes]:
    """Return synthetic payloads that resemble WARC records.

    They include a full record chain, a record ending on a real record boundary, and one extending past EOF.
    """
    nested_records = b"".join(make_warc_record(b"inner %d" % i) for i in range(30))
    past_eof_header = b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n"
    return [
        b"first",
        nested_records,
        b"",
        make_warc_record(b"tail")[:-4],
        past_eof_header,
        gzip.compress(make_warc_record(b"hidden")),
        b"WARC/1.0\r\n" * 90,
    ]


def test_query_matches_reference_sql(spark, shop_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, shop_dir),
        query_duckdb(shop_dir, queries_sql.WARC_ROUND_TRIP),
    )


def test_records_inside_payloads_are_rejected(spark, tmp_path):
    payloads = adversarial_payloads()
    uncompressed = [make_warc_record(payload) for payload in payloads]
    archives = {
        "a plain.warc": uncompressed,
        "b.warc.gz": [gzip.compress(data, 0) for data in uncompressed],
        "empty.warc": [],
    }
    expected = []
    for name, records in archives.items():
        (tmp_path / name).write_bytes(b"".join(records))
        expected += zip(
            [name] * len(records), accumulate(map(len, records), initial=0), payloads
        )
    actual_df = read_archives(spark, str(tmp_path), split_bytes=300)
    assert_same_rows(
        actual_df.select(substring_index("archive", "/", -1), "offset", "payload"),
        expected,
    )


@pytest.mark.parametrize(
    "damage", [b"junk" + make_warc_record(b"lost"), make_warc_record(b"cut short")[:-6]]
)
def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path, damage):
    # The archive is deliberately corrupted for this test.
    (tmp_path / "a.warc").write_bytes(
        make_warc_record(b"one") + make_warc_record(b"two") + damage
    )
    assert_same_rows(
        read_archives(spark, str(tmp_path), strict=False).select("payload"),
        [(b"one",), (b"two",)],
    )
    with pytest.raises(PythonException, match="no whole WARC record at byte 118"):
        read_archives(spark, str(tmp_path), split_bytes=118).collect()


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = random_text(Random(1), 100_000) + make_warc_record(b"inner").decode()
    rows = [
        (1, "http://a.example/\r\nWARC-Type: x", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "n", large_html),
    ]
    rows += [
        (4, "s", small_html),
        (5, "s", small_html),
        (6, "", None),
        (7, "e", ""),
        (None, None, None),
        (8, "l", long_html),
    ]
    pages_df = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        {name: lit(0) for name in (*CONFLICTING_COLUMNS, "payload", "original")}
    )
    write_archives(pages_df, str(tmp_path / "out"), compress=compress)
    records_df = resolve_revisits(
        materialize(read_archives(spark, str(tmp_path / "out")))
    )
    actual_df = records_df.select(
        col("headers")[PAGE_ID_FIELD].cast("long"), "record_type", "payload"
    )
    record_types = [
        "revisit" if html == large_html and page_id != 3 else "response"
        for page_id, _, html in rows
    ]
    assert_same_rows(
        actual_df,
        [
            (row[0], record_type, (row[2] or "").encode())
            for row, record_type in zip(rows, record_types)
        ],
    )


def test_gzip_output_matches_uncompressed_and_overwrite_is_rejected(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(page_id, "u", random_text(Random(page_id % 3), 300)) for page_id in range(9)],
        PAGE_SCHEMA,
    ).coalesce(1)
    write = partial(write_archives, pages_df, captured_at=START)
    write(str(tmp_path / "plain"))
    write(str(tmp_path / "with space"), compress=True)
    with pytest.raises(FileExistsError):
        write(str(tmp_path / "plain"), compress=True)
    (uncompressed_path,), (gzip_path,) = (tmp_path / "plain").glob("part-*"), (
        tmp_path / "with space"
    ).iterdir()
    assert (
        gzip_path.name == "part-00000.warc.gz"
        and gzip.decompress(gzip_path.read_bytes()) == uncompressed_path.read_bytes()
    )


@pytest.mark.parametrize("compress", [False, True])
def test_empty_table(spark, tmp_path, compress):
    write_archives(
        make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"), compress=compress
    )
    assert read_archives(spark, str(tmp_path / "out")).collect() == []
