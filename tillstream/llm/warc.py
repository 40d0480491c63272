"""Write web pages as WARC archives, and read archives of any size in parallel.

A WARC file has no index, and a payload may contain bytes that look like a record. Each task therefore lists every
candidate record in its split with the offset of its successor. The real records are those reachable along this
chain from the start of the file. Pointer jumping finds them in a logarithmic number of steps, using arrays within
a split and joins across splits.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    substring,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.frames import materialize
from tillstream.llm.batches import resolve_filesystem
from tillstream.llm.documents import text_bytes
from tillstream.llm.warc_format import (
    MAX_HEADER_BYTES,
    RECORD_END,
    find_candidates,
    parse_record,
)
from tillstream.operators.skew import join_lookup
from tillstream.session import get_parallelism
from tillstream.sources.folders import Folder

PAGE_ID_FIELD = "page-id"

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPLITS_PER_TASK = 16
_GZIP_LEVEL = 6
_OFFSETS_TYPE = pa.list_(pa.int64())
_CANDIDATE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compress: bool = False,
) -> None:
    """Write one WARC 1.1 record per row to the new directory ``path``, with one archive per task.

    With ``compress``, archives are ``.warc.gz`` files with one gzip member per record, so they remain splittable.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as
    a response and the others as revisits of it. Rows sharing that id are also responses, and null ids sort lowest.
    Null HTML becomes an empty payload. Null URLs are omitted; other URLs are truncated to 128K characters and have
    their line breaks percent-encoded. Other columns are ignored, and an empty DataFrame produces an empty archive.
    """
    df = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        text_bytes(html_col).alias("payload"),
    )
    df = df.withColumn("content", sha2("payload", 256))
    by_content = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_content.agg(
        F.max("id").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    with_originals = join_lookup(df, materialize(originals.drop("copies")), ["content"])
    record = _build_record(captured_at or datetime.now(UTC))
    if not compress:
        with_originals.select(record).write.text(
            path, compression="none", lineSep=RECORD_END.decode()
        )
        return
    with Folder(pages.sparkSession, path).staged_whole() as staging_dir:
        records = with_originals.select(record.cast("binary").alias("record"))
        archives = records.mapInArrow(
            partial(_write_archive, folder=staging_dir), "name string"
        )
        archives.write.format("noop").mode("append").save()


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the records of the plain or gzipped archives at ``path``, in splits of ``split_bytes``.

    The columns are ``archive``, ``offset``, ``headers`` (keyed by lower-case name), ``payload`` (without HTTP
    headers), ``record_type``, ``record_id``, ``url`` and ``refers_to``. Empty files are skipped. A malformed or
    truncated record raises an error; with ``strict=False``, the records preceding it in the file are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .where("length > 0")
    )
    files = files.select(col("path").alias("archive"), "length")
    splits_per_file = F.ceil(col("length") / split_bytes)
    max_splits, total_splits = (
        n or 1
        for n in files.agg(F.max(splits_per_file), F.sum(splits_per_file)).first()
    )
    num_partitions = max(
        min(get_parallelism(spark), total_splits), ceil(total_splits / _SPLITS_PER_TASK)
    )

    def repartition(splits: DataFrame) -> DataFrame:
        return splits.repartition(num_partitions, xxhash64("archive", "start"))

    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    splits = splits.select(
        "archive", "start", least(col("start") + split_bytes, "length").alias("stop")
    )
    candidates = materialize(
        repartition(splits).mapInArrow(
            _scan_splits, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    entry_offsets = _find_split_entry_offsets(
        candidates, rounds=(max_splits - 1).bit_length()
    )
    entry_offsets = entry_offsets.withColumn(
        "start", col("offset") - col("offset") % split_bytes
    )
    reachable = candidates.join(entry_offsets, ["archive", "start"]).where(
        "offset < stop"
    )
    records = repartition(reachable).mapInArrow(
        partial(_read_splits, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    fields = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    return records.withColumns(
        {column: col("headers")[f"warc-{field}"] for column, field in fields.items()}
    )


def resolve_revisits(
    records: DataFrame, shared_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``shared_cols`` from the record it refers to, or with nulls if that record is missing.

    ``records`` is scanned several times, so prune its columns and persist it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    others = records.where(~is_revisit)
    ref_ids = revisits.select(col("refers_to").alias("record_id")).distinct()
    originals = others.join(ref_ids, "record_id", "left_semi").select(
        col("record_id").alias("refers_to"), *shared_cols
    )
    lookup = materialize(originals.dropDuplicates(["refers_to"]))
    return others.unionByName(
        join_lookup(revisits.drop(*shared_cols), lookup, ["refers_to"])
    )


def _build_record(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(col("id"))
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    block = concat(_build_header("HTTP/1.1 200 OK", http_headers), body)
    url = substring(col("url").cast("string"), 1, MAX_HEADER_BYTES // 8)
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": replace(
            replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("original")),
        PAGE_ID_FIELD: url_encode(col("id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    return concat(_build_header("WARC/1.1", warc_headers), block)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block with one line per non-null field."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_record_id(id_col: str) -> Column:
    """Build a deterministic UUID from the page id and payload hash, so a retried task writes the same archive."""
    digest = md5(concat_ws(":", col(id_col).cast("string"), "content"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archive to a hidden temporary file, then rename it. A retried task overwrites the result."""
    context, (fs, root) = TaskContext.get(), resolve_filesystem(folder)
    filename = f"part-{context.partitionId():05d}.warc.gz"
    temp_path = f"{root}/_attempt-{context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for record in (record for batch in batches for record in batch["record"]):
            archive.write(
                gzip.compress(record.as_py() + RECORD_END, _GZIP_LEVEL, mtime=0)
            )
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"name": [filename]})


def _scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each split's candidate records and their ``exits``: where each chain leaves the split's candidates."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = resolve_filesystem(split["archive"])
        with fs.open_input_file(path) as archive:
            candidates = list(find_candidates(archive, split["start"], split["stop"]))
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        tail_indices = _find_successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        chains = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([split | chains], _CANDIDATE_SCHEMA)


def _find_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in this split."""
    indices = np.searchsorted(offsets, successors)
    return np.where(
        np.append(offsets, -1)[indices] == successors, indices, np.arange(len(offsets))
    )


def _find_split_entry_offsets(candidates: DataFrame, rounds: int) -> DataFrame:
    """Return each ``offset`` at which the record chain from the start of an ``archive`` enters a split."""
    reachable = candidates.where("start = 0").select(
        "archive", col("start").alias("offset")
    )
    exits = candidates.select(
        "archive", explode(array_distinct("exits")).alias("offset")
    )
    pointers = candidates.select(
        "archive", inline(arrays_zip("offsets", "exits")).alias("offset", "target")
    )
    pointers = pointers.join(exits.union(reachable), ["archive", "offset"], "left_semi")
    for _ in range(rounds):
        pointers = materialize(pointers)
        targets = reachable.join(pointers, ["archive", "offset"]).select(
            "archive", "target"
        )
        reachable = materialize(reachable.union(targets))
        next_hops = pointers.toDF("archive", "via", "target")
        pointers = (
            pointers.toDF("archive", "offset", "via")
            .join(next_hops, ["archive", "via"])
            .drop("via")
        )
    return reachable


def _read_splits(
    batches: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        offsets = np.array(split["offsets"], np.int64)
        successors = np.array(split["successors"], np.int64)
        pointers = _find_successor_indices(offsets, successors)
        reachable = offsets == split["offset"]
        for _ in range(len(offsets).bit_length()):
            reachable[pointers[reachable]] = True
            pointers = pointers[pointers]
        records, offset = _read_record_chain(
            split["archive"], split["offset"], successors[reachable].tolist()
        )
        if strict and offset < split["stop"]:
            raise ValueError(
                f"{split['archive']} has no whole WARC record at byte {offset}."
            )
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_record_chain(
    archive_uri: str, start: int, end_offsets: list[int]
) -> tuple[list[dict], int]:
    """Read consecutive records from ``start`` that end at ``end_offsets``, stopping at the first invalid one.

    Returns the records and the offset just past the last of them.
    """
    fs, path = resolve_filesystem(archive_uri)
    with fs.open_input_file(path) as archive:
        data = archive.read_at(
            min(max(end_offsets, default=start), archive.size()) - start, start
        )
    records, offset = [], start
    for end in end_offsets:
        parsed = parse_record(data[offset - start : end - start])
        if parsed is None:
            break
        records.append(
            {
                "archive": archive_uri,
                "offset": offset,
                "headers": parsed[0],
                "payload": parsed[1],
            }
        )
        offset = end
    return records, offset
