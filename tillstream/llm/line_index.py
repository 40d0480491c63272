"""A sharded index of each line's document frequency, using a few bytes per distinct line.

Each shard holds a minimal perfect hash over its line hashes and two arrays in slot order: fingerprints and counts.
The lines themselves are not stored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from tillstream.frames import materialize
from tillstream.llm.batches import (
    lengths_to_offsets,
    group_starts,
    resolve_filesystem,
    map_texts,
    limit_arrow_batch_size,
)
from tillstream.llm.documents import row_key, text_bytes, unique_column_name
from tillstream.llm.perfect_hash import NOT_FOUND, PerfectHash
from tillstream.operators.skew import join_lookup

# Per-task memory budget for the index.
MAX_RESIDENT_BYTES = 128 << 20

_HASHES_TYPE = "array<struct<high: long, low: long>>"
_SHARD_SCHEMA = "shard long, level_bits array<long>, bitmap binary, fingerprints binary, counts binary"
_ENTRY_OVERHEAD_BYTES = 6


@dataclass(frozen=True)
class LineIndex:
    """An index of ``lines`` distinct lines with a count of at least ``min_count``, sharded under ``path``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Counts are exact for the indexed corpus.
    An unseen line returns 0, with a false positive rate of 1 in 65,536. Lines below ``min_count`` also return 0; to
    prevent false positives for them, a pruned index uses 64-bit fingerprints instead of 16-bit ones.
    """

    path: str
    shards: int
    lines: int
    min_count: int = 1

    @property
    def fingerprint_type(self) -> np.dtype:
        """The integer dtype of a fingerprint."""
        return np.dtype("<u8" if self.min_count > 1 else "<u2")

    @property
    def size(self) -> int:
        """The estimated in-memory size of all shards, in bytes."""
        return self.lines * (self.fingerprint_type.itemsize + _ENTRY_OVERHEAD_BYTES)


def build_line_index(
    docs: DataFrame,
    path: str,
    text_col: str = "text",
    *,
    shard_lines: int = 500_000,
    needed_from: int = 1,
    resident_bytes: int = MAX_RESIDENT_BYTES,
) -> LineIndex:
    """Count the rows of ``docs`` that contain each line, and write the index to the new directory ``path``.

    If the full index would exceed ``resident_bytes``, lines with a count below ``needed_from`` are pruned.
    Most lines are rare, so pruning lets the index of a far larger corpus fit in task memory.
    """
    limit_arrow_batch_size(docs.sparkSession)
    hashes = docs.select(
        inline(map_texts(_distinct_hashes, text_bytes(text_col), _HASHES_TYPE))
    )
    counts = materialize(hashes.groupBy("high", "low").count())

    def plan_index(min_count: int) -> LineIndex:
        num_lines = counts.filter(col("count") >= min_count).count()
        return LineIndex(
            path, max(1, ceil(num_lines / shard_lines)), num_lines, min_count
        )

    if (index := plan_index(1)).size > resident_bytes:
        index = plan_index(needed_from)
    sharded = counts.filter(col("count") >= index.min_count).withColumn(
        "shard", _shard(index)
    )
    shards = sharded.groupBy("shard").applyInArrow(
        lambda rows: _build_shard(rows, index.fingerprint_type), _SHARD_SCHEMA
    )
    shards.write.partitionBy("shard").parquet(path)
    return index


def with_line_counts(
    docs: DataFrame,
    index: LineIndex,
    out_col: str,
    id_col: str,
    text_col: str,
    resident_bytes: int = MAX_RESIDENT_BYTES,
) -> DataFrame:
    """Add an array column ``out_col`` with the document frequency of each line of the text.

    If the index fits in ``resident_bytes``, every task loads it and no shuffle is needed. Otherwise the hashes
    are sorted by shard, so that a task loads one shard at a time, and the counts are joined back.
    """
    if index.size <= resident_bytes:
        reader = _LazyShardReader(index, keep_all=True)
        return docs.withColumn(
            out_col,
            map_texts(reader.counts_of_texts, text_bytes(text_col), "array<long>"),
        )

    reader, key_col = _LazyShardReader(index, keep_all=False), unique_column_name(
        docs, "row_key"
    )
    docs = docs.withColumn(key_col, row_key(id_col, text_col))
    hashes = docs.select(
        key_col, posexplode(map_texts(_all_hashes, text_bytes(text_col), _HASHES_TYPE))
    )
    # Include the row key in the range partitioning to avoid skew from very frequent lines.
    probes = (
        hashes.select(key_col, "pos", "col.*")
        .withColumn("shard", _shard(index))
        .orderBy("shard", "high", key_col)
    )
    count = arrow_udf(lambda high, low: pa.array(reader.counts(high, low)), "long")(
        "high", "low"
    )
    line_counts = probes.select(
        key_col, struct("pos", count.alias("count")).alias("answer")
    )
    per_doc = line_counts.groupBy(key_col).agg(
        sort_array(collect_set("answer"))["count"].alias(out_col)
    )
    return join_lookup(docs, materialize(per_doc), [key_col], "inner").drop(key_col)


class _LazyShardReader:
    """Loads index shards from shared storage on demand."""

    def __init__(self, index: LineIndex, keep_all: bool):
        self._index, self._keep_all = index, keep_all
        self._loaded: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]] = {}

    def counts_of_texts(self, texts: pa.Array) -> pa.Array:
        """Return a list of per-line document frequencies for each text."""
        hashes = _all_hashes(texts)
        return pa.ListArray.from_arrays(
            hashes.offsets, self.counts(*hashes.values.flatten())
        )

    def counts(self, high: pa.Array, low: pa.Array) -> np.ndarray:
        """Look up the document frequency of each line hash."""
        shard_ids = low.to_numpy() % self._index.shards
        high, low = _as_uint64(high), _as_uint64(low)
        order = shard_ids.argsort(kind="stable")
        result = np.zeros(len(low), np.int64)
        for start, stop in pairwise([*group_starts(shard_ids[order]), len(order)]):
            rows = order[start:stop]
            perfect_hash, fingerprints, counts = self._shard(int(shard_ids[rows[0]]))
            slots = perfect_hash.slots(high[rows], low[rows])
            rows = rows[slots != NOT_FOUND]
            slots = slots[slots != NOT_FOUND]
            result[rows] = counts[slots] * (
                fingerprints[slots] == high[rows].astype(fingerprints.dtype)
            )
        return result

    def _shard(self, shard_id: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
        if shard_id not in self._loaded:
            if not self._keep_all:
                self._loaded.clear()
            self._loaded[shard_id] = _read_shard(self._index, shard_id)
        return self._loaded[shard_id]


def _shard(index: LineIndex) -> Column:
    return pmod("low", lit(index.shards))


def _build_shard(rows: pa.Table, fingerprint_type: np.dtype) -> pa.Table:
    high = _as_uint64(rows["high"])
    low = _as_uint64(rows["low"])
    perfect_hash = PerfectHash.build(high, low)
    slot_order = perfect_hash.slots(high, low).argsort()
    count_type = np.min_scalar_type(pc.max(rows["count"]).as_py()).newbyteorder("<")
    shard = {
        "shard": rows["shard"][0].as_py(),
        "level_bits": perfect_hash.level_bits,
        "bitmap": perfect_hash.bitmap.tobytes(),
        "fingerprints": high[slot_order].astype(fingerprint_type).tobytes(),
        "counts": rows["count"].to_numpy()[slot_order].astype(count_type).tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _read_shard(
    index: LineIndex, shard_id: int
) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    fs, root = resolve_filesystem(index.path)
    index_info, shard_info = fs.get_file_info([root, f"{root}/shard={shard_id}"])
    if index_info.type == FileType.Directory and shard_info.type == FileType.NotFound:
        empty = np.empty(0, np.uint64)
        return PerfectHash([], empty), empty, empty
    (shard,) = pq.read_table(
        shard_info.path, filesystem=fs, partitioning=None
    ).to_pylist()
    fingerprints = np.frombuffer(shard["fingerprints"], index.fingerprint_type)
    counts = np.frombuffer(
        shard["counts"], f"<u{len(shard['counts']) // len(fingerprints)}"
    )
    return (
        PerfectHash(shard["level_bits"], np.frombuffer(shard["bitmap"], "<u8")),
        fingerprints,
        counts,
    )


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _line_digests(text: bytes) -> Iterable[bytes]:
    return map(xxh3_128_digest, map(bytes.strip, BytesIO(text.lower() + b"\n")))


def _all_hashes(texts: pa.Array) -> pa.Array:
    return _hash_lists(map(_line_digests, texts.to_numpy(zero_copy_only=False)))


def _distinct_hashes(texts: pa.Array) -> pa.Array:
    return _hash_lists(
        set(_line_digests(text)) for text in texts.to_numpy(zero_copy_only=False)
    )


def _hash_lists(digests_by_text: Iterable[Iterable[bytes]]) -> pa.Array:
    buffers = [np.fromiter(digests, "S16").tobytes() for digests in digests_by_text]
    high, low = np.frombuffer(b"".join(buffers), "<i8").reshape(-1, 2).T
    offsets = pa.array(
        lengths_to_offsets([len(buffer) // 16 for buffer in buffers]), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.record_batch({"high": high, "low": low}).to_struct_array()
    )
