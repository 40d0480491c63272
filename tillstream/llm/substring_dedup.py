"""Substring deduplication: use suffix arrays to remove text that already occurs in an earlier document.

A corpus-wide suffix array cannot be shared across tasks, so the corpus is sharded in a way that preserves all matches:

1. Each block of documents is split into passages (see :mod:`tillstream.llm.passages`) and emits their anchors.
2. Anchors are counted. A passage whose anchor occurs in only one document cannot match and is filtered out.
3. The remaining passages are deduplicated and sharded by anchor. Passages with a very frequent anchor are
   distributed as individual windows instead, so that repeated boilerplate does not skew a single shard.
4. Each shard is suffix-sorted on disk (see :mod:`tillstream.llm.induced_sort`). Adjacent suffixes with a long enough
   common prefix are duplicate windows, and all except those in the earliest document are emitted as matches.
5. Each block removes the bytes covered by its matched windows.

The texts are shuffled once, into blocks; steps 1, 3 and 5 reuse that shuffle output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tillstream.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    group_starts,
    pack,
    expand_ranges,
    unpack,
    rebatch_by_key,
)
from tillstream.llm.documents import text_bytes
from tillstream.llm.induced_sort import sort_suffixes
from tillstream.llm.passages import DocumentBlock, passage_sizes
from tillstream.llm.spill import ScratchSpace, memory_map_file, open_spill_file
from tillstream.session import get_parallelism

_UNIQUE, _SHARED, _FREQUENT = range(3)
_REPEATED = -1
_PASSAGE_BATCH_SIZE = 1 << 17
_BLOCKS_PER_TASK = 32
_BLOCKS_PER_ANCHOR_BIN = 4

# Shuffle record for a passage. The bin replaces the upper 32 bits of the anchor.
_PASSAGE_DTYPE = np.dtype(
    [
        ("anchor", np.uint32),
        ("doc", np.int64),
        ("first", np.int32),
        ("windows", np.uint8),
    ]
)
_BLOCK_PASSAGE_DTYPE = np.dtype([("block", np.int32), ("passage", _PASSAGE_DTYPE)])
# Windows in a block that are either repeated or inherit the status of the identical windows at offset ``like``.
_MATCH_DTYPE = np.dtype(
    [("first", np.int32), ("windows", np.uint8), ("like", np.int32)]
)


def remove_repeated_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    frequent_anchor: int = 8192,
    scratch: ScratchSpace = ScratchSpace(),
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Return one row per document: its integer id, ``n_bytes``, the maximal removed ``spans`` (byte offsets
    ``start`` and ``stop``) and the remaining bytes as ``kept``, which may contain partial multi-byte characters.
    Substrings are matched against the original input and never span documents. Other settings only affect performance.

    Null text is treated as empty. Null ids sort last. Rows with the same id are not deduplicated against each other.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    spark = docs.sparkSession
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    total_bytes = texts.agg(F.sum(length("text") + 32)).first()[0] or 0
    num_blocks = max(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / block_bytes)
    )
    num_tasks = max(
        min(get_parallelism(spark), num_blocks), ceil(num_blocks / _BLOCKS_PER_TASK)
    )
    search = _RepeatedSubstringSearch(min_bytes, num_blocks, frequent_anchor, scratch)

    bucketed = texts.withColumn(
        "block", pmod(xxhash64("id", "text"), num_blocks).cast("int")
    )
    blocks = bucketed.repartition(num_tasks, "block").groupBy("block")
    anchors = blocks.applyInArrow(
        lambda rows: search.list_anchors(rows), _ANCHOR_SCHEMA
    )
    statuses = anchors.groupBy("bin").applyInArrow(
        lambda rows: search.count_anchors(rows), _ANCHOR_STATUS_SCHEMA
    )
    with_statuses = blocks.cogroup(
        statuses.repartition(num_tasks, "home").groupBy("home")
    )
    passages = with_statuses.applyInArrow(
        lambda rows, status_rows: search.send_passages(rows, status_rows),
        _PASSAGE_SCHEMA,
    )
    # Assign bins round-robin to balance the sizes of the shards and their spill files.
    shards = passages.repartitionById(
        num_tasks, pmod("bin", lit(num_tasks))
    ).sortWithinPartitions("bin")
    matches = shards.mapInArrow(
        lambda batches: search.search_shard(batches), "home int, findings binary"
    )
    with_matches = blocks.cogroup(
        matches.repartition(num_tasks, "home").groupBy("home")
    )
    result = with_matches.applyInArrow(
        lambda rows, match_rows: search.cut(rows, match_rows), _RESULT_SCHEMA
    )
    return result.withColumnRenamed("id", id_col)


# ``home`` is the id of a row's source block, used to route results back to that block.
_ANCHOR_SCHEMA = "bin int, home int, anchors binary, uses binary"
_ANCHOR_STATUS_SCHEMA = "bin int, home int, verdicts binary"
_PASSAGE_SCHEMA = "bin int, home int, items binary, contents binary"
_RESULT_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
)


@dataclass(frozen=True)
class _RepeatedSubstringSearch:
    """Executor-side implementation of the five steps in the module docstring."""

    window: int
    bins: int
    frequent_anchor: int
    scratch: ScratchSpace

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        """Return a block's distinct anchors in ascending order, truncated to 32 bits within each bin."""
        block = DocumentBlock(docs, self.window)
        anchors, _, counts = _count_anchor_occurrences(block.passages())
        bins, bounds = _partition_anchors(
            anchors, ceil(self.bins / _BLOCKS_PER_ANCHOR_BIN)
        )
        counts = np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16)
        return _build_shuffle_table(
            bins,
            block.number,
            anchors=pack(anchors.astype(np.uint32), bounds),
            uses=pack(counts, bounds),
        )

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Classify a bin's anchors by frequency. Hash collisions merge counts, which only affects performance."""
        _, anchor_idx = np.unique(
            unpack(rows["anchors"], np.uint32), return_inverse=True
        )
        counts = np.bincount(anchor_idx, unpack(rows["uses"], np.uint16))
        statuses = np.select(
            [counts < 2, counts < self.frequent_anchor], [_UNIQUE, _SHARED], _FREQUENT
        ).astype(np.uint8)
        packed = pack(
            statuses[anchor_idx], lengths_to_offsets(byte_lengths(rows["uses"]) // 2)
        )
        return rows.select(["bin", "home"]).append_column("verdicts", packed)

    def send_passages(self, docs: pa.Table, status_rows: pa.Table) -> pa.Table:
        """Group a block's candidate passages by bin. Matches found within the block are emitted in a negative bin."""
        block = DocumentBlock(docs, self.window)
        passages = block.passages()
        _, anchor_idx = np.unique(passages["anchor"], return_inverse=True)
        statuses = unpack(status_rows.sort_by("bin")["verdicts"], np.uint8)[anchor_idx]
        passages = passages[statuses != _UNIQUE]
        is_frequent = statuses[statuses != _UNIQUE] == _FREQUENT
        tables = []
        match_chunks = [np.empty(0, _MATCH_DTYPE)]
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE)
            is_first, duplicate_matches = _deduplicate_passages(block, passages[batch])
            windows = block.single_windows(
                passages[batch][is_first & is_frequent[batch]]
            )
            is_later, _ = _find_repeated_passages(windows, block.contents(windows))
            match_chunks += [
                duplicate_matches,
                _build_matches(windows["first"][is_later], 1),
            ]
            candidates = np.concatenate(
                [passages[batch][is_first & ~is_frequent[batch]], windows[~is_later]]
            )
            tables.append(self._by_bin(block, candidates))
        local_matches = np.concatenate(match_chunks)
        local_columns = {
            "items": pack(local_matches, [0, len(local_matches)]),
            "contents": pa.array([b""]),
        }
        tables.append(
            _build_shuffle_table([-1 - block.number], block.number, **local_columns)
        )
        return _apply_codec(
            pa.concat_tables(tables), zstandard.ZstdCompressor(level=1).compress
        )

    def search_shard(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Spill a shard's distinct passages to disk one bin at a time, then sort their suffixes to find matches."""
        with open_spill_file() as text_file, open_spill_file() as passage_file, open_spill_file() as offset_file:
            for rows in _iter_bins(batches):
                dtype = _MATCH_DTYPE if rows["bin"][0].as_py() < 0 else _PASSAGE_DTYPE
                items = unpack(rows["items"], dtype)
                block_ids = (
                    rows["home"]
                    .to_numpy()
                    .repeat(byte_lengths(rows["items"]) // dtype.itemsize)
                )
                if dtype == _MATCH_DTYPE:
                    yield _pack_matches_by_source(block_ids, items)
                    continue
                contents = pack(
                    unpack(rows["contents"], np.uint8),
                    lengths_to_offsets(passage_sizes(items, self.window)),
                )
                is_later, _ = _find_repeated_passages(items, contents)
                yield _pack_matches_by_source(
                    block_ids[is_later],
                    _build_matches(
                        items["first"][is_later], items["windows"][is_later]
                    ),
                )
                (earliest_idx,) = (~is_later).nonzero()
                _, anchor_idx, counts = _count_anchor_occurrences(items[earliest_idx])
                candidate_idx = earliest_idx[counts[anchor_idx] > 1]
                offset_file.write(
                    text_file.tell()
                    + lengths_to_offsets(
                        passage_sizes(items[candidate_idx], self.window)
                    )[:-1]
                )
                passage_file.write(
                    np.rec.fromarrays(
                        [block_ids[candidate_idx], items[candidate_idx]],
                        _BLOCK_PASSAGE_DTYPE,
                    ).tobytes()
                )
                text_file.write(unpack(contents.take(candidate_idx), np.uint8))
            shard = (
                memory_map_file(text_file, np.uint8),
                memory_map_file(offset_file, np.int64),
                memory_map_file(passage_file, _BLOCK_PASSAGE_DTYPE),
            )
        yield from self._repeated_windows(*shard)

    def cut(self, docs: pa.Table, match_rows: pa.Table) -> pa.Table:
        """Remove the bytes covered by repeated windows from a block's documents."""
        block = DocumentBlock(docs, self.window)
        starts, stops = _find_runs(
            _mark_repeated_windows(
                len(block.data), unpack(match_rows["findings"], _MATCH_DTYPE)
            )
        )
        stops = stops + (self.window - 1)
        rows = block.rows_at(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        edges = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(block.data)]]
        )
        keep_mask = (np.arange(len(edges) - 1) % 2 == 0).repeat(np.diff(edges))
        span_offsets = np.searchsorted(rows, np.arange(len(block.bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - block.bounds[rows], stops - block.bounds[rows]], ["start", "stop"]
        )
        return pa.table(
            {
                "id": block.ids,
                "n_bytes": np.diff(block.bounds),
                "spans": pa.ListArray.from_arrays(
                    pa.array(span_offsets, pa.int32()), spans
                ),
                "kept": pack(
                    block.data[keep_mask],
                    block.bounds - lengths_to_offsets(stops - starts)[span_offsets],
                ),
            }
        )

    def _by_bin(self, block: DocumentBlock, passages: np.ndarray) -> pa.Table:
        passages = passages[passages["anchor"].argsort()]
        bins, bounds = _partition_anchors(passages["anchor"], self.bins)
        content_bounds = lengths_to_offsets(passage_sizes(passages, self.window))[
            bounds
        ]
        contents = pack(unpack(block.contents(passages), np.uint8), content_bounds)
        return _build_shuffle_table(
            bins,
            block.number,
            items=pack(passages.astype(_PASSAGE_DTYPE), bounds),
            contents=contents,
        )

    def _repeated_windows(
        self, text: np.ndarray, offsets: np.ndarray, records: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield matches for the windows in ``text`` that also occur in an earlier document."""
        suffixes, lcp = sort_suffixes(text, self.scratch)
        passages = records["passage"]
        is_repeated = self.scratch.zeros(len(text), bool)
        start = 0
        while start < len(text):
            stop = min(start + self.scratch.block, len(text))
            while lcp[stop - 1] >= self.window:
                stop += 1
            equals_next = lcp[start:stop] >= self.window
            equals_previous = np.roll(equals_next, 1)
            has_match = equals_next | equals_previous
            groups = np.cumsum(~equals_previous[has_match])
            positions = suffixes[start:stop][has_match]
            passage_idx = np.searchsorted(offsets, positions, "right") - 1
            # Exclude suffixes that start too late in a passage: they only match by crossing into the next one.
            is_window = (
                positions - offsets[passage_idx] < passages["windows"][passage_idx]
            )
            is_later = _exceeds_group_min(
                groups[is_window], passages["doc"][passage_idx[is_window]]
            )
            is_repeated[positions[is_window][is_later]] = True
            start = stop
        for chunk in self.scratch.blocks(len(text)):
            starts, stops = (
                chunk.start + edge for edge in _find_runs(is_repeated[chunk])
            )
            passage_idx = np.searchsorted(offsets, starts, "right") - 1
            block_offsets = passages["first"][passage_idx] + (
                starts - offsets[passage_idx]
            )
            yield _pack_matches_by_source(
                records["block"][passage_idx],
                _build_matches(block_offsets, stops - starts),
            )


def _count_anchor_occurrences(
    passages: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct anchors, each passage's anchor index, and counts. An anchor's earliest document counts once."""
    anchors, anchor_idx = np.unique(passages["anchor"], return_inverse=True)
    is_later = _exceeds_group_min(anchor_idx, np.ascontiguousarray(passages["doc"]))
    return (
        anchors,
        anchor_idx,
        1 + np.bincount(anchor_idx[is_later], minlength=len(anchors)),
    )


def _partition_anchors(
    anchors: np.ndarray, num_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted anchors and return the non-empty bins and their boundary offsets."""
    bins = ((anchors >> 32) * num_bins) >> 32
    starts = group_starts(bins)
    return bins[starts], np.append(starts, len(anchors))


def _build_shuffle_table(
    bins: Iterable[int], home: int, **columns: pa.Array
) -> pa.Table:
    bins = np.asarray(bins, np.int32)
    return pa.table({"bin": bins, "home": np.full_like(bins, home), **columns})


def _pack_matches_by_source(
    block_ids: np.ndarray, matches: np.ndarray
) -> pa.RecordBatch:
    order = block_ids.argsort(kind="stable")
    starts = group_starts(block_ids[order])
    packed = pack(matches[order], np.append(starts, len(order)))
    return pa.record_batch({"home": block_ids[order][starts], "findings": packed})


def _iter_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    decompress = zstandard.ZstdDecompressor().decompress
    for rows in rebatch_by_key(batches, "bin"):
        for start, stop in pairwise([*group_starts(rows["bin"].to_numpy()), len(rows)]):
            yield _apply_codec(rows[start:stop], decompress)


def _apply_codec(rows: pa.Table, codec: Callable[[bytes], bytes]) -> pa.Table:
    """Compress or decompress passages. They are the largest shuffle, and Spark's default codec barely shrinks text."""
    columns = {
        name: pa.array(map(codec, rows[name].to_numpy()), pa.binary())
        for name in ("items", "contents")
    }
    return pa.table({"bin": rows["bin"], "home": rows["home"], **columns})


def _build_matches(
    starts: np.ndarray,
    num_windows: np.ndarray | int,
    ref_offsets: np.ndarray | int = _REPEATED,
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["first"], matches["windows"], matches["like"] = (
        starts,
        num_windows,
        ref_offsets,
    )
    return matches


def _deduplicate_passages(
    block: DocumentBlock, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate passages by content, returning a first-occurrence mask and match records for the duplicates."""
    is_later, codes = _find_repeated_passages(passages, block.contents(passages))
    is_first = ~_exceeds_group_min(codes, np.arange(len(codes)))
    ref_offsets = np.where(is_later, _REPEATED, passages["first"][is_first][codes])
    return (
        is_first,
        _build_matches(passages["first"], passages["windows"], ref_offsets)[~is_first],
    )


def _find_repeated_passages(
    passages: np.ndarray, contents: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of passages also in an earlier document, and content dictionary codes in first-seen order."""
    codes = contents.dictionary_encode().indices.to_numpy()
    return _exceeds_group_min(codes, np.ascontiguousarray(passages["doc"])), codes


def _exceeds_group_min(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_min = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, groups, values)
    return values > group_min[groups]


def _mark_repeated_windows(block_size: int, matches: np.ndarray) -> np.ndarray:
    """Return a mask of the block offsets where a repeated window starts."""
    is_repeated = np.zeros(block_size, bool)
    batches = [
        matches[start : start + _PASSAGE_BATCH_SIZE]
        for start in range(0, len(matches), _PASSAGE_BATCH_SIZE)
    ]
    for confirmed in (batch[batch["like"] == _REPEATED] for batch in batches):
        is_repeated[expand_ranges(confirmed["first"], confirmed["windows"])] = True
    for refs in (batch[batch["like"] != _REPEATED] for batch in batches):
        is_repeated[expand_ranges(refs["first"], refs["windows"])] = is_repeated[
            expand_ranges(refs["like"], refs["windows"])
        ]
    return is_repeated


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
