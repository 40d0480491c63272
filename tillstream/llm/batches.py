"""Array helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        """Dictionary-encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_nonempty = (byte_lengths(encoded.dictionary) > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MiB, unless a limit is already configured.

    Spark's default suits narrow rows. With full documents it uses hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], texts: Column, return_type: str
) -> Column:
    """Apply ``func`` to non-null ``texts`` in slices of about 1 MiB to limit memory usage."""

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in byte_slices(batch)]
        )

    return arrow_udf(apply_to_slices, return_type)(texts)


def byte_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about 1 MiB each. A larger value gets its own slice."""
    offsets = lengths_to_offsets(byte_lengths(values))
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches already sorted by ``key`` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each non-null string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges defined by ``starts`` and ``lengths`` into a flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def pack(items: np.ndarray, item_offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``items`` into one binary value per pair of adjacent ``item_offsets``."""
    byte_offsets = pa.array(
        np.asarray(item_offsets, np.int64) * items.itemsize, pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(items).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(item_offsets) - 1, buffers)


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Unpack binary ``values`` into a flat array of ``dtype``."""
    if not len(values):
        return np.empty(0, dtype)
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark ``path`` to an Arrow filesystem and path for use within a task."""
    if path.startswith("/"):
        path = f"file:{path}"
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://"), safe="/:@="))
