"""Split documents into short passages so that identical byte windows fall in passages with the same anchor.

A *window* is a fixed-length byte range within a document. Its *anchor* is its minimiser: the smallest hash among its
k-grams, where k is about half the window size. Adjacent windows usually share an anchor and form one *passage*.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillstream.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    pack,
    expand_ranges,
    mix64,
    unpack,
)

# ``first`` is the block offset of the passage's first window; ``windows`` is its window count.
PASSAGE_DTYPE = np.dtype(
    [
        ("anchor", np.uint64),
        ("doc", np.int64),
        ("first", np.int32),
        ("windows", np.uint8),
    ]
)

_MAX_WINDOWS = 127
_STEP = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class DocumentBlock:
    """The documents processed together by one task, concatenated in an order that is deterministic across reruns."""

    def __init__(self, docs: pa.Table, window_size: int):
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        self.window = window_size
        self.number = docs["block"][0].as_py()
        self.ids = docs["id"]
        self.data = unpack(docs["text"], np.uint8)
        self.bounds = lengths_to_offsets(byte_lengths(docs["text"]))

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def passages(self) -> np.ndarray:
        """Return passages that cover every window exactly once, ordered by document."""
        starts, anchors = self._anchor_changes()
        run_lengths = np.diff(starts, append=len(self.data) - self.window + 1)
        passages_per_run = -(-run_lengths // _MAX_WINDOWS) * (anchors != 0)
        offsets_in_run = (
            expand_ranges(np.zeros_like(passages_per_run), passages_per_run)
            * _MAX_WINDOWS
        )
        passages = np.empty(len(offsets_in_run), PASSAGE_DTYPE)
        passages["anchor"] = mix64(anchors).repeat(passages_per_run)
        passages["first"] = starts.repeat(passages_per_run) + offsets_in_run
        passages["windows"] = np.minimum(
            run_lengths.repeat(passages_per_run) - offsets_in_run, _MAX_WINDOWS
        )
        passages_per_doc = np.diff(np.searchsorted(passages["first"], self.bounds))
        passages["doc"] = (
            self.ids.fill_null(np.iinfo(np.int64).max)
            .to_numpy()
            .repeat(passages_per_doc)
        )
        return passages

    def contents(self, passages: np.ndarray) -> pa.Array:
        """Return the bytes of each passage."""
        sizes = passage_sizes(passages, self.window)
        return pack(
            self.data[expand_ranges(passages["first"], sizes)],
            lengths_to_offsets(sizes),
        )

    def single_windows(self, passages: np.ndarray) -> np.ndarray:
        """Explode ``passages`` into one passage per window, each anchored by a hash of the full window."""
        exploded = passages.repeat(passages["windows"])
        starts = expand_ranges(passages["first"], passages["windows"])
        anchors = np.zeros(len(exploded), np.uint64)
        for offset in range(self.window):
            anchors = anchors * _HASH_MULTIPLIER + self.data[starts + offset]
        exploded["anchor"], exploded["first"], exploded["windows"] = (
            mix64(anchors),
            starts,
            1,
        )
        return exploded

    def _anchor_changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets where the anchor changes, and the new anchors. Anchor 0 means no valid window."""
        sizes = np.diff(self.bounds)
        windows = np.maximum(sizes - self.window + 1, 0)
        is_window = np.tile([True, False], len(sizes)).repeat(
            np.column_stack([windows, sizes - windows]).ravel()
        )
        run_starts = [np.empty(0, np.int64)]
        run_anchors = [np.empty(0, np.uint64)]
        prev_anchor = np.uint64(0)
        for start in range(0, len(self.data) - self.window + 1, _STEP):
            anchors = _compute_minimizers(
                self.data[start : start + _STEP + self.window - 1], self.window
            )
            anchors[~is_window[start : start + len(anchors)]] = 0
            changes = np.flatnonzero(anchors != np.append(prev_anchor, anchors[:-1]))
            run_starts.append(start + changes)
            run_anchors.append(anchors[changes])
            prev_anchor = anchors[-1]
        return np.concatenate(run_starts), np.concatenate(run_anchors)


def passage_sizes(passages: np.ndarray, window_size: int) -> np.ndarray:
    """Return the size of each passage in bytes."""
    return passages["windows"].astype(np.int64) + (window_size - 1)


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    kgram_size = min(window_size, max(8, window_size // 16 * 8))
    word_size = min(kgram_size, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) - word_size + 1, "<u8", padded, strides=1) & np.uint64(
        256**word_size - 1
    )
    hashes = (
        _sliding_reduce(words, word_size, kgram_size, _combine_hashes)
        * _HASH_MULTIPLIER
    )
    hashes |= 1
    return _sliding_reduce(hashes, 1, window_size - kgram_size + 1, np.minimum)


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed += right
    return mixed
