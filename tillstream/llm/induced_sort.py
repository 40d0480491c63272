"""External-memory suffix array and LCP array construction by induced sorting (SA-IS).

A suffix is *S-type* if it sorts before the suffix one position later, otherwise *L-type*. An *LMS* (leftmost S-type)
suffix, called a valley in method and attribute names, is an S-type suffix preceded by an L-type one. Once the LMS
suffixes are sorted, an ascending pass induces the order of the L-type suffixes and a descending pass that of the
S-type ones. The LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced string of ranks
(Nong, Zhang and Chan, 2009). The passes run on disk-backed priority queues and induce longest common prefix (LCP)
lengths along with the order (Bingmann, Fischer and Osipov, 2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from tillstream.llm.spill import ScratchSpace

_UNKNOWN = -1

Seeds = Iterable[tuple[np.ndarray, np.ndarray | None]]


def sort_suffixes(
    text: np.ndarray, scratch: ScratchSpace, alphabet_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next one in sorted order.

    Each pass processes many suffixes per step, except in runs of a single symbol, which take one step per repetition.
    """
    if not len(text):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    level = _RecursionLevel(text, alphabet_size, scratch)
    ranks, num_distinct = level.name_valleys()
    if num_distinct < len(ranks):
        order, reduced_lcps = sort_suffixes(ranks, scratch, num_distinct)
    else:
        order = scratch.zeros(len(ranks), level.index)
        reduced_lcps = scratch.zeros(len(ranks), level.index)
        for block in scratch.blocks(len(ranks)):
            order[ranks[block]] = np.arange(block.start, block.stop)
    del ranks
    queue = level.induce(level.sorted_valleys(order, reduced_lcps), with_prefixes=True)
    return queue.suffixes[::-1], queue.prefixes[::-1]


class SuffixQueue:
    """A disk-backed priority queue of (suffix, LCP) entries, FIFO within each priority.

    Bucket sizes are known up front, so each priority appends to its own region of the file and entries are
    popped in file order. Once the queue is drained, the file holds the sorted output.
    """

    def __init__(self, sizes: np.ndarray, scratch: ScratchSpace, with_prefixes: bool):
        self._block = scratch.block
        self._tails = scratch.zeros(len(sizes), sizes.dtype)
        total = 0
        for block in scratch.blocks(len(sizes)):
            ends = total + np.cumsum(sizes[block])
            self._tails[block], total = ends - sizes[block], int(ends[-1])
        self._filled = scratch.zeros(total, bool)
        self.suffixes = scratch.zeros(total, sizes.dtype)
        self.prefixes = scratch.zeros(total, sizes.dtype) if with_prefixes else None

    def push(
        self, priorities: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray | None
    ) -> None:
        """Enqueue entries, which must already be sorted by priority."""
        indices = np.arange(len(priorities))
        run_starts = indices.copy()
        run_starts[1:] *= priorities[1:] != priorities[:-1]
        slots = self._tails[priorities] + (indices - np.maximum.accumulate(run_starts))
        self._tails[priorities] = slots + 1
        self._filled[slots] = True
        self.suffixes[slots] = suffixes
        if lcps is not None:
            self.prefixes[slots] = lcps

    def drain(self) -> Iterator[slice]:
        """Pop all entries in batches. A batch ends before the first slot that a later push will fill."""
        head, size = 0, 0
        while head < len(self._filled):
            lookahead = self._filled[head : head + min(4 * size + 4096, self._block)]
            size = int(lookahead.argmin()) or len(lookahead)
            yield slice(head, head + size)
            head += size


class _LcpInducer:
    """Computes the LCP of each induced suffix with the previous one induced into the same bucket.

    This is one plus the minimum LCP in the range between their two source entries. Among entries popped in earlier
    batches, only the suffix minima can be that range minimum, so only those are retained.
    """

    def __init__(self, last_sources: np.ndarray):
        self._after_last_source = last_sources
        self._places = np.empty(0, np.int64)
        self._minima = np.empty(0, last_sources.dtype)

    def induce(
        self,
        batch: slice,
        lcps: np.ndarray,
        sources: np.ndarray,
        priorities: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced by the entries at ``sources`` in the popped ``batch``."""
        num_retained = len(self._minima)
        values = np.concatenate([self._minima, lcps])
        queue_starts = self._after_last_source[priorities]
        self._after_last_source[priorities] = sources + (batch.start + 1)
        stops = sources + (num_retained + 1)
        starts = np.searchsorted(self._places, queue_starts)
        is_known = queue_starts > 0
        same_bucket = priorities[1:] == priorities[:-1]
        np.copyto(starts[1:], stops[:-1], where=same_bucket)
        is_known[1:] |= same_bucket

        is_minimum = np.ones(len(values), bool)
        is_minimum[:-1] = values[:-1] < np.minimum.accumulate(values[:0:-1])[::-1]
        self._places = np.concatenate(
            [self._places, np.arange(batch.start, batch.stop)]
        )[is_minimum]
        self._minima = values[is_minimum]
        return np.where(is_known, _range_minima(values, starts, stops) + 1, _UNKNOWN)


class _RecursionLevel:
    """One level of the SA-IS recursion. A position's bucket key is twice its symbol, plus one if it is S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, scratch: ScratchSpace):
        self._text, self._scratch = text, scratch
        self.index = np.int32 if len(text) < 2**30 else np.int64
        self._keys = self._classify(np.uint16 if alphabet_size <= 2**15 else self.index)
        self._sizes = scratch.zeros(2 * alphabet_size, self.index)
        self._large_or_valley_sizes = scratch.zeros(2 * alphabet_size, self.index)
        # The end of the text is a sentinel that terminates the last LMS substring.
        self._valleys = scratch.concatenate(
            self._count_keys_and_find_valleys(), self.index
        )

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        scratch, lms = self._scratch, self._valleys[:-1]
        reduced = scratch.zeros(len(lms), self.index)
        lms_index = scratch.zeros(len(self._text) // 2 + 1, self.index)
        for block in scratch.blocks(len(lms)):
            lms_index[lms[block] // 2] = np.arange(block.start, block.stop)
        unsorted_seeds = ((lms[block], None) for block in scratch.blocks(len(lms)))
        by_substring = self.induce(unsorted_seeds, with_prefixes=False).suffixes
        num_distinct, prev_start, prev_length = 0, 0, 0
        for block in scratch.blocks(len(by_substring)):
            starts = by_substring[::-1][block]
            starts = starts[self._is_valley(starts)]
            if len(starts):
                indices = lms_index[starts // 2]
                lengths = self._valleys[indices + 1] - starts + 1
                matches_prev = (
                    self._common_prefixes(
                        starts, np.append(prev_start, starts[:-1]), lengths
                    )
                    == lengths
                )
                ranks = num_distinct + np.cumsum(
                    ~matches_prev | (lengths != np.append(prev_length, lengths[:-1]))
                )
                reduced[indices] = ranks - 1
                num_distinct = int(ranks[-1])
                prev_start = starts[-1]
                prev_length = lengths[-1]
        return reduced, num_distinct

    def sorted_valleys(self, order: np.ndarray, reduced_lcps: np.ndarray) -> Seeds:
        """Yield the LMS positions in ``order``, with LCPs converted from LMS substring counts to symbol counts."""
        lms = self._valleys
        yield lms[order[:1]], np.full(len(order[:1]), _UNKNOWN)
        for block in self._scratch.blocks(len(order) - 1):
            prev = order[block]
            current = order[1:][block]
            num_shared = reduced_lcps[block]
            starts = lms[current]
            mismatch_starts = lms[current + num_shared]
            lcps = (
                mismatch_starts
                - starts
                + self._common_prefixes(mismatch_starts, lms[prev + num_shared])
            )
            yield starts, np.where(lcps > 0, lcps, _UNKNOWN)

    def induce(self, lms_seeds: Seeds, with_prefixes: bool) -> SuffixQueue:
        """Induce-sort all suffixes in descending order. The sort is only partial if ``lms_seeds`` is unsorted."""
        # Seed the last suffix, since nothing induces it. It is the smallest L-type suffix in its bucket.
        seeds = chain(
            [(np.array([len(self._text) - 1]), np.array([_UNKNOWN]))], lms_seeds
        )
        # Only the generator references the first queue, so its files are freed once the second one is seeded.
        l_type = self._large_in_reverse(
            self._sweep(
                self._large_or_valley_sizes, seeds, with_prefixes, descending=False
            )
        )
        return self._sweep(self._sizes[::-1], l_type, with_prefixes, descending=True)

    def _sweep(
        self, sizes: np.ndarray, seeds: Seeds, with_prefixes: bool, descending: bool
    ) -> SuffixQueue:
        """Pop each suffix and push its predecessor in the text if that is L-type (ascending) or S-type (descending)."""

        def sort_by_priority(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            priorities = len(sizes) - 1 - keys if descending else keys
            order = priorities.argsort(kind="stable")
            return order, priorities[order].astype(np.int64)

        queue = SuffixQueue(sizes, self._scratch, with_prefixes)
        for suffixes, lcps in seeds:
            order, priorities = sort_by_priority(self._keys[suffixes])
            queue.push(
                priorities, suffixes[order], lcps[order] if with_prefixes else None
            )
        inducer = (
            _LcpInducer(self._scratch.zeros(len(sizes), self.index))
            if with_prefixes
            else None
        )
        for batch in queue.drain():
            predecessors = queue.suffixes[batch] - np.int64(1)
            keys = self._keys[predecessors]
            (sources,) = ((keys & 1 == descending) & (predecessors >= 0)).nonzero()
            order, priorities = sort_by_priority(keys[sources])
            sources = sources[order]
            lcps = inducer and inducer.induce(
                batch, self._complete_prefixes(queue, batch), sources, priorities
            )
            queue.push(priorities, predecessors[sources], lcps)
        return queue

    def _complete_prefixes(self, queue: SuffixQueue, batch: slice) -> np.ndarray:
        """Fill in missing LCPs. A bucket's first entry has no induced LCP; it shares at most a run of one symbol."""
        queue.prefixes[0] = 0
        missing = batch.start + (queue.prefixes[batch] == _UNKNOWN).nonzero()[0]
        if len(missing):
            queue.prefixes[missing] = self._common_prefixes(
                queue.suffixes[missing], queue.suffixes[missing - 1]
            )
        return queue.prefixes[batch]

    def _large_in_reverse(self, ascending_queue: SuffixQueue) -> Seeds:
        prev_key, prev_lcp = -1, 0
        for block in self._scratch.blocks(len(ascending_queue.suffixes)):
            suffixes = ascending_queue.suffixes[::-1][block]
            keys = self._keys[suffixes].astype(np.int64)
            is_l_type, lcps = keys & 1 == 0, None
            if ascending_queue.prefixes is not None:
                block_lcps = ascending_queue.prefixes[::-1][block]
                same_bucket = keys == np.append(prev_key, keys[:-1])
                lcps = np.where(
                    same_bucket, np.append(prev_lcp, block_lcps[:-1]), _UNKNOWN
                )[is_l_type]
                prev_key, prev_lcp = keys[-1], block_lcps[-1]
            yield suffixes[is_l_type], lcps

    def _classify(self, dtype: np.typing.DTypeLike) -> np.ndarray:
        keys = self._scratch.zeros(len(self._text), dtype)
        next_symbol, next_is_s_type = -1, False
        for block in self._scratch.blocks(len(keys)):
            symbols = self._text[::-1][block].astype(np.int64)
            diffs = np.diff(symbols, prepend=next_symbol)
            last_change = np.maximum.accumulate(
                np.arange(1, len(diffs) + 1) * (diffs != 0)
            )
            is_s_type = np.append(next_is_s_type, diffs < 0)[last_change]
            keys[::-1][block] = 2 * symbols + is_s_type
            next_symbol = symbols[-1]
            next_is_s_type = is_s_type[-1]
        return keys

    def _count_keys_and_find_valleys(self) -> Iterator[np.ndarray]:
        one = self.index(1)
        for block in self._scratch.blocks(len(self._text)):
            keys = self._keys[block]
            positions = np.arange(block.start, block.stop)
            is_lms = self._is_valley(positions)
            np.add.at(self._sizes, keys, one)
            np.add.at(self._large_or_valley_sizes, keys[is_lms | (keys & 1 == 0)], one)
            yield positions[is_lms]
        yield np.array([len(self._text)])

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (self._keys[positions] & 1 > self._keys[positions - 1] & 1) & (
            positions > 0
        )

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | None = None
    ) -> np.ndarray:
        max_lengths = len(self._text) - np.maximum(left, right)
        max_lengths = max_lengths if limits is None else np.minimum(max_lengths, limits)
        lengths, (active,), depth = (
            np.zeros(len(left), self.index),
            max_lengths.nonzero(),
            0,
        )
        while len(active):
            active = active[
                self._text[left[active] + depth] == self._text[right[active] + depth]
            ]
            depth += 1
            lengths[active] = depth
            active = active[max_lengths[active] > depth]
        return lengths


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    row_offsets = levels * len(values)
    flat = table.ravel()
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + stops - (1 << levels)]
    )
