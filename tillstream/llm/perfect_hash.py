"""A minimal perfect hash over 128-bit keys, using about four bits per key (BBHash; Limasset et al., 2017).

Each level hashes its keys into a bitmap with about two bits per key. Keys without a collision set their bit; colliding
keys are rehashed at the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillstream.llm.batches import lengths_to_offsets, mix64

NOT_FOUND = -1


class PerfectHash:
    """Maps n distinct keys, each given as ``high`` and ``low`` uint64 halves, to slots 0 to n - 1."""

    def __init__(self, level_bits: Sequence[int], bitmap: np.ndarray):
        self.level_bits = list(level_bits)
        self.bitmap = bitmap
        self._bits_before = lengths_to_offsets(np.bitwise_count(bitmap)).astype(
            np.uint32
        )

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build a minimal perfect hash for the given distinct keys."""
        levels = []
        while len(low):
            size = 64 * (len(low) // 32 + 1)
            bits = _bit_position(high, low, len(levels), size).astype(np.int64)
            levels.append(np.bincount(bits, minlength=size) == 1)
            collided = ~levels[-1][bits]
            high, low = high[collided], low[collided]
        bitmap = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls([len(level) for level in levels], bitmap)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to NOT_FOUND or an arbitrary slot."""
        slots = np.full(len(low), NOT_FOUND)
        pending = np.arange(len(low))
        level_offset = 0
        for level, size in enumerate(self.level_bits):
            bits = level_offset + _bit_position(
                high[pending], low[pending], level, size
            )
            words = self.bitmap[bits >> 6]
            mask = np.uint64(1) << (bits & 63)
            is_set = words & mask != 0
            slots[pending[is_set]] = (
                self._bits_before[bits >> 6] + np.bitwise_count(words & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _bit_position(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return mix64(low ^ mix64(high + level)) % size
