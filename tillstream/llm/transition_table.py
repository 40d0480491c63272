"""An array-backed cache of transducer transitions that supports vectorised lookups."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np

from tillstream.llm.batches import expand_ranges

_EMPTY_SLOT = -1
# Fibonacci hashing: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1
_MAX_CAPACITY = 1 << 21


class TransitionTable:
    """A linear-probing hash table mapping up to ``capacity`` keys below 2**31 to a next state and emitted tokens."""

    def __init__(self, capacity: int):
        if not 1 <= capacity <= _MAX_CAPACITY:
            raise ValueError(f"A table holds from 1 to {_MAX_CAPACITY} transitions.")
        self.capacity = self.room = capacity
        self._bits = (2 * capacity - 1).bit_length()
        # Each slot holds a key, the next state, and the start and stop offsets of the emitted tokens in ``_tokens``.
        self._slots = np.full((1 << self._bits, 4), _EMPTY_SLOT, np.int32)
        self._cells = self._slots.data
        self._tokens = array("I")

    def add(self, key: int, next_state: int, emitted: Sequence[int]) -> None:
        """Insert a transition for a new key. The caller must ensure ``room`` is positive."""
        self._slots[self._find(key)] = (
            key,
            next_state,
            len(self._tokens),
            len(self._tokens) + len(emitted),
        )
        self._tokens.extend(emitted)
        self.room -= 1

    def get(self, key: int) -> tuple[int, Sequence[int]] | None:
        """Return the next state and emitted tokens for ``key``, or None if it is missing."""
        cells, slot = self._cells, self._find(key)
        return (
            (cells[slot, 1], self._tokens[cells[slot, 2] : cells[slot, 3]])
            if cells[slot, 0] == key
            else None
        )

    def find_all(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of each key and the indices of the missing keys."""
        stored_keys = self._slots[:, 0]
        slots = self._home(keys)
        mismatched = probing = np.flatnonzero(stored_keys[slots] != keys)
        while len(probing := probing[stored_keys[slots[probing]] != _EMPTY_SLOT]):
            slots[probing] = (slots[probing] + 1) % len(stored_keys)
            probing = probing[stored_keys[slots[probing]] != keys[probing]]
        return slots, mismatched[stored_keys[slots[mismatched]] == _EMPTY_SLOT]

    def follow(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next states, token counts and concatenated emitted tokens for the transitions in ``slots``."""
        _, next_states, starts, stops = self._slots.take(slots, axis=0).T
        counts = stops - starts
        return (
            next_states.astype(np.int64),
            counts,
            np.asarray(self._tokens)[expand_ranges(starts, counts)],
        )

    def _find(self, key: int) -> int:
        slot = self._home(key)
        while self._cells[slot, 0] not in (key, _EMPTY_SLOT):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _home(self, keys: int | np.ndarray) -> int | np.ndarray:
        return (keys * _HASH_MULTIPLIER & 0xFFFFFFFF) >> (32 - self._bits)
