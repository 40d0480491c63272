"""Byte-pair encoding (BPE) with a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded
on its own (Berglund and van der Merwe, 2023). A nondeterministic automaton can therefore hypothesise token
boundaries and validate each token against the previous one. :class:`Transducer` tracks all hypotheses at once,
builds deterministic states lazily, and emits a token as soon as all active hypotheses agree on it. Lookahead is
bounded by the vocabulary, not by the input length.
"""

from __future__ import annotations

import marshal
from array import array
from collections.abc import Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from tillstream.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    pack,
    expand_ranges,
    unpack,
)
from tillstream.llm.transition_table import TransitionTable

# The pending (not yet emitted) tokens, and the bytes of the next token read so far.
Hypothesis = tuple[tuple[int, ...], bytes]

_BYTES = [bytes([byte]) for byte in range(256)]
# The latest marshal version that always serialises equal values to identical bytes.
_MARSHAL_VERSION = 2
_START_STATE = marshal.dumps([((), b"")], _MARSHAL_VERSION)
# Each piece is followed by an end symbol, which flushes the pending tokens.
_END, _SYMBOLS = 256, 257
# Up to this many pieces, a plain loop is faster than vectorised operations.
_SMALL_BATCH_PIECES = 64


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token to the pair of tokens merged to form it."""
    if not all(byte in ranks for byte in _BYTES):
        raise ValueError(
            "A byte-level vocabulary has a token for each of the 256 bytes."
        )
    merge_pairs = {}
    for token, rank in ranks.items():
        parts = [_BYTES[byte] for byte in token]
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(left + right, inf), i)
                for i, (left, right) in enumerate(pairwise(parts))
            )
            if min_rank > rank:
                raise ValueError(
                    f"Token {rank} is not the merge of two earlier tokens."
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merge_pairs[rank] = ranks[parts[0]], ranks[parts[1]]
    return merge_pairs


class Transducer:
    """Encodes bytes as token ids with one table lookup per byte. The table is reset at ``max_transitions``."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merge_pairs: Mapping[int, tuple[int, int]],
        max_transitions: int,
    ):
        self._ranks, self._halves = ranks, merge_pairs
        self._merges = {pair: token for token, pair in merge_pairs.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._table = TransitionTable(max_transitions)
        # States are stored serialised, which uses far less memory than tuples.
        self._states = [_START_STATE]
        self._numbers = {_START_STATE: 0}

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the uint32 token ids of each piece. Pieces are encoded in vectorised batches."""
        lengths = byte_lengths(pieces)
        symbols = np.insert(
            unpack(pieces, np.uint8).astype(np.int16),
            lengths_to_offsets(lengths)[1:],
            _END,
        )
        # A piece has no more tokens than bytes, so its ids can be written from the offset of its first symbol.
        ids = np.empty(len(symbols), "<u4")
        starts = lengths_to_offsets(lengths + 1)[:-1]
        stops = starts.copy()
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(pieces), self._table.capacity):
            batch_indices = longest_first[
                batch_start : batch_start + self._table.capacity
            ]
            stops[batch_indices] = self._run_together(
                symbols, starts[batch_indices], lengths[batch_indices] + 1, ids
            )
        return pack(
            ids[expand_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )

    def _run_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        """Encode pieces into ``ids`` in lockstep and return their end offsets. ``sizes`` must be descending."""
        stops, states, step = starts.copy(), np.zeros(len(starts), np.int64), 0
        while (
            num_active := np.count_nonzero(sizes[: len(states)] > step)
        ) > _SMALL_BATCH_PIECES:
            slots = self._transitions(
                states[:num_active], symbols[step:][starts[:num_active]]
            )
            states, counts, tokens = self._table.follow(slots)
            ids[expand_ranges(stops[:num_active], counts)] = tokens
            stops[:num_active] += counts
            step += 1
        for i, state in enumerate(
            [self._states[state] for state in states[:num_active]]
        ):
            remaining_ids = self._run_alone(
                state, symbols[starts[i] + step : starts[i] + sizes[i]]
            )
            ids[stops[i] : stops[i] + len(remaining_ids)] = remaining_ids
            stops[i] += len(remaining_ids)
        return stops

    def _transitions(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the table slots of the transitions from ``states`` on ``symbols``, computing any not yet cached."""
        keys = states * _SYMBOLS + symbols
        slots, missing_indices = self._table.find_all(keys)
        missing_keys = np.unique(keys[missing_indices]).tolist()
        if len(missing_keys) > self._table.room:
            active_states = [self._states[state] for state in states]
            self._forget()
            return self._transitions(
                np.fromiter(map(self._number, active_states), np.int64), symbols
            )
        for key in missing_keys:
            self._table.add(key, *self._determinise(*divmod(key, _SYMBOLS)))
        slots[missing_indices], _ = self._table.find_all(keys[missing_indices])
        return slots

    def _run_alone(self, serialised_state: bytes, symbols: np.ndarray) -> array:
        state = self._number(serialised_state)
        output = array("I")
        for symbol in symbols.data:
            if not self._table.room:
                serialised_state = self._states[state]
                self._forget()
                state = self._number(serialised_state)
            if not (transition := self._table.get(state * _SYMBOLS + symbol)):
                transition = self._determinise(state, symbol)
                self._table.add(state * _SYMBOLS + symbol, *transition)
            state, emitted = transition
            output.extend(emitted)
        return output

    def _determinise(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        """Compute the next state and emitted tokens. A state's last hypothesis is the one at a token boundary."""
        prev_hypotheses: list[Hypothesis] = marshal.loads(self._states[state])
        if symbol == _END:
            return 0, prev_hypotheses[-1][0]
        hypotheses, completed = [], None
        for pending, partial_token in prev_hypotheses:
            partial_token += _BYTES[symbol]
            if partial_token in self._unfinished:
                hypotheses.append((pending, partial_token))
            if (
                completed is None
                and (token := self._ranks.get(partial_token)) is not None
            ):
                if not pending or self._may_follow(pending[-1], token):
                    completed = (*pending, token)
        common_prefix_len = len(hypotheses[0][0] if hypotheses else completed)
        for pending, _ in hypotheses:
            while pending[:common_prefix_len] != completed[:common_prefix_len]:
                common_prefix_len -= 1
        hypotheses.append((completed, b""))
        next_hypotheses = [
            (pending[common_prefix_len:], partial_token)
            for pending, partial_token in hypotheses
        ]
        return (
            self._number(marshal.dumps(next_hypotheses, _MARSHAL_VERSION)),
            completed[:common_prefix_len],
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left`` in a valid encoding.

        Undoes the merges at their boundary, latest first, checking for a higher-priority merge across it.
        """
        merge_pairs, rank_limit = self._halves, inf
        while self._merges.get((left, right), inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _number(self, state: bytes) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _forget(self) -> None:
        self._table = TransitionTable(self._table.capacity)
        self._states, self._numbers = [_START_STATE], {_START_STATE: 0}


class StreamDecoder:
    """Incrementally decodes token ids to text. A character split across tokens is buffered until complete."""

    def __init__(self, token_bytes: pa.Array):
        self._spellings = token_bytes
        self._waiting = b""

    @staticmethod
    def spellings(ranks: Mapping[bytes, int]) -> pa.Array:
        """Build the id-to-bytes lookup table. Unassigned ids and an extra final entry map to U+FFFD."""
        tokens = {rank: token for token, rank in ranks.items()}
        return pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)],
            pa.large_binary(),
        )

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next ``ids`` and return the completed characters. Invalid UTF-8 is replaced with U+FFFD."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data = self._waiting + unpack(token_bytes, np.uint8).tobytes()
        complete_len = len(data) - _count_incomplete_utf8_bytes(data)
        self._waiting = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder for reuse. An incomplete character is replaced with U+FFFD."""
        buffered, self._waiting = self._waiting, b""
        return buffered.decode(errors="replace")


# UTF-8 lead bytes that restrict the second byte, and the default range for continuation bytes.
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
_CONTINUATION_BYTES = range(0x80, 0xC0)


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the bytes of a trailing incomplete character. UTF-8 is self-synchronising, so the last three suffice."""
    consumed = 0
    remaining = 0
    valid_range = _CONTINUATION_BYTES
    for byte in data[-3:]:
        if remaining and byte in valid_range:
            consumed = consumed + 1
            remaining = remaining - 1
            valid_range = _CONTINUATION_BYTES
        else:
            consumed = 1
            valid_range = _SECOND_BYTE_RANGES.get(byte, _CONTINUATION_BYTES)
            remaining = (
                0
                if not 0xC2 <= byte <= 0xF4
                else 1 if byte < 0xE0 else 2 if byte < 0xF0 else 3
            )
    return consumed if remaining else 0
