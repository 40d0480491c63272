"""Pre-tokenization: split texts into the pre-tokens that a byte-level tokenizer encodes independently."""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tillstream.llm.batches import lengths_to_offsets, byte_lengths, pack, unpack

# The GPT-2 split pattern used by the public 50k byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = r"(?s)(\s)|(\p{L})|(\p{N})|(.)"
_WHITESPACE_CLASS = 1


class PreTokens(NamedTuple):
    """The pre-tokens of a batch of texts. Those of text ``i`` are ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def split(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> PreTokens:
    """Split non-null, valid UTF-8 texts into matches of ``pattern``.

    The default pattern uses a vectorised fast path that avoids allocating a Python string per match.
    """
    if pattern == SPLIT_PATTERN:
        data = unpack(texts, np.uint8)
        text_offsets = lengths_to_offsets(byte_lengths(texts))
        split_offsets = np.flatnonzero(_default_split_mask(data, text_offsets))
        return PreTokens(
            pack(data, split_offsets), np.searchsorted(split_offsets, text_offsets)
        )
    matches = [
        [match[0] for match in regex.finditer(pattern, text)]
        for text in texts.to_pylist()
    ]
    return PreTokens(
        pa.array(chain.from_iterable(matches), pa.binary()),
        lengths_to_offsets(list(map(len, matches))),
    )


def _default_split_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets where ``SPLIT_PATTERN`` splits, including the end offset.

    A pre-token is a run of one character class, with two exceptions. The last whitespace character before
    non-whitespace is split off, and joins the next pre-token if it is a plain space. Contractions are separate
    pre-tokens.
    """
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    last_ws = np.flatnonzero(
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_text_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_ws] & 0xC0 == 0x80).any():
        last_ws -= is_continuation_byte
    is_split[last_ws] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(contraction)):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == contraction[offset]]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True
    return is_split


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    classes = _classify_code_points(np.arange(256)).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    matches = regex.finditer(_CHAR_CLASS_PATTERN, "".join(map(chr, code_points)))
    return np.fromiter(
        (match.lastindex for match in matches), np.uint8, len(code_points)
    )
