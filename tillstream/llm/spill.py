"""Arrays that spill to a task's local disk when they exceed the in-memory block size."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class ScratchSpace:
    """Scratch space that only keeps arrays of at most ``block`` items in memory.

    Larger arrays are memory-mapped from anonymous temporary files in Spark's spill directory. The files are private
    to the task that created them and do not outlive it.
    """

    block: int = 1 << 18

    def zeros(self, length: int, dtype: np.typing.DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array."""
        if length <= self.block:
            return np.zeros(length, dtype)
        with open_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def concatenate(
        self, chunks: Iterable[np.ndarray], dtype: np.typing.DTypeLike
    ) -> np.ndarray:
        """Concatenate ``chunks`` into one array, writing them to disk one at a time."""
        with open_spill_file() as file:
            for chunk in chunks:
                file.write(np.ascontiguousarray(chunk, dtype))
            return memory_map_file(file, dtype)

    def blocks(self, length: int) -> Iterator[slice]:
        """Split ``length`` items into consecutive slices that each fit in memory."""
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


def open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file in this executor's spill directory."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def memory_map_file(file: BinaryIO, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Memory-map the contents of ``file`` as an array that stays valid after the file is closed."""
    file.flush()
    return (
        np.asarray(np.memmap(file, dtype, "r")) if file.tell() else np.empty(0, dtype)
    )
