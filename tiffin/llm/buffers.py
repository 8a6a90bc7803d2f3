"""Byte strings packed into a contiguous NumPy buffer for vectorized processing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio and the first constant of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Strings:
    """Packed byte strings. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and the offsets span all of ``data``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Strings":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the string that each element of ``data`` belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def blocks(self, block_size: int) -> Iterator["Strings"]:
        """Yield blocks of about ``block_size`` bytes without splitting any string."""
        for start, stop in split_by_weight(self.lengths + 1, block_size):
            base_offset = self.offsets[start]
            yield Strings(
                self.data[base_offset : self.offsets[stop]],
                self.offsets[start : stop + 1] - base_offset,
            )


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total weight, excluding the last element, is at most ``target_weight``."""
    starts = find_run_starts((np.cumsum(weights) - weights) // target_weight).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an xorshift-multiply mixer to distribute unsigned 64-bit values evenly across all bits."""
    values = (values ^ (values >> np.uint64(31))) * _SPLITMIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))
