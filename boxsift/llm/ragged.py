"""Ragged arrays: variable-length rows in one flat NumPy array, using Arrow's layout for lists and strings."""

from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def running_total(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:])
    return totals


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer using one SplitMix64 step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class Ragged:
    """A ragged array where row i is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Self:
        """Build from an Arrow array of numeric lists. Null lists become empty rows, and null elements become -1."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().fill_null(-1).to_numpy(), running_total(lengths))

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: str = "u1") -> Self:
        """Build from an Arrow string or binary array, interpreting each value's bytes as an array of `dtype`."""
        strings = strings.cast(pa.large_binary())
        itemsize = np.dtype(dtype).itemsize
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        return cls(
            np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
            (offsets - offsets[0]) // itemsize,
        )

    @classmethod
    def ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> Self:
        """Build an array where row i holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
        offsets = running_total(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the given values and the same row offsets."""
        return type(self)(values, self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        value_indices = self.ranges(
            self.offsets[row_indices], self.lengths[row_indices]
        )
        return value_indices.with_values(self.values[value_indices.values])

    def filter(self, mask: np.ndarray) -> Self:
        """Keep only the values where `mask` is true, preserving all rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        nonempty_rows = np.flatnonzero(self.lengths)
        nonempty_sums = np.add.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=dtype
        )
        sums = np.zeros((len(self), *nonempty_sums.shape[1:]), nonempty_sums.dtype)
        sums[nonempty_rows] = nonempty_sums
        return sums

    def hashes(self) -> np.ndarray:
        """Return an order-sensitive 64-bit hash of each row of positive integers."""
        factors = splitmix64(np.arange(self.lengths.max(initial=0)))[
            self.ranges(0, self.lengths).values
        ]
        return splitmix64(
            self.with_values(np.multiply(factors, self.values, out=factors)).sums()
        )

    def sorted(self) -> Self:
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.with_values(values)

    def tally(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts in that row."""
        sorted_rows = self.sorted()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        return sorted_rows.filter(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def followed_by(self, other: Self) -> Self:
        """Concatenate each row with the corresponding row of `other`."""
        values = np.insert(self.values, other.spread(self.offsets[1:]), other.values)
        return type(self)(values, self.offsets + other.offsets)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. uint64 hashes are reinterpreted as int64, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_bytes(self) -> pa.LargeBinaryArray:
        """Return the raw bytes of each row as an Arrow binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
