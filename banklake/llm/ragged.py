"""Ragged arrays: variable-length rows stored in one flat array, like Arrow strings and lists."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce an integer array aligned with ``self.values`` by row, returning 0 for empty rows."""
        is_nonempty = self.lengths > 0
        result = np.zeros(len(is_nonempty), np.int64)
        result[is_nonempty] = operation.reduceat(
            values, self.offsets[:-1][is_nonempty], dtype=np.int64
        )
        return result

    def as_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def as_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary array, without copying the values."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Return one row of ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Gather slices of ``values`` into the rows of a ragged array."""
    indices = ragged_ranges(starts, lengths)
    return Ragged(values.take(indices.values), indices.offsets)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def ragged_from_strings(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes in a string or binary array."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def ragged_from_lists(lists: pa.Array) -> Ragged:
    """Convert a numeric list array to a ragged array. Null lists become empty rows."""
    return Ragged(
        lists.flatten().to_numpy(),
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )
