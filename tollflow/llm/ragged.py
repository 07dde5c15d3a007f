"""Variable-length rows stored in one flat array, matching Arrow's list and string layout."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row ``lengths`` to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions within any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from an Arrow array of numeric lists."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_bounds(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Build from the bytes of an Arrow string array. Nulls become empty rows."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        """Return an array with the given values and the same row bounds."""
        return type(self)(values, self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        bounds = lengths_to_bounds(lengths)
        indices = np.arange(bounds[-1]) + np.repeat(
            self.bounds[rows] - bounds[:-1], lengths
        )
        return type(self)(self.values[indices], bounds)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row. Expects one weight per value."""
        totals = np.zeros(
            len(self), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> Self:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = sorted_rows.values != np.roll(sorted_rows.values, 1)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
