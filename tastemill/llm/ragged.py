"""Ragged arrays stored as flat NumPy arrays, for vectorized operations over a whole batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at zero."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> Ragged:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, offsets_from_sizes(sizes))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Create a zero-copy view of the UTF-8 bytes of a string array without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Create a ragged array from an Arrow column of numeric lists without nulls."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Ragged]) -> Ragged:
        """Concatenate the rows of all ``parts``, in order."""
        starts = offsets_from_sizes([len(part.values) for part in parts])
        ends = (part.offsets[1:] + start for part, start in zip(parts, starts))
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([[0], *ends]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self, row_slice: slice) -> Ragged:
        """Return a view of consecutive rows."""
        bounds = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, row_indices: np.ndarray) -> Ragged:
        """Gather rows by index; indices may repeat."""
        starts = self.offsets[row_indices]
        value_indices = ranges(starts, self.offsets[1:][row_indices] - starts)
        return Ragged(self.values[value_indices.values], value_indices.offsets)

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean ``mask``, preserving all rows."""
        value_indices = np.flatnonzero(mask)
        return Ragged(
            self.values[value_indices], np.searchsorted(value_indices, self.offsets)
        )

    def sums(self) -> np.ndarray:
        """Sum each row of integers; unsigned sums wrap around on overflow."""
        prefix_sums = np.cumsum(
            np.concatenate([np.zeros(1, self.values.dtype), self.values])
        )
        return np.diff(prefix_sums[self.offsets])

    def distinct(self) -> Ragged:
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).keep(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self, dtype: str) -> pa.BinaryArray:
        """Convert the rows to an Arrow binary array, serializing each value as ``dtype``."""
        data = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * data.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(data)]
        )


def offsets_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> Ragged:
    """Build one row of consecutive integers for each start and size."""
    offsets = offsets_from_sizes(sizes)
    return Ragged(
        np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), offsets
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def bounded_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end
