"""Ragged arrays: variable-length sequences stored in one flat array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first is always true."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[0::2].copy(), bounds[1::2].copy()


@dataclass(frozen=True)
class Ragged:
    """Ragged array whose sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Ragged":
        """Create a view of an Arrow binary or list column, which must not contain nulls."""
        if pa.types.is_list(column.type):
            offsets = column.offsets.to_numpy().astype(np.int64)
            return cls(column.flatten().to_numpy(), offsets - offsets[0])
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> "Ragged":
        """Create a ragged array with one sequence per matrix row."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def grouped(
        cls, values: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> "Ragged":
        """Group values into ``n_groups`` sequences. ``group_ids`` must be sorted ascending."""
        return cls(values, np.searchsorted(group_ids, np.arange(n_groups + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each flat position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Extract each ``[start, end)`` slice of the flat values as a separate sequence."""
        parts = [
            self.values[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return Ragged(
            np.concatenate([self.values[:0], *parts]), lengths_to_offsets(ends - starts)
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select sequences by index."""
        return self.cut(self.offsets[indices], self.offsets[indices + 1])

    def joined(self, group_ids: np.ndarray, n_groups: int) -> "Ragged":
        """Concatenate the sequences in each group. ``group_ids`` must be sorted ascending."""
        return Ragged(
            self.values,
            self.offsets[np.searchsorted(group_ids, np.arange(n_groups + 1))],
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each sequence."""
        values = np.concatenate([self.values[:0], *map(np.sort, self)])
        is_first = changes(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return Ragged(
            values[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )

    def signed(self) -> "Ragged":
        """Reinterpret uint64 values as int64, since Spark only stores signed integers."""
        return Ragged(self.values.view(np.int64), self.offsets)

    def to_arrow(self, data_type: pa.DataType) -> pa.Array:
        """Convert to an Arrow list column, or to a binary column of the values' raw bytes."""
        if pa.types.is_list(data_type):
            values = pa.array(self.values, data_type.value_type)
            return pa.ListArray.from_arrays(
                pa.array(self.offsets, pa.int32()), values, data_type
            )
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(data_type, len(self), [None, offsets, data])
