"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorised processing of text batches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Create a zero-copy numeric view of the data in an Arrow string or binary array."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def counting(cls, lengths: np.ndarray) -> "Ragged":
        """Create a ragged array whose row ``i`` is ``arange(lengths[i])``."""
        offsets = lengths_to_offsets(lengths)
        return cls(np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()
