"""Variable-length rows stored in a flat NumPy array, with zero-copy conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


class RaggedArray(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets run from 0 to the number of values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, rows: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View the bytes of an Arrow string or binary array as ``dtype`` values. The array must not contain nulls."""
        is_large = rows.type in (pa.large_string(), pa.large_binary())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(
            values, np.subtract(offsets, offsets[0], dtype=np.int64) // values.itemsize
        )

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> RaggedArray:
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    def as_bytes(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
