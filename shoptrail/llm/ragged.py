"""Ragged arrays stored as flat values plus offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from each row's raw bytes, which Spark can move without per-element processing."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
