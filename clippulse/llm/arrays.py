"""NumPy and Arrow utilities for ragged arrays and hashing.

A batch of variable-length rows is stored as a flat array of values plus *offsets*: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``. This lets a task process many rows in one vectorised call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SLICE_ROWS = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. For boolean input, count the true values."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype.itemsize == 1 else values.dtype
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, along with the row offsets."""
    offsets = _offsets(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(column: pa.Array, max_values: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_values`` values; an oversized row gets its own slice."""
    offsets, start = _offsets(column), 0
    while start < len(column):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + _SLICE_ROWS)
        yield slice(start, end)
        start = end


def _offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, np.int64)
    is_large_type = column.type in (pa.large_string(), pa.large_binary())
    count = column.offset + len(column) + 1
    offsets = np.frombuffer(
        column.buffers()[1], np.int64 if is_large_type else np.int32, count
    )
    return offsets[column.offset :].astype(np.int64)
