"""Varint (unsigned LEB128) encoding of rows of non-negative integers as binary columns.

Each byte holds seven bits, least significant group first, and its high bit is a continuation flag.
Counts and deltas between sorted keys are mostly small, so encoding them greatly cuts shuffle size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clippulse.llm.arrays import binary_column, lengths_to_offsets, flat_bytes


def pack(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode each row of values as varint bytes."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] &= 0x7F
    return binary_column(data, byte_offsets[row_offsets])


def unpack(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into its values and row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, byte_offsets = flat_bytes(column)
    last_positions = np.flatnonzero(data < 0x80)
    values = data[last_positions].astype(np.int64)
    sizes = np.diff(last_positions, prepend=-1)
    remaining = np.flatnonzero(sizes > 1)
    for i in range(1, int(sizes.max(initial=0))):
        values[remaining] = (
            values[remaining] << 7 | data[last_positions[remaining] - i] & 0x7F
        )
        remaining = remaining[sizes[remaining] > i + 1]
    return values, np.searchsorted(last_positions, byte_offsets)
