"""Canonical, length-limited Huffman coding for sequences of ids.

Codewords are assigned in order of length, then id, so the lengths alone define the code. Because
lengths are capped, an id can be decoded with one lookup in a table of ``2 ** limit`` entries. Bits
are written most significant first, and each sequence is byte-aligned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clippulse.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    row_sums,
    run_start_mask,
)

# A codeword must fit in the 32-bit window read from its first byte.
MAX_CODE_BITS = 24


class EncodedSequences(NamedTuple):
    """Encoded sequence bytes, with the bit offset of each block within its sequence."""

    data: np.ndarray
    byte_bounds: np.ndarray
    checkpoints: np.ndarray
    block_bounds: np.ndarray


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``.

    Uses package-merge (Larmore and Hirschberg, 1990). Unused ids get length 0, and if only one id
    is used, it gets length 1. When counts are tied, the lower id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = weights = counts[used_ids].astype(np.int64)
    levels = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        levels.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman codec for ``lengths``, using independent blocks of ``block_ids`` ids."""

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths, self.block_ids = lengths, block_ids
        self._width = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        slot_counts = 2 ** (self._width - lengths[ids].astype(np.int64))
        # Decoding table: maps each ``_width``-bit pattern to its leading codeword's id and length.
        self._table = np.repeat(ids << 5 | lengths[ids], slot_counts).astype(np.uint32)
        # Codewords, left-aligned in 64 bits.
        self._words = np.zeros(len(lengths), np.uint64)
        self._words[ids] = lengths_to_offsets(slot_counts)[:-1].astype(np.uint64) << (
            64 - self._width
        )

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> EncodedSequences:
        """Encode each row of ids, using ``bounds`` as the row offsets."""
        ids, counts = ids.astype(np.intp), np.diff(bounds)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code word")
        lengths[bounds[1:][counts > 0] - 1] += np.uint8(
            -row_sums(lengths, bounds)[counts > 0] % 8
        )
        offsets = lengths_to_offsets(lengths)

        # A codeword spans at most two consecutive 32-bit words.
        starts = offsets[:-1]
        word_indices = starts >> 5
        shifted_codes = self._words[ids] >> (starts & 31).view(np.uint64)
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        word_pairs = np.zeros(offsets[-1] // 32 + 1, np.uint64)
        word_pairs[word_indices[run_starts]] = np.bitwise_or.reduceat(
            shifted_codes, run_starts
        )
        packed = (word_pairs >> 32).astype(np.uint32)
        packed[1:] |= word_pairs[:-1].astype(np.uint32)

        block_bounds = lengths_to_offsets(-(-counts // self.block_ids))
        row_starts = bounds[row_indices(block_bounds)]
        block_starts = row_starts + positions_in_row(block_bounds) * self.block_ids
        checkpoints = offsets[block_starts] - offsets[row_starts]
        data = packed.astype(">u4").view(np.uint8)[: offsets[-1] // 8]
        return EncodedSequences(data, offsets[bounds] // 8, checkpoints, block_bounds)

    def decode(self, encoded: EncodedSequences, counts: np.ndarray) -> np.ndarray:
        """Decode all rows into a flat array, where row ``i`` contributes ``counts[i]`` ids."""
        row = row_indices(encoded.block_bounds)
        remaining = (
            counts[row] - positions_in_row(encoded.block_bounds) * self.block_ids
        )
        starts = 8 * encoded.byte_bounds[row] + encoded.checkpoints
        return self.decode_blocks(
            encoded.data, starts, np.minimum(remaining, self.block_ids)
        )

    def decode_blocks(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids from bit offset ``starts[i]``, vectorized across blocks."""
        padded = data.tobytes() + bytes(4)
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((counts.max(initial=0), len(starts)), np.uint32)
        bit_pos = starts.astype(np.int64)
        for entry in entries:
            lookahead = windows.take(bit_pos >> 3, mode="clip") << (bit_pos & 7).astype(
                np.uint32
            )
            self._table.take(lookahead >> (32 - self._width), out=entry, mode="clip")
            bit_pos += entry & 31
        return entries.T[np.arange(len(entries)) < counts[:, None]] >> 5
