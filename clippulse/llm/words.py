"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa

from clippulse.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    lengths_to_offsets,
    find_true_runs,
    flat_bytes,
    list_column,
    mix64,
    struct_column,
)


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(byte in members for byte in range(256))


NON_ASCII = bytes(range(0x80, 0x100))
NON_WHITESPACE = byte_class(
    bytes(range(256)).translate(None, string.whitespace.encode())
)
ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode() + NON_ASCII)
UTF8_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Hashing is vectorised, eight bytes at a time, up to this length. Rare longer words use a loop.
_SHORT_WORD_BYTES = 32


class Words:
    """Tokenised texts: word ``j`` is ``data[starts[j]:ends[j]]``; ``bounds`` groups words by text."""

    def __init__(
        self, data: bytes, text_bounds: np.ndarray, word_byte_class: bytes
    ) -> None:
        self.data, self.text_bounds = data, text_bounds
        self.inside = self.flags(word_byte_class)
        self.starts, self.ends = find_true_runs(self.inside, text_bounds)
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)
        self._octets = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        """Tokenise on ASCII whitespace, without normalisation."""
        data, bounds = flat_bytes(texts)
        return cls(data.tobytes(), bounds, NON_WHITESPACE)

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenise into runs of lowercased ASCII letters, digits and non-ASCII characters."""
        data, bounds = flat_bytes(texts)
        return cls(data.tobytes().lower(), bounds, ALPHANUMERIC)

    def text(self, index: int) -> bytes:
        """Return the bytes of the text at ``index``."""
        return self.data[self.text_bounds[index] : self.text_bounds[index + 1]]

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. The ids are only valid within this batch."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.inside]
        column = binary_column(word_bytes, lengths_to_offsets(self.lengths))
        return column.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        hashes = mix64(self.lengths.astype(np.uint64) * GOLDEN_GAMMA ^ self.prefixes(8))
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            chunk = self._read(
                self.starts[pending] + offset, np.minimum(remaining_bytes, 8)
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = hash_bytes(self.data[self.starts[index] : self.ends[index]])
        return hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Pack up to ``size`` (at most 8) leading bytes of each word into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def suffixes(self, size: int) -> np.ndarray:
        """Pack up to ``size`` (at most 8) trailing bytes of each word into an integer."""
        sizes = np.minimum(self.lengths, size)
        return self._read(self.ends - sizes, sizes)

    def shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return each word's lead (1) or lag (-1) value, with 0 at text boundaries."""
        shifted_values = np.roll(values, -offset)
        boundary_indices = self.bounds[1:] - 1 if offset > 0 else self.bounds[:-1]
        shifted_values[boundary_indices[self.counts > 0]] = 0
        return shifted_values

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = next_hashes = self.hashes()
        for _ in range(ngram_size - 1):
            next_hashes = self.shifted(next_hashes, 1)
            ngram_hashes = ngram_hashes * GOLDEN_GAMMA + next_hashes
        return mix64(ngram_hashes)

    def offsets(
        self, run_starts: np.ndarray, run_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word index ranges to start and end code point offsets within their text."""
        continuation_offsets = np.flatnonzero(self.flags(UTF8_CONTINUATION))
        text_starts = self.text_bounds[
            np.searchsorted(self.bounds, run_starts, "right") - 1
        ]
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                text_starts,
                self.starts[run_starts],
                self.ends[run_ends - 1],
            )
        )
        return starts - text_starts, ends - text_starts

    def spans(self, word_mask: np.ndarray) -> pa.Array:
        """Return, per text, the ``start`` and ``end`` offsets of each run of selected words."""
        run_starts, run_ends = find_true_runs(word_mask, self.bounds)
        starts, ends = (
            offsets.astype(np.int32) for offsets in self.offsets(run_starts, run_ends)
        )
        return list_column(
            struct_column(start=starts, end=ends),
            np.searchsorted(run_starts, self.bounds),
        )

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._octets[starts] & _LOW_BYTE_MASKS[sizes]


def hash_bytes(data: bytes) -> int:
    """Return a 64-bit BLAKE2b hash of ``data``."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest())
