"""Encode documents as token ids, using a tokenizer file from the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and encodes each piece separately.
Most pieces recur, so each task splits its texts at guaranteed pre-tokenizer boundaries and caches
the ids of each distinct *chunk*. The result is identical to encoding the whole text in one call.
"""

from __future__ import annotations

import json
import string
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clippulse.llm.arrays import binary_column, lengths_to_offsets, flat_bytes
from clippulse.llm.frames import MEGABYTE, apply_arrow_kernel, sanitized_text
from clippulse.llm.words import byte_class

_ASCII = bytes(range(128))
_LETTER = byte_class(string.ascii_letters.encode())
_NON_LETTER = byte_class(_ASCII.translate(None, string.ascii_letters.encode()))
_SPACE_OR_NEWLINE = byte_class(b" \n")
_VISIBLE = byte_class(_ASCII[0x21:0x7F])

# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_VISIBLE_LEAD_BYTE = byte_class(bytes(range(0xC3, 0xE0)))

_CHUNKS_PER_CALL = 256
_CACHE_BYTES = 96 * MEGABYTE
_CACHE_ENTRY_BYTES = 130


class TokenEncoder:
    """A tokenizer that appends ``end_id`` to each text. Only the driver needs the tokenizer file.

    Special-token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._end_id = end_id
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.vocabulary_size = max(end_id, *vocabulary.values()) + 1
        self._dtype = get_token_id_dtype(self.vocabulary_size)
        self._by_chunks = _uses_standard_pre_tokenizer(json.loads(self._definition))
        # A byte-level token has one character per byte.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._tokenizer: Tokenizer | None = None
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        encode = self._encode_by_chunks if self._by_chunks else self._encode
        ids, offsets = encode(*flat_bytes(texts))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return binary_column(terminated_ids, offsets + np.arange(len(offsets)))

    def _encode_by_chunks(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_boundary = _safe_split_mask(data.tobytes())
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_column(data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        if self._cache_bytes > _CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        packed_ids = np.fromiter(
            map(self._cache.get, unique_chunks), object, len(unique_chunks)
        )
        cache_misses = np.flatnonzero(~packed_ids.astype(bool))
        packed_ids[cache_misses] = self._learn(chunks.dictionary.take(cache_misses))
        self._cache.update(
            zip(unique_chunks[cache_misses], packed_ids[cache_misses], strict=True)
        )

        ids, byte_offsets = flat_bytes(
            pa.array(packed_ids, pa.binary()).take(chunks.indices)
        )
        return (
            ids.view(self._dtype),
            byte_offsets[np.searchsorted(chunk_offsets, offsets)]
            // self._dtype.itemsize,
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's packed ids, batching chunks with safe boundaries into one call."""
        data, offsets = flat_bytes(chunks)
        can_merge = _safe_split_mask(data.tobytes())[offsets]
        can_merge[::_CHUNKS_PER_CALL] = False
        ids, _ = self._encode(data, offsets[~can_merge])
        self._cache_bytes += len(data) + ids.nbytes + _CACHE_ENTRY_BYTES * len(chunks)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return binary_column(ids, token_offsets).to_numpy(zero_copy_only=False)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        raw = data.tobytes()
        encode = self._tokenizer.encode_batch_fast
        # Encode one text per call so that the library uses only this task's core.
        rows = [
            encode([raw[start:end].decode()], add_special_tokens=False)[0].ids
            for start, end in pairwise(offsets.tolist())
        ]
        return np.fromiter(chain.from_iterable(rows), self._dtype), lengths_to_offsets(
            list(map(len, rows))
        )


def tokenize(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Return ``doc_id, ids`` for every row, with ids packed according to ``get_token_id_dtype``.

    Null or empty text produces only the end id. No other columns are read.
    """
    ids = apply_arrow_kernel(encoder, "binary", sanitized_text(), size=4 * MEGABYTE)
    return docs.select("doc_id", ids.alias("ids"))


def get_token_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the dtype of packed ids: little-endian uint16 if they fit, otherwise uint32."""
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


def _uses_standard_pre_tokenizer(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask of byte offsets where the pre-tokenizer splits regardless of wider context.

    These lie between an ASCII letter and an ASCII non-letter, and between a visible character and a
    space or line feed.
    """
    is_letter, is_non_letter, is_space, is_visible, is_lead_byte = (
        np.frombuffer(data.translate(char_class), bool)
        for char_class in (
            _LETTER,
            _NON_LETTER,
            _SPACE_OR_NEWLINE,
            _VISIBLE,
            _VISIBLE_LEAD_BYTE,
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & is_non_letter[1:] | is_visible[:-1] & is_space[1:]
    )
    is_boundary[2:-1] |= is_lead_byte[:-2] & is_space[2:]
    return is_boundary
