"""Compressed storage for a tokenized corpus, sorted by ascending ``doc_id``.

Token ids are encoded with a single Huffman code built from corpus-wide frequencies. A checkpoint
every ``block_ids`` tokens lets a reader seek to a training window without decoding the rest of its
documents. Parquet is used only as a container that Spark can write to any file system:

``documents/``
    One file per *shard*, a range of ids. Each row is a document with ``doc_id``, ``n_tokens``,
    ``offset`` (its token offset within the shard), ``checkpoints`` (the bit offset of each block),
    ``bits`` and ``shard``.
``header.json``
    The code lengths, block size and token count per shard. It is written last, so a store without
    it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    spark_partition_id,
    substr,
    xxhash64,
)

from clippulse.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flat_bytes,
    list_column,
    iter_slices,
)
from clippulse.llm.frames import MEGABYTE, Workspace, apply_arrow_kernel, map_slices
from clippulse.llm.huffman import EncodedSequences, HuffmanCode, code_lengths
from clippulse.llm.tokenizing import get_token_id_dtype
from clippulse.support.folder import Folder

_HEADER_FILE = "header.json"
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
)
_DOCUMENTS_SCHEMA = f"{_ENCODED_SCHEMA}, offset bigint, shard int"
_ID_BYTES = 4


class TokenStore:
    """A handle to a fully written token store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        header = json.loads(Folder(spark, path).read_text(_HEADER_FILE))
        self.code = HuffmanCode(
            np.array(header["code_lengths"], np.uint8), header["block_ids"]
        )
        self._shard_bounds = lengths_to_offsets(header["shard_ids"])
        self._rows = _read_documents(spark, path)

    @classmethod
    def write(
        cls,
        tokens: DataFrame,
        path: str,
        vocabulary_size: int,
        max_code_bits: int = 18,
        block_ids: int = 256,
    ) -> TokenStore:
        """Write the output of ``tokenize`` to a new directory. Fails if a store exists there.

        ``tokens`` is computed once. Only token counts and encoded documents are shuffled. Every row
        is stored: null ``doc_id`` values sort first, ties are broken by a hash of the encoded bits,
        and null ``ids`` are treated as empty. Empty input produces an empty store. No other columns
        are read.
        """
        spark = tokens.sparkSession
        dtype = get_token_id_dtype(vocabulary_size)
        ids = coalesce("ids", lit(b"")).alias("ids")
        with Workspace(spark) as workspace:
            staged = workspace.store(tokens.select(ids, col("doc_id").cast("bigint")))
            counts = _count_token_ids(staged, vocabulary_size)
            code = HuffmanCode(code_lengths(counts, max_code_bits), block_ids)
            (
                map_slices(
                    staged,
                    partial(_encode, code, dtype),
                    _ENCODED_SCHEMA,
                    MEGABYTE // 4,
                )
                .repartitionByRange("doc_id", xxhash64("bits"))
                .sortWithinPartitions("doc_id", xxhash64("bits"))
                .mapInArrow(_with_offsets, f"{_ENCODED_SCHEMA}, offset bigint")
                .withColumn("shard", spark_partition_id())
                .write.parquet(f"{path}/documents", compression="none")
            )
        shard_sizes = dict(
            _read_documents(spark, path).groupBy("shard").sum("n_tokens").collect()
        )
        header = {
            "block_ids": block_ids,
            "shard_ids": [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ],
            "code_lengths": code.lengths.tolist(),
        }
        Folder(spark, path).write_text(_HEADER_FILE, json.dumps(header))
        return cls(spark, path)

    def __len__(self) -> int:
        """Return the total number of tokens in the store."""
        return int(self._shard_bounds[-1])

    def read(self) -> DataFrame:
        """Read every document as ``doc_id``, ``start``, ``n_tokens``, ``n_bytes`` and ``ids``.

        ``start`` is the document's global token offset. The ids are packed as little-endian
        unsigned 32-bit integers.
        """
        return self._rows.select(
            "doc_id",
            self._start().alias("start"),
            "n_tokens",
            length("bits").cast("bigint").alias("n_bytes"),
            self._decoded(col("checkpoints"), col("n_tokens")).alias("ids"),
        )

    def read_range(self, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)`` as one ``doc_id, start, ids`` row per document.

        Only the shards and blocks that overlap the range are decoded.
        """
        first_shard, last_shard = (
            np.searchsorted(self._shard_bounds, [start, end - 1], "right") - 1
        ).tolist()
        local_start = greatest(start - self._start(), lit(0))
        local_end = least(end - self._start(), col("n_tokens"))
        first_block = floor(local_start / self.code.block_ids)
        n_blocks = ceil(local_end / self.code.block_ids) - first_block
        block_start = first_block * self.code.block_ids
        checkpoints = F.slice(
            "checkpoints", (first_block + 1).cast("int"), n_blocks.cast("int")
        )
        ids = self._decoded(checkpoints, local_end - block_start)
        ids_in_range = substr(
            ids, (_ID_BYTES * (local_start - block_start) + 1).cast("int")
        )
        overlapping_docs = self._rows.filter(
            col("shard").between(first_shard, last_shard) & (local_start < local_end)
        )
        return overlapping_docs.select(
            "doc_id",
            (self._start() + local_start).alias("start"),
            ids_in_range.alias("ids"),
        )

    def _start(self) -> Column:
        return get(lit(self._shard_bounds), "shard") + col("offset")

    def _decoded(self, checkpoints: Column, n_tokens: Column) -> Column:
        return apply_arrow_kernel(
            partial(_decode, self.code), "binary", col("bits"), checkpoints, n_tokens
        )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")


def _count_token_ids(tokens: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to at most one row per id."""
    dtype = get_token_id_dtype(vocabulary_size)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"], MEGABYTE):
                data, _ = flat_bytes(batch["ids"][row_slice])
                counts += np.bincount(data.view(dtype), minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocabulary_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _encode(
    code: HuffmanCode, dtype: np.dtype, batch: pa.RecordBatch
) -> pa.RecordBatch:
    data, byte_offsets = flat_bytes(batch["ids"])
    token_offsets = byte_offsets // dtype.itemsize
    encoded = code.encode(data.view(dtype), token_offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "checkpoints": list_column(encoded.checkpoints, encoded.block_bounds),
            "bits": binary_column(encoded.data, encoded.byte_bounds),
        }
    )


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        yield batch.append_column("offset", pa.array(offsets[:-1]))
        base_offset = offsets[-1]


def _decode(
    code: HuffmanCode, bits: pa.Array, checkpoints: pa.Array, counts: pa.Array
) -> pa.Array:
    block_offsets = lengths_to_offsets(checkpoints.value_lengths().to_numpy())
    encoded = EncodedSequences(
        *flat_bytes(bits), checkpoints.flatten().to_numpy(), block_offsets
    )
    ids = code.decode(encoded, counts.to_numpy()).astype("<u4", copy=False)
    return binary_column(ids, lengths_to_offsets(counts.to_numpy()))
