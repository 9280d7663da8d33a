"""Read and write WARC files on any file system that Spark supports."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, lit

from clippulse.llm.arrays import flat_bytes
from clippulse.llm.frames import MEGABYTE, apply_arrow_kernel
from clippulse.llm.warc_format import split_records
from clippulse.support.folder import Folder

_RECORDS_SCHEMA = "file string, offset bigint, record binary"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under ``path`` as ``file``, uncompressed ``offset`` and ``record`` bytes.

    Each ``*.warc.gz`` file is streamed by one task, which buffers little more than one record. An
    uncompressed ``*.warc`` file is loaded fully into memory, so keep large files compressed.
    Corrupt byte ranges are also returned as rows, so no data is silently dropped.
    """
    # Spark's text reader handles decompression. Its lines keep the raw bytes and are rejoined.
    lines = spark.read.text(path, lineSep="\r", pathGlobFilter="*.warc.gz")
    uncompressed_files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc")
    chunks = lines.select(
        "_metadata.file_path", concat(lit(b"\r"), col("value").cast("binary"))
    ).union(uncompressed_files.select("path", concat(lit(b"\r"), "content")))
    return chunks.toDF("file", "piece").mapInArrow(_split, _RECORDS_SCHEMA)


def write_warc(records: DataFrame, path: str, level: int = 1) -> None:
    """Write the ``record`` column to a new directory, as one ``.warc.gz`` file per partition.

    Each record is a separate gzip member, as archive tools expect. Null records are skipped.
    """
    non_null_records = records.filter(isnotnull("record"))
    members = apply_arrow_kernel(partial(_gzip_records, level), "binary", col("record"))
    # Spark's text writer appends a separator to each row, restoring the member's final zero byte.
    non_null_records.select(members.cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _gzip_records(level: int, records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. Larger records get an empty member appended so that they also end in a zero byte.
    """
    members = (
        zlib.compress(record, level, _GZIP_WBITS) for record in records.to_pylist()
    )
    empty_member = zlib.compress(b"", level, _GZIP_WBITS)
    return pa.array(
        [(data + empty_member if data[-1] else data)[:-1] for data in members],
        pa.binary(),
    )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(_concat_chunks_by_file(batches), itemgetter(0)):
        # Every chunk is prefixed with a separator. Strip the first, which is not part of the file.
        chunks = (data[i == 0 :] for i, (_, data) in enumerate(file_chunks))
        for offset, record in split_records(chunks):
            rows.append({"file": file, "offset": offset, "record": record})
            if (buffered_bytes := buffered_bytes + len(record)) >= MEGABYTE:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _concat_chunks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview]]:
    """Yield the file path and concatenated bytes for each run of rows from the same file."""
    for batch in batches:
        data, offsets = flat_bytes(batch["piece"])
        file_runs = pc.run_end_encode(batch["file"])
        byte_ranges = pairwise(offsets[[0, *file_runs.run_ends.to_pylist()]])
        for file, (start, end) in zip(
            file_runs.values.to_pylist(), byte_ranges, strict=True
        ):
            yield file, memoryview(data[start:end])
