"""Streaming reads of the rows that other jobs commit to a table. Staged rows are never read."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    raise_error,
    regexp_extract,
    substring_index,
    when,
)

from clippulse.sources.table import (
    GENERATION_PREFIX,
    NULL_PARTITION,
    REWRITE_SUFFIX,
    Table,
)
from clippulse.support.folder import Folder

_SOURCE_STATE_FILE = "followed.json"


def stream_appends(table: Table, schema: str, checkpoint: str) -> DataFrame:
    """Stream the table's existing rows and later appends for the job that uses ``checkpoint``.

    A later rewrite, such as a backfill or compaction, would make the job double-count rows. The
    stream fails in that case, and the job must be restarted from scratch.
    """
    writes = table.writes()
    if not writes and table.exists():
        raise FileExistsError(
            f"{table.path} holds another tool's files; adopt them elsewhere"
        )
    checkpoint_dir = Folder(table.spark, checkpoint)
    if not checkpoint_dir.exists(_SOURCE_STATE_FILE):
        checkpoint_dir.write_text(
            _SOURCE_STATE_FILE, json.dumps([writes.start, max(writes.stop - 1, 1)])
        )
    first_write, last_write = json.loads(checkpoint_dir.read_text(_SOURCE_STATE_FILE))

    file_path = col("_metadata.file_path")
    write_name = regexp_extract(file_path, rf"/{GENERATION_PREFIX}\d+/write=([^/]+)", 1)
    write_id = substring_index(write_name, "-", 1).cast("bigint")
    # Allow rewrites that only drop dates. They write a single empty file to the null partition.
    is_rewrite = (
        write_name.endswith(REWRITE_SUFFIX)
        & (write_id > last_write)
        & ~file_path.contains(NULL_PARTITION)
    )
    error = raise_error(
        f"{table.path} was rewritten; start the job that follows it afresh"
    )
    return _stream_published_files(table, schema).filter(
        when(is_rewrite, error).otherwise(write_id >= first_write)
    )


def stream_overwrites(table: Table, schema: str) -> DataFrame:
    """Stream each overwrite's rows. The reader must finish one before the next is committed."""
    # Only consumed overwrites are deleted, but deletion can race with file listing.
    return _stream_published_files(table, schema, ignoreMissingFiles=True)


def _stream_published_files(table: Table, schema: str, **options: bool) -> DataFrame:
    reader = table.spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(f"{table.path}/{GENERATION_PREFIX}*")
