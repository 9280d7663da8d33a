"""Replay archived rows as batches of files delivered to a watched folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from clippulse.sources.landing import JSON_WRITE_OPTIONS
from clippulse.support.folder import Folder, TemporaryFolder
from clippulse.support.scratch import get_shared_folder

_DELIVERY_COLUMN = "delivery"

# Compress JSON, as every line repeats the field names. Gzip is not splittable, so keep files small.
_JSON_OPTIONS = {
    **JSON_WRITE_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 25_000,
}


class Replay:
    """Stage ``count`` batches of files in one pass, then deliver them to ``folder`` one at a time.

    ``delivery`` is each row's 0-based batch index. If ``order`` is given, file names and the lines
    within each file follow that sort order. ``columns`` selects the columns to write. When used as
    a context manager, the replay deletes its files on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        delivery: Column,
        count: int,
        file_format: str = "json",
        order: Sequence[str] = (),
        columns: Sequence[str] = (),
    ) -> None:
        self._root = TemporaryFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession)
        )
        self._content = rows.select(*columns) if columns else rows
        self._file_format = file_format
        self._delivered = 0
        self.count = count
        self.folder = f"{self._root.path}/arrived"
        Folder(rows.sparkSession, self.folder).create()

        batched = rows.withColumn(_DELIVERY_COLUMN, delivery)
        if order:
            batched = batched.orderBy(_DELIVERY_COLUMN, *order)
        writer = batched.select(
            *self._content.columns, _DELIVERY_COLUMN
        ).write.partitionBy(_DELIVERY_COLUMN)
        options = _JSON_OPTIONS if file_format == "json" else JSON_WRITE_OPTIONS
        writer.save(f"{self._root.path}/waiting", file_format, **options)

    @classmethod
    def by_time(
        cls, rows: DataFrame, time_column: str, cutoffs: Sequence[datetime], **kwargs
    ) -> Replay:
        """Create a replay with one batch ending at each cutoff and a final batch for the rest."""
        cutoff_flags = (
            when(col(time_column) >= lit(cutoff), 1).otherwise(0) for cutoff in cutoffs
        )
        return cls(rows, sum(cutoff_flags, lit(0)), len(cutoffs) + 1, **kwargs)

    @classmethod
    def in_any_order(cls, rows: DataFrame, count: int = 3) -> Replay:
        """Hash-partition rows into ``count`` Parquet batches of roughly equal size."""
        return cls(rows, pmod(xxhash64(*rows.columns), lit(count)), count, "parquet")

    def deliver(self) -> None:
        """Atomically deliver the next batch, if any. An empty batch arrives as an empty file."""
        if self._delivered == self.count:
            return
        staged_path = f"waiting/{_DELIVERY_COLUMN}={self._delivered}"
        if not self._root.exists(staged_path):
            self._content.limit(0).write.save(
                f"{self._root.path}/{staged_path}", self._file_format
            )
        self._root.rename(staged_path, f"arrived/{self._delivered:06d}")
        self._delivered += 1

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered files."""
        reader = self._content.sparkSession.readStream.schema(self._content.schema)
        return reader.load(self.folder, self._file_format, recursiveFileLookup=True)

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_) -> None:
        self._root.discard()
