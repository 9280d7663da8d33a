"""Parquet tables with atomic writes.

Spark's file writes can leave partial output behind and cannot overwrite a folder they read from.
Data is therefore written to a hidden staging folder and published with a single rename::

    bronze/from-0000000005/write=0000000007/ingest_date=2025-03-20/source=mock_api/part-0.parquet

An append goes into the latest generation (``from-`` folder), and an overwrite starts a new one.
The latest generation holds the current table as plain Parquet that any tool can read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from clippulse.support.folder import Folder
from clippulse.support.literals import create_literal_df

GENERATION_PREFIX = "from-"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Folder name suffix that identifies a write as an overwrite.
REWRITE_SUFFIX = "-rewrite"

_STAGED, _MARKS = "_staged", "_marks.json"
_CODEC = "spark.sql.parquet.compression.codec"


class TableNotFoundError(FileNotFoundError):
    """Raised when reading a table that has not been written yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified rows that this job's result depends on."""

    def __init__(self, path: str) -> None:
        super().__init__(f"{path} was changed by another job; run this one again")


@dataclass(frozen=True)
class StreamBatch:
    """Identifies a micro-batch of a streaming query. A table commits each batch only once."""

    stream: str
    number: int


@dataclass(eq=False)
class TableWrite:
    """A staged or committed write, stored in the table's ``name`` subfolder."""

    table: Table
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of this write."""
        df = self.table.spark.read.schema(self.schema).parquet(
            f"{self.table.path}/{self.name}"
        )
        # Partition paths encode "" and null identically; string partition values are never null.
        string_partitions = [
            field.name
            for field in self.table.partitions
            if field.dataType == StringType()
        ]
        return (df.fillna("", string_partitions) if string_partitions else df).select(
            *self.schema.names
        )

    @cached_property
    def row_count(self) -> int:
        """The row count, taken from Parquet footers without recomputing the data."""
        return self.read().count()


class Table:
    """A Parquet table, partitioned by the columns in the ``partition_by`` DDL string.

    ``prepare`` is applied to all rows before they are written. Adding columns requires
    ``evolving``, since schema merging reads every file's footer. *Marks* are small key-value
    metadata, such as a watermark, committed atomically with the rows. A path containing Parquet
    files written by another tool is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "",
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        evolving: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, path)
        self.partitions = (
            StructType.fromDDL(partition_by) if partition_by else StructType()
        )
        self._prepare, self._evolving = prepare, evolving
        self._known_schema = 0, StructType()
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table exists, ignoring uncommitted writes."""
        return any(not name.startswith(("_", ".")) for name in self._folder.names())

    def writes(self) -> range:
        """Return the versions in the current generation, probing for them instead of listing."""
        generations = self._generations()
        first = (
            int(generations[-1].removeprefix(GENERATION_PREFIX)) if generations else 1
        )
        last, step = first - 1, 1
        while step:
            found = self._name_of(first, last + step)
            last, step = (last + step, 2 * step) if found else (last, step // 2)
        return range(first, last + 1)

    def version(self) -> int:
        """Return the latest committed version, or 0 before the first write."""
        return self.writes().stop - 1

    def published_folder(self) -> str:
        """Return the path for external readers, who also see a ``write`` partition column."""
        return f"{self.path}/{_format_generation_name(self.writes().start)}"

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest committed value of a mark."""
        return self._marks(self.writes()).get(name, default)

    def holds(self, batch: StreamBatch) -> bool:
        """Return whether the batch has already been committed."""
        return self.mark(batch.stream, -1) >= batch.number

    def read(self) -> DataFrame:
        """Read the table's current rows. Raises ``TableNotFoundError`` if it does not exist."""
        return self.read_with_marks()[0]

    def read_with_marks(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the rows and marks from the same table version."""
        if versions := self.writes():
            snapshot = TableWrite(
                self, _format_generation_name(versions.start), self._schema(versions)
            )
            return snapshot.read(), self._marks(versions)
        if not self.exists():
            raise TableNotFoundError(f"there is no data yet in {self.path}")
        return self.spark.read.parquet(self.path, mergeSchema=self._evolving), {}

    def appended_since(self, version: int) -> DataFrame | None:
        """Read writes after ``version``; return ``None`` if there are none or any is an overwrite."""
        versions = self.writes()
        newer_versions = range(max(version + 1, versions.start), versions.stop)
        names = [
            self._name_of(versions.start, newer_version)
            for newer_version in newer_versions
        ]
        if not names or any(name.endswith(REWRITE_SUFFIX) for name in names):
            return None
        schema = self._schema(versions)
        return reduce(
            DataFrame.union, (TableWrite(self, name, schema).read() for name in names)
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read() if self.exists() else create_literal_df(self.spark, [], schema)
        )

    def stage(self, rows: DataFrame, cluster: bool = True) -> TableWrite:
        """Write rows to a staging folder, hidden from readers until committed.

        ``cluster`` first rebalances by the partition columns, splitting large partitions, so tasks
        do not each write a small file to every partition. It can be disabled for few partitions.
        Files are compressed with zstd unless the session configures a codec.
        """
        if self.exists() and not self._generations():
            raise FileExistsError(
                f"{self.path} holds another tool's files; adopt them elsewhere"
            )
        rows = self._prepare(rows) if self._prepare else rows
        partition_cols = self.partitions.names
        name = f"{_STAGED}/{uuid.uuid4().hex}"
        clustered = (
            rows.hint("rebalance", *partition_cols)
            if cluster and partition_cols
            else rows
        )
        codec = self.spark.conf.get(_CODEC, None) or "zstd"
        clustered.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{name}", compression=codec
        )
        if partition_cols and not any(
            "=" in entry for entry in self._folder.names(name)
        ):
            # An empty partitioned write has no data files, so add one to preserve the schema.
            null_partition = "/".join(
                f"{column}={NULL_PARTITION}" for column in partition_cols
            )
            rows.drop(*partition_cols).limit(0).write.parquet(
                f"{self.path}/{name}/{null_partition}"
            )
        return TableWrite(
            self,
            name,
            StructType([*rows.drop(*partition_cols).schema, *self.partitions]),
        )

    def append(
        self,
        rows: DataFrame | TableWrite,
        *,
        batch: StreamBatch | None = None,
        marks: Mapping[str, Any] | None = None,
        if_version: int | None = None,
    ) -> TableWrite:
        """Append rows, which may already be staged, and return the write.

        With ``if_version``, raise ``ConcurrentWriteError`` if another job has committed since.
        """
        return self._commit(rows, False, batch, marks, if_version)

    def overwrite(
        self,
        rows: DataFrame | TableWrite,
        *,
        batch: StreamBatch | None = None,
        marks: Mapping[str, Any] | None = None,
        if_version: int | None = None,
    ) -> TableWrite:
        """Replace all rows; otherwise like ``append``. ``rows`` may read from this table.

        The previous generation is retained for in-flight readers. Writes in older generations
        are deleted only if this instance committed them.
        """
        return self._commit(rows, True, batch, marks, if_version)

    def discard(self, staged: TableWrite) -> None:
        """Delete a staged write that will not be committed."""
        if staged.table is self and staged.name.startswith(_STAGED):
            self._folder.remove(staged.name)

    def unused_folders(self) -> list[str]:
        """List folders of superseded, failed or in-progress writes, for a retention policy."""
        staged = [f"{_STAGED}/{name}" for name in self._folder.names(_STAGED)]
        return [f"{self.path}/{name}" for name in [*self._generations()[:-1], *staged]]

    def _commit(
        self,
        rows: DataFrame | TableWrite,
        overwrite: bool,
        batch: StreamBatch | None,
        marks: Mapping[str, Any] | None,
        if_version: int | None,
    ) -> TableWrite:
        write = rows if isinstance(rows, TableWrite) else self.stage(rows)
        base_versions = self.writes()
        schema = (
            write.schema
            if overwrite or not base_versions
            else self._widened(base_versions, write.schema)
        )
        with self._folder.locked():
            versions = self.writes()
            current_marks = self._marks(versions)
            if batch and current_marks.get(batch.stream, -1) >= batch.number:
                return write
            if if_version not in (None, versions.stop - 1):
                self.discard(write)
                raise ConcurrentWriteError(self.path)
            batch_marks = {batch.stream: batch.number} if batch else {}
            self._write_marks(
                write.name, {**current_marks, **(marks or {}), **batch_marks}
            )
            first_version = versions.stop if overwrite else versions.start
            write.name = self._publish(
                write.name, first_version, versions.stop, overwrite
            )
        if overwrite or versions == base_versions:
            self._known_schema = versions.stop, schema
        if overwrite:
            self._free_own_writes(before=_format_generation_name(versions.start))
        return write

    def _publish(
        self, staged_dir: str, first_version: int, version: int, overwrite: bool
    ) -> str:
        generation = _format_generation_name(first_version)
        write = f"write={version:010d}{REWRITE_SUFFIX * overwrite}"
        if version > first_version:
            self._folder.rename(staged_dir, f"{generation}/{write}")
        else:
            staged_generation = f"{_STAGED}/{uuid.uuid4().hex}"
            self._folder.create(staged_generation)
            self._folder.rename(staged_dir, f"{staged_generation}/{write}")
            self._folder.rename(staged_generation, generation)
        self._own_writes.add(f"{generation}/{write}")
        return f"{generation}/{write}"

    def _free_own_writes(self, before: str) -> None:
        for name in sorted(
            (name for name in self._own_writes if name < before), reverse=True
        ):
            self._own_writes.remove(name)
            generation, write = name.split("/")
            is_first_write = generation.removeprefix(GENERATION_PREFIX) in write
            is_only_write = is_first_write and self._folder.names(generation) == [write]
            self._folder.remove(generation if is_only_write else name)

    def _generations(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.startswith(GENERATION_PREFIX)
        ]

    def _name_of(self, first_version: int, version: int) -> str | None:
        name = f"{_format_generation_name(first_version)}/write={version:010d}"
        return next(filter(self._folder.exists, (name, name + REWRITE_SUFFIX)), None)

    def _marks(self, versions: range) -> dict[str, Any]:
        file = versions and f"{self._name_of(versions.start, versions[-1])}/{_MARKS}"
        if not file or not self._folder.exists(file):
            return {}
        return json.loads(self._folder.read_text(file))

    def _write_marks(self, staged_dir: str, marks: Mapping[str, Any]) -> None:
        if marks:
            self._folder.write_text(f"{staged_dir}/{_MARKS}", json.dumps(marks))

    def _schema(self, versions: range) -> StructType:
        cached_version, schema = self._known_schema
        if cached_version != versions[-1]:
            generation = _format_generation_name(versions.start)
            last_write = self._name_of(versions.start, versions[-1])
            reader = self.spark.read.options(
                mergeSchema=self._evolving, recursiveFileLookup=True
            )
            df = reader.parquet(
                f"{self.path}/{generation if self._evolving else last_write}"
            )
            schema = StructType([*df.schema, *self.partitions])
            self._known_schema = versions[-1], schema
        return schema

    def _widened(self, versions: range, new_schema: StructType) -> StructType:
        """Return the merged schema for an append, rejecting schemas incompatible with the table."""
        fields = {field.name: field for field in self._schema(versions)}
        if not self._evolving and set(fields) != set(new_schema.names):
            raise TypeError(
                f"cannot append the columns {new_schema.names} to {list(fields)}"
            )
        for field in new_schema:
            if field.simpleString() != (
                existing := fields.setdefault(field.name, field).simpleString()
            ):
                raise TypeError(
                    f"cannot write {field.simpleString()} to the column {existing}"
                )
        return StructType(
            sorted(fields.values(), key=lambda field: field in self.partitions)
        )


def _format_generation_name(first_version: int) -> str:
    return f"{GENERATION_PREFIX}{first_version:010d}"
