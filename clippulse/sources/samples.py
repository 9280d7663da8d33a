"""Store and export small samples for manual inspection."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from clippulse.settings import DEFAULTS
from clippulse.sources.landing import JSON_WRITE_OPTIONS
from clippulse.support.folder import Folder

_BUCKET_COLUMN = "key_bucket"
_FETCHED_ROWS = 1000


@dataclass(frozen=True)
class SampleStore:
    """Sampled rows stored as gzipped JSON Lines, supporting key lookups without a full scan.

    Rows are partitioned by hash bucket of the key. Partitioning by key would create millions of
    tiny files, and folder names cannot distinguish ``""`` from null or ``"007"`` from ``7``.
    """

    spark: SparkSession
    folder: str
    key: str
    buckets: int = DEFAULTS.sample_buckets

    def append(self, sample: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Atomically append rows, with ``partition_by`` as additional partition columns."""
        self.publish(self.stage(sample, partition_by))

    def stage(self, sample: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a hidden staging folder and return the run ID to pass to ``publish``."""
        run_id = f"r{uuid.uuid4().hex}"
        bucketed = sample.withColumn(_BUCKET_COLUMN, self._bucket(col(self.key)))
        writer = bucketed.write.partitionBy(*partition_by, _BUCKET_COLUMN).option(
            "compression", "gzip"
        )
        writer.options(**JSON_WRITE_OPTIONS).json(f"{self.folder}/_staged/{run_id}")
        return run_id

    def publish(self, run_id: str) -> None:
        """Make staged rows visible to readers. No-op if they are already published."""
        folder = Folder(self.spark, self.folder)
        if folder.exists(f"_staged/{run_id}"):
            with folder.locked():
                if folder.exists(f"_staged/{run_id}"):
                    folder.rename(f"_staged/{run_id}", f"run={run_id}")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all stored rows."""
        return self._read(schema, lit(True))

    def read_key(self, schema: StructType | str, value: Any) -> DataFrame:
        """Read the rows for one key, which may be ``None``. Only its bucket is scanned."""
        in_bucket = col(_BUCKET_COLUMN) == self._bucket(lit(value))
        return self._read(schema, in_bucket & col(self.key).eqNullSafe(value))

    def _read(self, schema: StructType | str, predicate: Column) -> DataFrame:
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        read_schema = StructType(list(struct.fields)).add(_BUCKET_COLUMN, "integer")
        return (
            self.spark.read.json(self.folder, read_schema)
            .filter(predicate)
            .select(*struct.names)
        )

    def _bucket(self, key: Column) -> Column:
        return pmod(F.hash(key.cast("string")), lit(self.buckets))


def export_head(
    df: DataFrame,
    folder: str,
    count: int = 100,
    file_format: str = "json",
    mode: str = "error",
    order_by: Sequence[Column | str] = (),
) -> None:
    """Export the first ``count`` rows by ``order_by``, or arbitrary rows if no order is given.

    ``mode`` is Spark's save mode; ``"overwrite"`` replaces an earlier export.
    """
    head = (df.orderBy(*order_by) if order_by else df).limit(count)
    if count <= _FETCHED_ROWS:
        # Writing a limit launches a task per input split; collecting stops once it has enough rows.
        head = df.sparkSession.createDataFrame(head.toArrow(), head.schema).coalesce(1)
    options = {"json": JSON_WRITE_OPTIONS, "csv": {"header": True}}.get(file_format, {})
    head.write.save(folder, file_format, mode, **options)
