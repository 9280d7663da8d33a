"""Shared Spark helpers for corpus operators: Arrow kernels, materialization and sparse joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from clippulse.llm.arrays import iter_slices
from clippulse.operators.joins import MAX_BROADCAST_BYTES
from clippulse.support.folder import TemporaryFolder
from clippulse.support.scratch import get_shared_folder

MEGABYTE = 2**20
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_BYTES = 64


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> Column:
    """Build a document join key that handles null and duplicate ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("digest"),
    )


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = MEGABYTE,
) -> Column:
    """Apply ``kernel`` to ``columns`` as an Arrow UDF.

    Each batch is sliced to about ``size`` bytes of the first column per call, so the kernel's
    memory usage does not depend on the session's Arrow batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for row_slice in iter_slices(inputs[0], size):
                yield kernel(*(values[row_slice] for values in inputs))
            _release_memory()

    input_cols = (
        column.alias(f"input_{index}") for index, column in enumerate(columns)
    )
    return arrow_udf(process_batches, return_type)(struct(*input_cols))


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = MEGABYTE,
) -> DataFrame:
    """Map ``kernel`` over batch slices, like ``apply_arrow_kernel`` but with any output row count.

    The first column must have a variable-length type.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.column(0), size):
                yield kernel(batch[row_slice])
            _release_memory()

    return df.mapInArrow(process_batches, schema)


def with_text_fields(
    docs: DataFrame, kernel: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Apply ``kernel`` to ``text`` and add the resulting struct fields as columns."""
    temp_col = temp_column_name()
    # The generator blocks predicate pushdown, so filters on these fields do not rerun the kernel.
    result = explode(array(apply_arrow_kernel(kernel, schema, sanitized_text())))
    new_cols = {
        field: col(temp_col)[field] for field in StructType.fromDDL(schema).names
    }
    return docs.select("*", result.alias(temp_col)).withColumns(new_cols).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    defaults: Mapping[str, Column],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join columns from ``findings``, which must be materialized and unique on ``key``.

    Unmatched documents get the values in ``defaults``. The corpus is shuffled only if ``findings``
    exceeds ``max_broadcast_bytes``.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    lookup = broadcast_if_small(findings, max_broadcast_bytes).select(
        struct("*").alias(match_col)
    )
    joined = docs.withColumn(key_col, row_key()).join(
        lookup, col(key_col) == col(match_col)["key"], "left"
    )
    new_cols = {
        name: coalesce(col(match_col)[name], value) for name, value in defaults.items()
    }
    return joined.withColumns(new_cols).drop(key_col, match_col)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Scan a materialized DataFrame and add a broadcast hint if it fits within ``max_bytes``."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_BYTES
    [total_bytes] = df.agg(zeroifnull(F.sum(row_bytes))).first()
    return broadcast(df) if total_bytes <= max_bytes else df


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


class Workspace:
    """Stores intermediate results as Parquet in the shared folder so they survive executor loss.

    As a context manager, it deletes them on exit. Otherwise they last until the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and keep the result for the lifetime of the application."""
    return Workspace(df.sparkSession).store(df)


def _release_memory() -> None:
    """Release unused memory that Arrow would otherwise retain, even while the worker is idle."""
    pa.default_memory_pool().release_unused()
