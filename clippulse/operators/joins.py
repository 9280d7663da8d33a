"""Joins that handle heavy key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from clippulse.support.conf import get_parallelism

# Broadcast size limit. Callers estimate the size of a join side before broadcasting it.
MAX_BROADCAST_BYTES = 64 * 2**20

# Per-entry overhead in a broadcast hash table, excluding the key itself.
_HASH_ENTRY_BYTES = 48

# Keys with roughly this many rows or more are salted, as estimated from a 0.1% sample.
HOT_KEY_ROW_THRESHOLD = 50_000
_SKEW_SAMPLE_FRACTION = 0.001
_MAX_SALTED_KEYS = 1000


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key in ``df`` across tasks, but only if both sides
    come directly from a shuffle, which an aggregate on the join key does not. The null-safe
    comparison is planned on derived keys, which forces a separate shuffle of the lookup side.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(join_keys)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join like ``join_many_to_one``, salting hot keys to handle raw data with many duplicates.

    AQE detects skew by compressed size, and duplicates compress to almost nothing. Hot keys are
    therefore detected up front, at the cost of an extra scan of the key columns of ``df``. Their
    rows are salted by partition id, and the matching lookup row is replicated for each salt value.
    The choice of salted keys affects only partitioning, never the result.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    hot_hashes = _find_hot_values(df, key_hash, hot_rows)
    if not hot_hashes:
        return join_many_to_one(df, lookup_df, join_keys, how)
    num_salts = get_parallelism(df.sparkSession)
    salts_per_key = when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    # Unlike a random salt, the partition id is stable across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return join_many_to_one(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_batch_keys(
    table_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Prefilter a large table before joining it with ``batch_df``.

    If the batch's keys fit in ``max_bytes``, a broadcast semi-join drops non-matching rows during
    the scan so they are never shuffled. Otherwise the table is returned unchanged. ``batch_df`` is
    scanned eagerly and should be cached.
    """
    if not fits_broadcast(batch_df, key, max_bytes):
        return table_df
    return join_many_to_one(
        table_df, broadcast(batch_df.select(key)), [key], "left_semi"
    )


def fits_broadcast(
    df: DataFrame,
    key: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
    total_bytes: int | None = None,
) -> bool:
    """Return whether a broadcast hash table of the keys would fit in ``max_bytes``.

    Pass ``total_bytes``, the sum of ``estimate_hash_entry_bytes``, to avoid scanning ``df``.
    """
    if total_bytes is None:
        [total_bytes] = df.agg(
            zeroifnull(F.sum(estimate_hash_entry_bytes(key)))
        ).first()
    return total_bytes <= max_bytes


def estimate_hash_entry_bytes(key: str) -> Column:
    """Estimate the size in bytes of a row's key in a broadcast hash table."""
    return zeroifnull(octet_length(col(key).cast("string"))) + _HASH_ENTRY_BYTES


def _find_hot_values(df: DataFrame, value: Column, hot_rows: int) -> list[int]:
    sample_counts_df = (
        df.sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(value.alias("value"))
        .count()
    )
    hot_values_df = sample_counts_df.filter(
        col("count") >= hot_rows * _SKEW_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [row.value for row in hot_values_df.take(_MAX_SALTED_KEYS)]
