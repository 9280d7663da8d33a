"""Uniform sampling without replacement, by selecting the rows with the lowest random priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, isnull, rand

from clippulse.functions.hashing import hash_priority
from clippulse.operators.ranking import top_n_per_group, top_n_rows

_PRIORITY = "_priority"


def sample_per_key(
    df: DataFrame, key: str, size: int, seed: int, identity: str | None = None
) -> DataFrame:
    """Sample up to ``size`` rows per key, numbered in ``slot``. Null keys form their own group.

    Duplicate rows are separate candidates. If a unique ``identity`` column is given, sampling uses
    its hash, which makes the result independent of partitioning.
    """
    ranked_df = top_n_per_group(
        _with_priority(df, seed, identity), [key], [_PRIORITY], size, "slot"
    )
    return ranked_df.drop(_PRIORITY)


def sample_fixed(
    df: DataFrame, size: int, seed: int, identity: str | None = None
) -> DataFrame:
    """Sample up to ``size`` rows from the whole DataFrame. See ``sample_per_key`` for details."""
    return top_n_rows(
        _with_priority(df, seed, identity), [_PRIORITY], size, "slot"
    ).drop(_PRIORITY)


def with_group_size(
    sample_df: DataFrame, source_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add each key's source row count to the sample. Reads only the key column of ``source_df``."""
    sizes_df = source_df.groupBy(key).agg(count("*").alias(output_col))
    # Count null keys separately, because a null-safe join would reshuffle the sample.
    null_count = source_df.filter(isnull(key)).agg(count("*")).scalar()
    return sample_df.join(sizes_df, key, "left").withColumn(
        output_col, coalesce(output_col, null_count)
    )


def _with_priority(df: DataFrame, seed: int, identity: str | None) -> DataFrame:
    return df.withColumn(
        _PRIORITY, hash_priority(identity, seed) if identity else rand(seed)
    )
