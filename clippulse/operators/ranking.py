"""Top-N selection, globally or per group, without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, spark_partition_id, struct

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def min_row_by(order_by: Sequence[str], extra_cols: Sequence[str] = ()) -> Column:
    """Aggregate the first row by ``order_by`` (nulls last) into a struct with ``extra_cols``."""
    fields: list[Column | str] = []
    for name in order_by:
        # Structs compare with nulls first, so prefix each value with a null flag to sort them last.
        fields += [isnull(name).alias(f"_lacks_{name}"), name]
    return F.min(
        struct(*fields, *(name for name in extra_cols if name not in order_by))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls last. Null keys form their own group.

    Partial aggregation means each task shuffles one row per key, regardless of duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_df = df.groupBy(*keys).agg(min_row_by(order_by, value_cols).alias("_first"))
    return first_df.select(
        *(f"_first.{name}" if name in value_cols else name for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Null keys form their own group.

    Spark limits each group to ``n`` rows per task before the shuffle, which mitigates skew. That
    optimization only applies below the window group limit threshold, so larger limits get an
    explicit per-partition pass first.
    """

    def limit_groups(input_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return input_df.withColumn(rank_col, rank).filter(col(rank_col) <= n)

    if n >= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        tagged_df = df.withColumn("_task", spark_partition_id())
        df = limit_groups(tagged_df, *keys, "_task").drop("_task", rank_col)
    return limit_groups(df, *keys)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based rank as the first column.

    Each task computes a local top N, so only the final ``n`` rows reach the unpartitioned window.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(rank_col), "*")
