"""Nearest-rank quantiles: the observed value at ascending rank ``ceil(quantile * n)``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    ln,
    percentile_approx,
    sign,
    struct,
)

from clippulse.functions.measures import label_by_threshold, nan_to_null
from clippulse.settings import DEFAULTS

# Buckets per factor of e. The full 64-bit integer range needs fewer than 45,000 buckets.
_LOG_RESOLUTION = 512

# Safety factor on the requested sketch accuracy, since the sketch's ranks are not exact.
_SKETCH_MARGIN = 10


class Bucket(NamedTuple):
    """A histogram bucket with its minimum value, maximum value and count."""

    least: float
    greatest: float
    size: int


def approx_quantile(
    column: str,
    quantile: float | Sequence[float],
    rank_error: float = DEFAULTS.rank_error,
) -> Column:
    """Return an aggregate estimating each quantile within ``rank_error * n`` ranks.

    The result is null if there are no values.
    """
    return percentile_approx(column, quantile, math.ceil(_SKETCH_MARGIN / rank_error))


def quantile_rank(total: Column, quantile: float) -> Column:
    """Return a quantile's rank among ``total`` values, using decimals to avoid off-by-one errors."""
    return ceil(total * lit(Decimal(str(quantile))))


def exact_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Return a numeric column's exact quantile, ignoring null and NaN, or ``None`` without values.

    This avoids a global sort. Each pass builds a logarithmic histogram and narrows to the bucket
    containing the target rank, until that bucket has one distinct value. Count columns need one or
    two passes.
    """
    buckets = build_log_histogram(df, column)
    if not buckets:
        return None
    rank = max(
        1, math.ceil(Decimal(str(quantile)) * sum(bucket.size for bucket in buckets))
    )
    while True:
        bucket, rank = _find_bucket_for_rank(buckets, rank)
        if bucket.least == bucket.greatest:
            return bucket.least
        bucket_df = df.filter(col(column).between(bucket.least, bucket.greatest))
        buckets = build_log_histogram(bucket_df, column, origin=bucket.least)


def label_by_quantile(
    df: DataFrame,
    column: str,
    quantile: float = DEFAULTS.quantile,
    label_col: str = "label",
) -> tuple[DataFrame, float | None]:
    """Label rows at or above the exact quantile as 1, and return the DataFrame and the threshold.

    ``df`` is scanned here and again when the result is evaluated, so it should be cached or stored.
    """
    threshold = exact_quantile(df, column, quantile)
    return df.withColumn(label_col, label_by_threshold(column, threshold)), threshold


def build_log_histogram(
    df: DataFrame, column: str, origin: float = 0, weight: str | None = None
) -> list[Bucket]:
    """Build an ascending logarithmic histogram whose size is bounded regardless of row count.

    Each bucket spans 0.2% of its distance from ``origin``. Unlike a quantile sketch, the histogram
    does not depend on row order or partitioning. Rows are weighted by the ``weight`` column if
    given, and otherwise count once.
    """
    offset = (col("value") - lit(origin)).cast("double")
    row_weight = col(weight) if weight else lit(1)
    buckets_df = (
        df.select(nan_to_null(column).alias("value"), row_weight.alias("times"))
        .dropna()
        .groupBy(sign(offset), floor(ln(F.abs(offset)) * _LOG_RESOLUTION))
        .agg(struct(F.min("value"), F.max("value"), F.sum("times")).alias("bucket"))
    )
    return sorted(Bucket(*row.bucket) for row in buckets_df.select("bucket").collect())


def count_quantile_by_key(
    df: DataFrame, key: str, column: str, quantile: float
) -> DataFrame:
    """Return the exact quantile of a row-count column for each key, as ``key, cut``.

    Each window partition holds only a key's distinct counts. Since ``d`` distinct counts sum to at
    least ``d * (d - 1) / 2``, a key covering a trillion rows has under 1.5 million distinct counts.
    """
    running_window = Window.partitionBy(key).orderBy(column)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = quantile_rank(F.sum("count").over(full_window), quantile)
    return (
        df.groupBy(key, column)
        .count()
        .withColumn("reached", F.sum("count").over(running_window) >= rank)
        .filter("reached")
        .groupBy(key)
        .agg(F.min(column).alias("cut"))
    )


def _find_bucket_for_rank(buckets: Sequence[Bucket], rank: int) -> tuple[Bucket, int]:
    """Return the bucket containing ``rank`` and the relative rank within that bucket."""
    for bucket in buckets:
        if rank <= bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise ValueError("the rows changed between two passes over them")
