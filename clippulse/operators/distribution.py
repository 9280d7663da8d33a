"""Histograms, cumulative distributions and percentile tables of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    width_bucket,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from clippulse.operators.quantiles import approx_quantile, quantile_rank
from clippulse.operators.running import running_sums
from clippulse.settings import DEFAULTS


def fixed_histogram(
    df: DataFrame, column: str, low: int, high: int, num_bins: int
) -> DataFrame:
    """Return ``bucket, count`` for ``num_bins`` equal-width buckets over ``[low, high)``.

    Buckets are 1-based and empty ones are omitted. Underflow goes to bucket 0, overflow to
    ``num_bins + 1`` and nulls to a null bucket.
    """
    value = col(column)
    in_range_bucket = _bin_index(df, column, lit(low), lit(high), num_bins) + 1
    bucket = (
        when(value < low, 0)
        .when(value >= high, num_bins + 1)
        .otherwise(in_range_bucket)
    )
    return df.groupBy(bucket.alias("bucket")).count()


def range_histogram(
    df: DataFrame, columns: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Return ``measure, bin, lo, hi, count`` for equal-width bins over each column's range.

    Bins are 0-based, empty bins are included, and the last bin includes its upper edge. Null and
    NaN are ignored. A constant column has one bin, and a column without values has none.
    """
    min_value, max_value, last_bin, bin_ = map(
        col, ("least", "greatest", "last_bin", "bin")
    )

    def bin_edge(index: Column) -> Column:
        return min_value + index * (max_value.cast("double") - min_value) / num_bins

    values_df = _unpivot_measures(df, columns)
    ranges_df = (
        values_df.groupBy("measure")
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
        .withColumn("last_bin", when(min_value == max_value, 0).otherwise(num_bins - 1))
    )
    in_range_bin = _bin_index(values_df, "value", min_value, max_value, num_bins)
    assigned_bin = when(col("value") == max_value, last_bin).otherwise(in_range_bin)
    # The broadcast has only one row per column, and the map at most one entry per bin.
    counts_df = (
        values_df.join(broadcast(ranges_df), "measure")
        .groupBy(*ranges_df.columns, assigned_bin.alias("bin"))
        .count()
        .groupBy(*ranges_df.columns)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    return counts_df.withColumn("bin", explode(sequence(lit(0), last_bin))).select(
        "measure",
        "bin",
        bin_edge(bin_).alias("lo"),
        when(bin_ == last_bin, max_value).otherwise(bin_edge(bin_ + 1)).alias("hi"),
        zeroifnull(try_element_at("counts", bin_)).alias("count"),
    )


def cumulative_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``count``, ``running_count`` and ``total_count`` for each distinct non-null value."""
    return running_sums(
        df.dropna(subset=column).groupBy(column).count(), ["count"], column
    )


def is_quantile(quantile: float) -> Column:
    """Return a predicate matching the ``cumulative_counts`` row that holds the exact quantile."""
    last_rank = col("running_count")
    first_rank = last_rank - col("count") + 1
    return quantile_rank(col("total_count"), quantile).between(first_rank, last_rank)


def percentile_table(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULTS.rank_error
) -> DataFrame:
    """Return ``measure, percentile, count, cut`` for percentiles 1-99, from one sketch per column."""
    percentiles = approx_quantile(
        "value", [percent / 100 for percent in range(1, 100)], rank_error
    )
    return (
        _unpivot_measures(df, columns)
        .groupBy("measure")
        .agg(count("*").alias("count"), percentiles.alias("cuts"))
        .selectExpr("measure", "count", "posexplode(cuts) AS (place, cut)")
        .selectExpr("measure", "place + 1 AS percentile", "count", "cut")
    )


def _unpivot_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = df.unpivot([], list(columns), "measure", "value")
    return values_df.filter("value IS NOT NULL AND NOT isnan(value)")


def _bin_index(
    df: DataFrame, column: str, low: Column, high: Column, num_bins: int
) -> Column:
    """Return the 0-based bin index of a value in ``[low, high)``. Integers use exact arithmetic."""
    if not isinstance(df.schema[column].dataType, IntegralType):
        return (width_bucket(column, low, high, lit(num_bins)) - 1).cast("int")
    origin = low.cast("decimal(20, 0)")
    return call_function("div", (col(column) - origin) * num_bins, high - origin).cast(
        "int"
    )
