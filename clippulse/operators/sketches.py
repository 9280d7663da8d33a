"""Fixed-size, mergeable sketches for distinct counts and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    unix_date,
    when,
)

from clippulse.functions.measures import distinct_sketch
from clippulse.operators.ranking import top_n_rows


def build_daily_sketches(
    df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Aggregate non-null values per key and day into ``day_rows`` and a HyperLogLog ``sketch``."""
    grouped = df.filter(isnotnull(value_col)).groupBy(key, date_col)
    return grouped.agg(
        count("*").alias("day_rows"), distinct_sketch(value_col).alias("sketch")
    )


def estimate_rolling_distinct(
    sketches_df: DataFrame, key: str, date_col: str, days: int
) -> DataFrame:
    """Replace ``sketch`` with ``rolling`` and ``to_date`` distinct count estimates.

    ``rolling`` covers the last ``days`` days and ``to_date`` is cumulative. Each window partition
    has only one row per date, even for hot keys.
    """
    window = Window.partitionBy(key).orderBy(unix_date(date_col))
    frames = {
        "rolling": window.rangeBetween(1 - days, 0),
        "to_date": window.rangeBetween(Window.unboundedPreceding, 0),
    }
    merged = hll_union_agg("sketch")
    estimates = {
        name: hll_sketch_estimate(merged.over(frame)) for name, frame in frames.items()
    }
    return sketches_df.withColumns(estimates).drop("sketch")


def merge_frequent_items(
    summary_df: DataFrame, counts_df: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Merge exact ``key, count`` rows into a Misra-Gries summary of at most ``capacity`` keys.

    For input counts totaling ``n``, merged in any order, the summary never overestimates and
    underestimates by at most ``n / (capacity + 1)``. Missing keys count as 0 (Agarwal et al., 2012).
    """
    totals_df = (
        summary_df.unionByName(counts_df)
        .groupBy(key)
        .agg(F.sum("count").alias("count"))
    )
    top_df = top_n_rows(totals_df, [desc("count"), key], capacity + 1)
    # Subtract the largest evicted count from every counter. The window covers only the top rows.
    evicted_count = when(col("position") > capacity, col("count")).otherwise(0)
    adjusted_count = col("count") - F.max(evicted_count).over(Window.partitionBy())
    return top_df.select(key, adjusted_count.alias("count")).filter("count > 0")
