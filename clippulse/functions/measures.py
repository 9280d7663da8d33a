"""Column expressions for scores, labels and cardinality estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    hll_sketch_agg,
    isnan,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from clippulse.settings import DEFAULTS

# Relative standard error of the HyperLogLog++ counts in gold.
APPROX_DISTINCT_RSD = 0.05

# A sketch has 4,096 registers: a standard error of 1.6% in at most 4 KB.
_LOG_REGISTERS = 12


def engagement_score(
    engagement_col: str = "engagement_24h",
    authors_col: str = "uniq_authors_est",
    author_weight: float = DEFAULTS.author_weight,
) -> Column:
    """Return ``r / (r + 1)`` for ``r = engagement + weight * authors``; null if r is null or -1."""
    raw_score = col(engagement_col) + col(authors_col) * float(author_weight)
    return try_divide(raw_score, raw_score + 1)


def label_by_threshold(value_col: str, threshold: Column | float | None) -> Column:
    """Return 1 at or above the threshold (ties are positive), else 0; null if either is null."""
    return (col(value_col) >= lit(threshold)).cast("int")


def estimate_distinct(column: str) -> Column:
    """Estimate the number of distinct non-null values, using 400 bytes per group."""
    return approx_count_distinct(column, APPROX_DISTINCT_RSD)


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored or merged.

    Low-cardinality sketches take only a few bytes, which suits state with many small groups.
    """
    # Values are hashed first because the sketch would ignore an empty string.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _LOG_REGISTERS)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above all numbers."""
    return when(~isnan(column), col(column))
