"""Exact precision-recall curves, for any number of groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    isnull,
    lit,
    struct,
    try_divide,
)

from clippulse.operators.running import running_sums


def precision_recall_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one curve point per distinct ``score``, highest first.

    The input needs a boolean ``positive`` label. Rows with tied scores share a threshold.
    ``recall`` is null for a group without positives.
    """
    return _compute_threshold_metrics(scored_df, by).select(
        *by,
        col("running_steps").alias("position"),
        col("score").alias("threshold"),
        col("running_rows").alias("selected"),
        col("running_positives").alias("true_positives"),
        "precision",
        try_divide("running_positives", "total_positives").alias("recall"),
    )


def area_under_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``rows``, ``positives`` and ``aucpr`` per group. The area is null without positives.

    Uses the trapezoidal rule, starting from recall 0 at the first point's precision.
    """
    # Derive the previous precision from the current running sums to avoid a second window.
    prev_precision = expr(
        "try_divide(running_positives - positives, running_rows - rows)"
    )
    mean_precision = (col("precision") + coalesce(prev_precision, "precision")) / 2
    area = try_divide(F.sum(col("positives") * mean_precision), F.sum("positives"))
    totals = (F.sum(name).alias(name) for name in ("rows", "positives"))
    return (
        _compute_threshold_metrics(scored_df, by)
        .groupBy(*by)
        .agg(*totals, area.alias("aucpr"))
    )


def _compute_threshold_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    score_counts_df = scored_df.groupBy(*by, "score").agg(
        count("*").alias("rows"),
        count_if("positive").alias("positives"),
        lit(1).alias("steps"),
    )
    score_desc = struct(isnull("score"), ~isnan("score"), -col("score"))
    cumulative_df = running_sums(
        score_counts_df, ["rows", "positives", "steps"], score_desc, by
    )
    return cumulative_df.withColumn(
        "precision", col("running_positives") / col("running_rows")
    )
