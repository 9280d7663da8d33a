"""Pareto fronts over the results of all training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from clippulse.operators.dominance import filter_comparable, with_dominated_by
from clippulse.operators.ranking import first_per_key
from clippulse.operators.skyline import skyline, skyline_layers
from clippulse.support.scratch import materialize

OBJECTIVES = {"aucpr": "max", "latency_ms": "min", "feat_count": "min"}


def best_models(results: DataFrame) -> DataFrame:
    """Return the Pareto-optimal results across AUCPR, latency and feature count."""
    return skyline(results, OBJECTIVES)


def shortlist(results: DataFrame, num_layers: int = 5) -> DataFrame:
    """Return successive Pareto fronts, numbered by ``layer``, to provide fallback candidates."""
    return skyline_layers(results, OBJECTIVES, num_layers)


def compute_dominance_by_run(results: DataFrame) -> DataFrame:
    """Count how many results in the same run dominate each result; ``on_front`` means none do."""
    dominance_counts = with_dominated_by(results, OBJECTIVES, by=["run_id"])
    on_front = (col("dominated_by") == 0).alias("on_front")
    return dominance_counts.select(
        "result_id", "run_id", "name", "dominated_by", on_front
    )


def approximate_pareto_front(results: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Approximate the Pareto front with a small subset, losing less than ``tolerance`` in AUCPR.

    A simple aggregation keeps the lowest-latency result per AUCPR bucket and feature count,
    so the skyline runs on only those few rows.
    """
    bucketed = filter_comparable(results, OBJECTIVES).withColumns(
        {"_band": floor(col("aucpr") / tolerance), "_shortfall": -col("aucpr")}
    )
    order_by = ["latency_ms", "_shortfall", "result_id"]
    fastest = first_per_key(bucketed, ["feat_count", "_band"], order_by).select(
        *results.columns
    )
    return best_models(materialize(fastest))
