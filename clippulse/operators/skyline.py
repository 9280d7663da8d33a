"""Skyline (Pareto front) queries, which select the rows not dominated by any other row.

See ``dominance`` for ``objectives``. Rows with a null or NaN objective are excluded. Rows that tie
on every objective are either all kept or all dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64
from pyspark.sql.types import StructType

from clippulse.operators.dominance import (
    POINTS_PER_TASK,
    Objectives,
    filter_comparable,
    with_dominated_by,
)
from clippulse.operators.dominance_kernel import compute_pareto_layers, iter_chunks
from clippulse.operators.joins import join_many_to_one, join_salted
from clippulse.support.scratch import materialize


def skyline(
    df: DataFrame,
    objectives: Objectives,
    by: Sequence[str] = (),
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the non-dominated rows of each group, preserving all columns."""
    return skyline_layers(df, objectives, 1, by, points_per_task).drop("layer")


def skyline_layers(
    df: DataFrame,
    objectives: Objectives,
    depth: int,
    by: Sequence[str] = (),
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the first ``depth`` Pareto fronts, numbered in ``layer``.

    Each front is the skyline of the rows not in an earlier front. A point's local layer is a lower
    bound on its global layer, so each task can prune points beyond ``depth`` before any shuffle.
    Candidates are repartitioned and pruned again while each pass at least halves their count, until
    they can be ranked in a single task. If too many remain, as with anti-correlated objectives, they
    are ranked in parallel instead. ``df`` is read twice.
    """
    df = filter_comparable(df, objectives)
    point_cols = [*by, *objectives]
    points_df = df.select(*point_cols)
    prev_count = math.inf
    while True:
        pruned_df = _compute_local_layers(
            points_df, objectives, by, depth, points_per_task
        )
        points_df = materialize(pruned_df.drop("layer"))
        count = points_df.count()
        if count <= points_per_task:
            ranked_df = _compute_local_layers(
                points_df.coalesce(1), objectives, by, depth
            )
            return join_many_to_one(df, broadcast(ranked_df), point_cols)
        if count > prev_count / 2:
            ranked_df = _compute_global_layers(
                points_df.distinct(), objectives, by, depth, points_per_task
            )
            return join_salted(df, ranked_df, point_cols)
        num_tasks = math.ceil(count / points_per_task)
        points_df = points_df.repartitionByRange(num_tasks, *by, xxhash64(*objectives))
        prev_count = count


def _compute_local_layers(
    points_df: DataFrame,
    objectives: Objectives,
    by: Sequence[str],
    depth: int,
    chunk_rows: float = math.inf,
) -> DataFrame:
    """Return the distinct points in the first ``depth`` layers of each partition or chunk."""
    objectives_dict = dict(objectives)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches, chunk_rows):
            yield from compute_pareto_layers(
                table, objectives_dict, by, depth
            ).to_batches()

    schema = StructType(list(points_df.schema.fields)).add("layer", "integer")
    return points_df.mapInArrow(rank_partition, schema)


def _compute_global_layers(
    points_df: DataFrame,
    objectives: Objectives,
    by: Sequence[str],
    depth: int,
    points_per_task: int,
) -> DataFrame:
    """Extract successive Pareto fronts by counting each point's dominators across partitions."""
    layers = []
    for layer in range(1, depth + 1):
        dominance_df = materialize(
            with_dominated_by(points_df, objectives, by, points_per_task)
        )
        front_df = dominance_df.filter("dominated_by = 0").drop("dominated_by")
        layers.append(front_df.withColumn("layer", lit(layer)))
        points_df = dominance_df.filter("dominated_by > 0").drop("dominated_by")
    return reduce(DataFrame.unionByName, layers)
