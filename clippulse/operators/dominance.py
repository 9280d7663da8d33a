"""Pareto dominance counts, computed without pairwise comparisons.

``objectives`` maps numeric columns to ``"max"`` or ``"min"``. A row dominates another in its group
if it is no worse in every objective and better in at least one, so equal rows do not dominate each
other.

The distinct points are sorted best first and range-partitioned into slices that each fit in a task.
A point's dominators are then either in the same slice, where they are counted locally, or in an
earlier one. For a group that spans multiple slices, any two slices fall in opposite halves of
exactly one block of 2, 4, 8, ... slices::

    slices   0   1   2   3
    level 0  [0 | 1] [2 | 3]      the first half of each block contributes weights, and
    level 1  [0   1 | 2   3]      the second half queries how many points are no worse

Within a block the halves are already ordered by the first objective, so each block becomes a group
in a subproblem with one fewer objective. Each point belongs to log2(slices) blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_get,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from clippulse.operators.dominance_kernel import sum_dominator_weights, iter_chunks
from clippulse.operators.joins import join_many_to_one, join_salted
from clippulse.operators.running import SLICE, partition_by_range
from clippulse.support.scratch import materialize

Objectives = Mapping[str, str]

# Approximate number of points each task holds in memory.
POINTS_PER_TASK = 250_000

_WEIGHT = "_weight"
_DOMINATED_BY = "dominated_by"


def filter_comparable(df: DataFrame, objectives: Objectives) -> DataFrame:
    """Drop rows with null or NaN in any objective column."""
    if not objectives or not set(objectives.values()) <= {"max", "min"}:
        raise ValueError(
            f"objectives must map columns to 'max' or 'min', not {dict(objectives)}"
        )
    return df.dropna(subset=list(objectives))


def with_dominated_by(
    df: DataFrame,
    objectives: Objectives,
    by: Sequence[str] = (),
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return comparable rows with ``dominated_by``, the count of dominating rows in their group."""
    df = filter_comparable(df, objectives)
    point_cols = [*by, *objectives]
    points_df = df.groupBy(*point_cols).agg(count("*").alias(_WEIGHT))
    counts_df = _count_dominators(
        points_df, dict(objectives), list(by), points_per_task
    )
    return join_salted(df, counts_df.drop(_WEIGHT), point_cols)


def _count_dominators(
    points_df: DataFrame,
    objectives: dict[str, str],
    by: list[str],
    points_per_task: int,
) -> DataFrame:
    """Add the total weight of each point's dominators. Points must be distinct and weighted."""
    points_df = materialize(points_df)
    num_slices = math.ceil(points_df.count() / points_per_task)
    if num_slices <= 1:
        return _count_within_partitions(points_df.coalesce(1), objectives, by)
    sort_order = [
        desc(c) if direction == "max" else asc(c) for c, direction in objectives.items()
    ]
    sliced_df = partition_by_range(points_df, [*by, *sort_order], num_slices)
    within_slice_df = _count_within_partitions(sliced_df.drop(SLICE), objectives, by)
    cross_slice_df = _count_in_earlier_slices(
        sliced_df, objectives, by, points_per_task
    )
    partial_counts_df = within_slice_df.unionByName(
        cross_slice_df.select(*within_slice_df.columns)
    )
    return partial_counts_df.groupBy(*points_df.columns).agg(
        F.sum(_DOMINATED_BY).alias(_DOMINATED_BY)
    )


def _count_within_partitions(
    points_df: DataFrame, objectives: dict[str, str], by: list[str]
) -> DataFrame:
    """Add the total weight of each point's dominators within the same partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches, math.inf):
            yield from sum_dominator_weights(
                table, objectives, by, _WEIGHT, _DOMINATED_BY
            ).to_batches()

    return points_df.mapInArrow(
        count_partition,
        StructType(list(points_df.schema.fields)).add(_DOMINATED_BY, "long"),
    )


def _count_in_earlier_slices(
    sliced_df: DataFrame,
    objectives: dict[str, str],
    by: list[str],
    points_per_task: int,
) -> DataFrame:
    """Sum dominator weights from earlier slices, with one partial sum per block a point queries."""
    # Column names are unique per recursion depth, since one depth's blocks are the next's groups.
    block_cols = [f"_{part}_{len(objectives)}" for part in ("group", "level", "block")]
    block_points_df = _in_blocks(_filter_multi_slice_groups(sliced_df, by), *block_cols)
    remaining_objectives = dict(list(objectives.items())[1:])
    first_half_weight = F.sum(when(col("_asks"), 0).otherwise(col(_WEIGHT)))
    weighted_df = block_points_df.groupBy(*block_cols, *remaining_objectives).agg(
        first_half_weight.alias(_WEIGHT)
    )
    counts_df = _count_dominators(
        weighted_df, remaining_objectives, block_cols, points_per_task
    )
    # A point in an earlier slice also dominates when it ties on the remaining objectives.
    inclusive_counts_df = counts_df.withColumn(
        _DOMINATED_BY, col(_DOMINATED_BY) + col(_WEIGHT)
    ).drop(_WEIGHT)
    return join_many_to_one(
        block_points_df.filter("_asks"),
        inclusive_counts_df,
        [*block_cols, *remaining_objectives],
    )


def _filter_multi_slice_groups(sliced_df: DataFrame, by: list[str]) -> DataFrame:
    """Keep groups that span multiple slices, adding each group's ``_first`` and ``_last`` slice."""
    # The constant key makes this an equi-join even when there are no grouping columns.
    keyed_df = sliced_df.withColumn("_all", lit(True))
    join_keys = [*by, "_all"]
    spans_df = keyed_df.groupBy(*join_keys).agg(
        F.min(SLICE).alias("_first"), F.max(SLICE).alias("_last")
    )
    # At most one group crosses each boundary, so the broadcast is bounded by the number of slices.
    return join_many_to_one(
        keyed_df, broadcast(spans_df.filter("_first < _last")), join_keys
    ).drop("_all")


def _in_blocks(
    multi_slice_df: DataFrame, group_col: str, level_col: str, block_col: str
) -> DataFrame:
    """Explode each point to one row per level with its block. ``_asks`` flags the second half."""
    num_levels = length(F.bin(col("_last") - col("_first")))
    slice_offset = col(SLICE) - col("_first")
    return multi_slice_df.withColumn(
        level_col, explode(sequence(lit(0), num_levels - 1))
    ).withColumns(
        {
            group_col: col("_first"),
            block_col: call_function("shiftright", slice_offset, col(level_col) + 1),
            "_asks": bit_get(slice_offset, level_col) == 1,
        }
    )
