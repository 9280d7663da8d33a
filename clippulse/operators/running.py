"""Running aggregates over groups too large for one task.

Rows are split into slices, which are contiguous ranges of the sort order. Each slice is windowed
independently and combined with the aggregate of the preceding slices, computed from one summary
row per slice. Slice IDs are derived from row values, so rows are shuffled only once, for the window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clippulse.support.conf import get_parallelism
from clippulse.support.scratch import materialize

SLICE = "_slice"
_PART = "_part"
_KEY = "_key"
_BOUNDARIES = "_cuts"

# Sampled boundaries produce uneven slices. Using several slices per task balances the load.
_SLICES_PER_TASK = 8


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows evenly by ``order_by`` and add the partition ID as ``SLICE``.

    If ``num_slices`` is omitted, Spark chooses it from the data size. Range boundaries are sampled,
    so the result is materialized to ensure that every consumer sees the same slices.
    """
    ranged_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(ranged_df.withColumn(SLICE, spark_partition_id()))


def running_sums(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Column | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group sum ``total_<column>``.

    ``order_by`` is a value expression, sorted ascending. It must be unique within a group;
    aggregate ties first.
    """
    window = (
        Window.partitionBy(_PART)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": F.sum(name).over(window) + zeroifnull(f"_before_{name}")
        for name in columns
    }
    sliced_df = _with_slice_aggregates(df, columns, F.sum, order_by, by).withColumns(
        running_cols
    )
    return sliced_df.select(
        *df.columns, *running_cols, *(f"total_{name}" for name in columns)
    )


def with_preceding_max(
    df: DataFrame,
    column: str,
    order_by: Column | str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of ``column`` over strictly preceding rows, or null for a group's first row.

    ``order_by`` is a value expression, sorted ascending. It must be unique within a group;
    aggregate ties first.
    """
    window = (
        Window.partitionBy(_PART)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = greatest(F.max(column).over(window), f"_before_{column}")
    sliced_df = _with_slice_aggregates(df, [column], F.max, order_by, by)
    return sliced_df.select(*df.columns, preceding_max.alias(output_col))


def _with_slice_aggregates(
    df: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    order_by: Column | str,
    by: Sequence[str],
) -> DataFrame:
    """Assign slices and add each column's aggregate over preceding slices and the whole group."""
    sliced_df = _with_slice_id(materialize(df), struct(*by, order_by))
    sliced_df = sliced_df.withColumn(_PART, struct(*by, SLICE))
    per_slice_df = sliced_df.groupBy(_PART).agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    window = Window.partitionBy(*(f"{_PART}.{key}" for key in by)).orderBy(
        f"{_PART}.{SLICE}"
    )
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates_df = per_slice_df.select(
        _PART,
        *(
            agg_func(name).over(preceding_frame).alias(f"_before_{name}")
            for name in columns
        ),
        *(agg_func(name).over(full_frame).alias(f"total_{name}") for name in columns),
    )
    return sliced_df.join(aggregates_df, _PART)


def _with_slice_id(df: DataFrame, key: Column) -> DataFrame:
    """Add the index of each row's ``key`` range as ``SLICE``, without shuffling the rows.

    The keys with the smallest hashes serve as range boundaries, giving a deterministic, fixed-size
    uniform sample. Each row is assigned to a range by binary search.
    """
    num_bounds = _SLICES_PER_TASK * get_parallelism(df.sparkSession)
    sample_df = (
        df.select(key.alias("key")).orderBy(xxhash64("key"), "key").limit(num_bounds)
    )
    bounds = sample_df.agg(sort_array(collect_list("key"))).scalar()
    slice_id = col(SLICE)
    sliced_df = df.withColumns({SLICE: lit(0), _KEY: key, _BOUNDARIES: bounds})
    # Use one projection per step, because a higher-order function would not support codegen.
    for power in reversed(range(num_bounds.bit_length())):
        candidate_id = slice_id + 2**power
        can_advance = get(_BOUNDARIES, candidate_id - 1) <= col(_KEY)
        sliced_df = sliced_df.withColumn(
            SLICE, when(can_advance, candidate_id).otherwise(slice_id)
        )
    return sliced_df.drop(_KEY, _BOUNDARIES)
