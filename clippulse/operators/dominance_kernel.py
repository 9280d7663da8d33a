"""Executor-side kernel for the dominance operators, processing one bounded Arrow table at a time.

This is a vectorised version of Bentley's multidimensional divide and conquer (1980). It needs a few
sorts per level and no pairwise comparisons.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: float
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of about ``chunk_size`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def compute_pareto_layers(
    points: pa.Table, objectives: Mapping[str, str], by: Sequence[str], depth: int
) -> pa.Table:
    """Return the distinct points in each group's first ``depth`` Pareto fronts, with ``layer``."""
    row_indices, group_ids, ranks = _sorted_ranks(points, objectives, by)
    remaining = np.flatnonzero(_row_change_mask(np.column_stack([group_ids, ranks])))
    layers = np.zeros(len(row_indices), np.int32)
    for layer in range(1, depth + 1):
        if not len(remaining):
            break
        scores = len(row_indices) + 1 - ranks[remaining, -1]
        best_scores = _aggregate_dominators(
            group_ids[remaining],
            ranks[remaining, 1:-1],
            scores,
            _exclusive_prefix_max,
            np.maximum,
        )
        layers[remaining[best_scores < scores]] = layer
        remaining = remaining[best_scores >= scores]
    return points.take(row_indices[layers > 0]).append_column(
        "layer", pa.array(layers[layers > 0])
    )


def sum_dominator_weights(
    points: pa.Table,
    objectives: Mapping[str, str],
    by: Sequence[str],
    weight_col: str,
    output_col: str,
) -> pa.Table:
    """Add the sum of ``weight_col`` over each point's dominators. Points must be distinct."""
    row_indices, group_ids, ranks = _sorted_ranks(points, objectives, by)
    weights = points[weight_col].to_numpy()[row_indices]
    totals = _aggregate_dominators(
        group_ids, ranks[:, 1:], weights, _exclusive_prefix_sum, np.add
    )
    return points.take(row_indices).append_column(output_col, pa.array(totals))


def _sorted_ranks(
    points: pa.Table, objectives: Mapping[str, str], by: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, group ids and dense ranks (1 is best), sorted with dominators first."""

    def dense_rank(column: str) -> np.ndarray:
        order = "descending" if objectives.get(column) == "max" else "ascending"
        return pc.rank(
            points[column].combine_chunks(), order, tiebreaker="dense"
        ).to_numpy()

    ranks = np.column_stack(
        [dense_rank(column) for column in (*by, *objectives)]
    ).astype(np.int64)
    row_indices = np.lexsort(ranks.T[::-1])
    return (
        row_indices,
        np.cumsum(_row_change_mask(ranks[row_indices, : len(by)])),
        ranks[row_indices, len(by) :],
    )


def _row_change_mask(matrix: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    return np.concatenate([[True], (matrix[1:] != matrix[:-1]).any(axis=1)])


def _aggregate_dominators(
    group_ids: np.ndarray,
    ranks: np.ndarray,
    values: np.ndarray,
    prefix_scan: Callable,
    combine: np.ufunc,
) -> np.ndarray:
    """For each row, aggregate the values of earlier rows in its group that rank no worse.

    Values must be non-negative. Any two rows fall in opposite halves of exactly one block of
    2, 4, 8, ... rows. Sorting a block by the first rank encodes that rank in the row order, which
    leaves a subproblem with one fewer dimension.
    """
    start = np.searchsorted(group_ids, group_ids, "left")
    if ranks.shape[1] == 0:
        return prefix_scan(values, start)
    group_sizes = np.searchsorted(group_ids, group_ids, "right") - start
    positions = np.arange(len(group_ids)) - start
    result = np.zeros_like(values)
    half_size = 1
    while (indices := np.flatnonzero(group_sizes > half_size)).size:
        block_ids = indices - positions[indices] % (2 * half_size)
        indices = indices[
            np.argsort(
                block_ids * (ranks[:, 0].max() + 1) + ranks[indices, 0], kind="stable"
            )
        ]
        in_second_half = (positions[indices] & half_size) > 0
        first_half_values = np.where(in_second_half, 0, values[indices])
        partials = _aggregate_dominators(
            block_ids, ranks[indices, 1:], first_half_values, prefix_scan, combine
        )
        result[indices[in_second_half]] = combine(
            result[indices[in_second_half]], partials[in_second_half]
        )
        half_size *= 2
    return result


def _exclusive_prefix_sum(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(values) - values
    return prefix_sums - prefix_sums[start]


def _exclusive_prefix_max(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    # Offset each group above all earlier ones so a single running maximum works for every group.
    offsets = start * (values.max() + 1)
    running_max = np.maximum.accumulate(values + offsets)
    return np.maximum(np.concatenate([[0], running_max[:-1]]) - offsets, 0)
