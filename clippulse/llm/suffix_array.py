"""Find maximal repeats within each sequence of a batch, using a single suffix array.

The array is built by prefix doubling, sorting only the suffixes that are still tied (Larsson and
Sadakane, 2007). Repeats are derived from its LCP intervals (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clippulse.llm.arrays import row_indices, run_start_mask


class Repeats(NamedTuple):
    """Occurrences of maximal repeats. Occurrences of the same repeat share a ``number``."""

    start: np.ndarray
    length: np.ndarray
    number: np.ndarray


def find_maximal_repeats(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int
) -> Repeats:
    """Find repeats of at least ``min_length`` symbols that cannot be extended left or right.

    An occurrence is omitted if a longer repeat starts at the same position, since it adds no
    coverage. A sequence of ``n`` symbols therefore yields at most ``2 n`` occurrences.
    """
    # Give each sequence a disjoint alphabet and its own sentinel to prevent cross-sequence matches.
    text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
    sequence_ids = row_indices(offsets + np.arange(len(offsets)))
    text += sequence_ids * (text.max(initial=0) + 1)

    suffix_array, lcp = build_suffix_array(text)
    indices, interval_ids, first, last = _lcp_intervals(lcp, min_length)
    # LCP intervals are always right-maximal, and left-maximal if their preceding symbols differ.
    preceding_run_ids = np.cumsum(run_start_mask(text[suffix_array - 1]))
    is_maximal = (preceding_run_ids[first] != preceding_run_ids[last])[interval_ids]
    indices = indices[is_maximal]
    interval_ids = interval_ids[is_maximal]
    starts = suffix_array[np.concatenate([indices - 1, indices])]
    return Repeats(
        starts - sequence_ids[starts],
        np.tile(lcp[indices], 2),
        np.tile(interval_ids, 2),
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's common prefix length (LCP) with its predecessor.

    The last symbol must be a unique sentinel.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int32)
    ranks_by_level = []
    indices = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    while len(indices):
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, indices, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * size
            + rank[suffixes + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank.copy())

    # Level k ranks suffixes by their first 2**k symbols, so it determines one bit of each LCP.
    has_common_prefix = np.flatnonzero(~run_start_mask(symbols[suffix_array]))
    left = suffix_array[has_common_prefix - 1]
    right = suffix_array[has_common_prefix]
    for level in reversed(range(len(ranks_by_level) - 1)):
        matches = np.flatnonzero(
            ranks_by_level[level][left] == ranks_by_level[level][right]
        )
        left[matches] += 2**level
        right[matches] += 2**level
    lcp = np.zeros(size, np.int64)
    lcp[has_common_prefix] = right - suffix_array[has_common_prefix]
    return suffix_array, lcp


def _lcp_intervals(lcp: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Find the LCP intervals with a depth of at least ``min_length``.

    Return the qualifying LCP indices, the innermost interval id for each, and the inclusive left
    and right bounds of every interval.
    """
    depths = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    match_indices = np.flatnonzero(depths)
    scan_indices = np.flatnonzero(depths | np.roll(depths, 1))
    interval_ids = []
    left_bounds = []
    right_bounds = []
    stack = [(0, -1)]
    for index, depth in zip(
        scan_indices.tolist(), depths[scan_indices].tolist(), strict=True
    ):
        left = index - 1
        while stack[-1][0] > depth:
            _, closed_id = stack.pop()
            left, right_bounds[closed_id] = left_bounds[closed_id], index - 1
        if stack[-1][0] < depth:
            stack.append((depth, len(left_bounds)))
            left_bounds.append(left)
            right_bounds.append(index)
        if depth:
            interval_ids.append(stack[-1][1])
    return match_indices, *(
        np.array(values, np.int64)
        for values in (interval_ids, left_bounds, right_bounds)
    )
