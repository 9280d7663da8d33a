"""Weighted shingle sets, probability Jaccard similarity, and ProbMinHash signatures.

Probability Jaccard (Moulton and Jiang, 2018) treats a weighted set as a distribution; with equal
weights it reduces to the standard Jaccard index. It is exactly the probability that two ProbMinHash
signatures (Ertl, 2020) match in any given component.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clippulse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    row_indices,
    positions_in_row,
    row_sums,
    run_start_mask,
)
from clippulse.llm.words import Words, hash_bytes

# Number of bits in each 64-bit draw that select the component. The rest set the inter-arrival time.
_COMPONENT_BITS = 24
_MAX_BURST = 128


class WeightedSet(NamedTuple):
    """Distinct elements in ascending order, and their positive weights."""

    elements: np.ndarray
    weights: np.ndarray


class Shingles:
    """Frequency-weighted shingles of ``width`` words for each text in a batch.

    A shorter text produces a single shingle. For a text with no words, that shingle is the hash of
    the raw text.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = Words.normalized(texts)
        shingle_counts = np.maximum(words.counts - width + 1, 1)
        is_shingle_start = positions_in_row(words.bounds) < np.repeat(
            shingle_counts, words.counts
        )
        offsets = lengths_to_offsets(shingle_counts)
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[np.repeat(words.counts > 0, shingle_counts)] = words.window_hashes(
            width
        )[is_shingle_start]
        for row in np.flatnonzero(words.counts == 0):
            hashes[offsets[row]] = hash_bytes(words.text(row))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            hashes[start:end].sort()

        is_run_start = run_start_mask(hashes)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        self.elements = hashes[run_starts]
        self.weights = np.diff(run_starts, append=len(hashes))
        self.bounds = np.searchsorted(run_starts, offsets)

    def of(self, row: int) -> WeightedSet:
        """Return the weighted shingle set of the text at ``row``."""
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return WeightedSet(self.elements[row_slice], self.weights[row_slice])

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each weighted set."""
        hashes = mix64(self.elements ^ mix64(self.weights.astype(np.uint64)))
        return row_sums(hashes, self.bounds).view(np.int64)

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature with ``size`` components for each set.

        Each element seeds a Poisson process with its weight as the rate. Every arrival is assigned
        to a random component, and each component stores the element that arrives first. An element
        is pruned once its arrival time passes the largest component minimum in its set, since it
        can no longer change the signature. A set of ``n`` elements therefore takes about
        ``n + size * log(size)`` draws instead of ``n * size``.
        """
        n_rows = len(self.bounds) - 1
        min_times = np.full(n_rows * size, np.inf)
        min_elements = np.zeros(n_rows * size, np.uint64)
        elements = self.elements
        rates = self.weights
        row_ids = row_indices(self.bounds)
        last_times, n_draws = np.zeros(len(elements)), 0
        while len(elements):
            # Small sets need many arrivals per element, so draw them in batches of increasing size.
            batch_size = min(n_draws // 3 + 1, _MAX_BURST)
            counters = np.arange(n_draws + 1, n_draws + batch_size + 1, dtype=np.uint64)
            bits = mix64(elements + GOLDEN_GAMMA * counters[:, None])
            uniform = ((bits >> _COMPONENT_BITS) + 0.5) / 2.0 ** (64 - _COMPONENT_BITS)
            times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
            components = (bits & (2**_COMPONENT_BITS - 1)) * size >> _COMPONENT_BITS
            flat_indices = row_ids * size + components.view(np.int64)

            np.minimum.at(min_times, flat_indices.ravel(), times.ravel())
            min_indices = np.nonzero(times == min_times[flat_indices])
            min_elements[flat_indices[min_indices]] = elements[min_indices[1]]

            active = np.flatnonzero(
                times[-1] < min_times.reshape(n_rows, size).max(axis=1)[row_ids]
            )
            elements = elements[active]
            rates = rates[active]
            row_ids = row_ids[active]
            last_times = times[-1, active]
            n_draws = n_draws + batch_size
        return min_elements.reshape(n_rows, size)

    def byte_signatures(self, size: int) -> np.ndarray:
        """Return signatures hashed to one byte per component, with a 1/256 collision rate."""
        salts = np.arange(size, dtype=np.uint64)
        return mix64(self.signatures(size) ^ mix64(salts)).astype(np.uint8)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared elements ``i``."""
    right_indices = np.minimum(
        np.searchsorted(right.elements, left.elements), len(right.elements) - 1
    )
    is_shared = right.elements[right_indices] == left.elements
    x = left.weights[is_shared]
    y = right.weights[right_indices[is_shared]]
    # After sorting by x / y, the maximum is the y term for earlier elements, otherwise the x term.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sums = left.weights.sum() - (np.cumsum(x) - x)
    y_prefix_sums = right.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))
