"""Sample lattice paths without replacement using A* search with Gumbel noise.

Adding Gumbel noise to each path's log-probability and taking the top ``k`` yields a sample without
replacement. There are too many paths to perturb individually, but the maximum perturbed score of a
set of paths is itself Gumbel-distributed, with the set's total log-probability as its location.
Sets are therefore split top-down in best-first order, and each subset's score is sampled
conditional on the maximum (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019).
The heuristic is exact because the lattice provides the total probability of every set.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from clippulse.llm.piece_lattice import Lattice


class Sample(NamedTuple):
    """A sampled path. ``onward[i]`` is the log-probability of the suffix ``edges[i:]``."""

    edges: np.ndarray
    onward: np.ndarray
    perturbed: float


class _PathSet(NamedTuple):
    """The paths that share the first ``depth`` edges of ``sample`` and then take edge ``turn``.

    If ``turn`` is ``None``, the set contains every path with that prefix except the sample itself.
    """

    sample: Sample
    depth: int
    turn: int | None = None


class GumbelSearch:
    """Gumbel top-k search over the lattice paths of a single text.

    The best path in a set is sampled by a random walk from the set's prefix. Lattice segments are
    independent, so those after a branch are taken from ``walks``. For each sample to be drawn,
    ``walks`` holds the edges and segment offsets of a separate walk through the entire text.
    """

    def __init__(
        self,
        lattice: Lattice,
        walks: Sequence[tuple[np.ndarray, np.ndarray]],
        seed: int,
    ) -> None:
        self._lattice = lattice
        self._walks = walks
        self._random = random.Random(seed).random
        self._frontier: list[tuple[float, int, _PathSet]] = []
        self._serial = count()
        self._samples: list[Sample] = []

    def run(self) -> list[tuple[Sample, float]]:
        """Return ``(sample, log inclusion probability)`` pairs by descending perturbed score.

        The inclusion probability is the chance that a path's perturbed score exceeds the highest
        unsampled score. Weighting samples by its inverse gives an unbiased estimate of a sum over
        all paths.
        """
        edges, bounds = self._walks[0]
        self._emit(edges[bounds[0] : bounds[-1]], 0, self._gumbel())
        while self._frontier and len(self._samples) < len(self._walks):
            cost, _, paths = heapq.heappop(self._frontier)
            if paths.turn is None:
                self._split(paths, -cost)
            else:
                self._emit(self._complete(paths), paths.depth + 1, -cost)
        threshold = -self._frontier[0][0] if self._frontier else -math.inf
        return [
            (sample, _gumbel_log_survival(sample.onward[0] - threshold))
            for sample in self._samples
        ]

    def _emit(self, edges: np.ndarray, depth: int, score: float) -> None:
        """Record a path as the best of those sharing its first ``depth`` edges; queue the rest."""
        suffix_log_probs = np.zeros(len(edges) + 1)
        suffix_log_probs[:-1] = self._lattice.log_prob.take(edges[::-1]).cumsum()[::-1]
        self._samples.append(sample := Sample(edges, suffix_log_probs, score))
        for remaining, log_mass in _remaining_paths(sample, depth):
            self._push(remaining, self._below(score, log_mass))

    def _split(self, paths: _PathSet, score: float) -> None:
        """Split ``paths`` by whether they diverge from the sample at the next edge or later."""
        lattice, (sample, depth, _) = self._lattice, paths
        sampled_edge = sample.edges[depth]
        suffix_log_probs = sample.onward
        node = lattice.origin[sampled_edge]
        subsets = [
            (
                _PathSet(sample, depth, edge),
                suffix_log_probs[0] - suffix_log_probs[depth] + lattice.log_prob[edge],
            )
            for edge in range(lattice.first[node], lattice.first[node + 1])
            if edge != sampled_edge
        ]
        subsets += _remaining_paths(sample, depth + 1)
        best, _ = max(subsets, key=lambda subset: subset[1] + self._gumbel())
        for subset, log_mass in subsets:
            self._push(
                subset, score if subset is best else self._below(score, log_mass)
            )

    def _complete(self, paths: _PathSet) -> np.ndarray:
        lattice = self._lattice
        prefix = paths.sample.edges[: paths.depth]
        branch = [paths.turn]
        while node := lattice.target[branch[-1]]:
            edge = lattice.first[node]
            uniform = self._random()
            while uniform >= lattice.cumulative[edge]:
                edge += 1
            branch.append(edge)
        next_segment = len(prefix) - np.count_nonzero(lattice.target.take(prefix)) + 1
        edges, bounds = self._walks[len(self._samples)]
        return np.concatenate(
            [prefix, np.int32(branch), edges[bounds[next_segment] : bounds[-1]]]
        )

    def _push(self, paths: _PathSet, score: float) -> None:
        heapq.heappush(self._frontier, (-score, next(self._serial), paths))

    def _gumbel(self) -> float:
        return -math.log(-math.log(self._random() or math.ulp(0)))

    def _below(self, upper_bound: float, log_mass: float) -> float:
        """Sample a path set's maximum score from a Gumbel truncated at ``upper_bound``."""
        untruncated = log_mass + self._gumbel()
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )


def _remaining_paths(sample: Sample, depth: int) -> list[tuple[_PathSet, float]]:
    """Return the set of other paths with the sample's prefix, if any, and its log-probability."""
    if sample.onward[depth] == 0:
        return []
    prefix_log_prob = sample.onward[0] - sample.onward[depth]
    return [
        (_PathSet(sample, depth), prefix_log_prob + _log1mexp(sample.onward[depth]))
    ]


def _log1mexp(log_prob: float) -> float:
    return math.log(-math.expm1(log_prob))


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that ``margin`` plus Gumbel noise is positive."""
    return margin if margin < -40 else _log1mexp(-math.exp(min(margin, 40)))
