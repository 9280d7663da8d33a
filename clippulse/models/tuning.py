"""Tuning of the random forest's maximum depth by cross-validation.

MLlib's ``CrossValidator`` is not used because it reports only the mean over the folds, and would
count a fold without positives as a score of 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from clippulse.functions.hashing import assign_fold
from clippulse.models.classifiers import (
    FOREST,
    Candidate,
    Trainer,
    aggregate_for_candidates,
)
from clippulse.models.examples import class_counts
from clippulse.models.selection import area_under_pr
from clippulse.support.threads import parallel_map

DEPTHS = (2, 5, 10)
FOLDS = 4


class FoldScore(NamedTuple):
    """A forest's metrics on one held-out fold; ``aucpr`` is None if the fold has no positives."""

    max_depth: int
    fold: int
    test_videos: int
    test_positives: int
    aucpr: float | None


def cross_validate_depths(
    examples: DataFrame, depths: Sequence[int] = DEPTHS, forest: Candidate = FOREST
) -> list[FoldScore]:
    """Score each depth on each fold. Folds are assigned by video id, so they are reproducible."""
    score_fold = partial(_score_fold, examples, depths=depths, forest=forest)
    scores_by_fold = parallel_map(examples.sparkSession, score_fold, range(FOLDS))
    return [score for scores in scores_by_fold for score in scores]


def select_best_depth(scores: Sequence[FoldScore]) -> int:
    """Return the depth with the highest mean PR AUC, breaking ties by the smallest depth."""

    def compute_mean_aucpr(depth: int) -> float:
        aucpr_values = [
            s.aucpr for s in scores if s.max_depth == depth and s.aucpr is not None
        ]
        return fmean(aucpr_values) if aucpr_values else 0.0

    return max(sorted({score.max_depth for score in scores}), key=compute_mean_aucpr)


def _score_fold(
    examples: DataFrame, fold: int, depths: Sequence[int], forest: Candidate
) -> list[FoldScore]:
    in_fold = assign_fold(folds=FOLDS) == fold
    test_agg = aggregate_for_candidates(examples.filter(in_fold), [forest])
    num_videos, num_positives = class_counts(test_agg)
    if not num_positives:
        return [
            FoldScore(depth, fold, num_videos, num_positives, None) for depth in depths
        ]
    trainer = Trainer(
        aggregate_for_candidates(examples.filter(~in_fold), [forest]), [forest]
    )

    def score_depth(depth: int) -> FoldScore:
        model = trainer.fit(forest.with_params(maxDepth=depth))
        return FoldScore(
            depth,
            fold,
            num_videos,
            num_positives,
            area_under_pr(model, test_agg, forest.inputs),
        )

    return parallel_map(examples.sparkSession, score_depth, depths)
