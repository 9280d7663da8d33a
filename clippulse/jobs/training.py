"""Train classifiers on the gold snapshot and promote the best one for scoring."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clippulse import schemas
from clippulse.functions.clock import epoch_micros, utc_now
from clippulse.models.classifiers import (
    CANDIDATES,
    FOREST,
    Candidate,
    fit,
    with_probability,
)
from clippulse.models.examples import (
    prepare_examples,
    require_both_classes,
    split_holdout,
)
from clippulse.models.logistic import CONVERGED_LOGISTIC
from clippulse.models.selection import Trial, evaluate_candidates, trial_results
from clippulse.models.tuning import DEPTHS, select_best_depth, cross_validate_depths
from clippulse.support.literals import create_literal_df
from clippulse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Results table with one row per trial, across all runs.
MODEL_RESULTS = "model_results"

# The roles under which models are saved.
PROMOTED = "promoted"
TUNED_FOREST = "tuned_forest"
SERVING_LOGISTIC = "serving_logistic"

_FOLD_SCORE_SCHEMA = (
    "max_depth int, fold int, test_videos bigint, test_positives bigint, aucpr double, "
    "chosen boolean"
)


def train_and_select(
    warehouse: Warehouse, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Fit and evaluate the candidates on the full snapshot, flagging those on the Pareto front.

    AUCPR is computed on the training set; use ``compare_on_holdout`` for unbiased estimates.
    """
    examples = prepare_examples(warehouse.features.read())
    trials = evaluate_candidates(examples, examples, candidates)
    record_trials(warehouse, trials)
    return trial_results(warehouse.spark, trials)


def compare_on_holdout(
    warehouse: Warehouse, candidates: Sequence[Candidate] = CANDIDATES
) -> tuple[list[Trial], DataFrame]:
    """Fit and evaluate on a 75/25 split of the videos; return the trials and the holdout set."""
    train, holdout = split_holdout(prepare_examples(warehouse.features.read()))
    trials = evaluate_candidates(train, holdout, candidates)
    record_trials(warehouse, trials)
    return trials, holdout


def record_trials(warehouse: Warehouse, trials: Sequence[Trial]) -> None:
    """Log the trials and their Pareto front, and append them to ``MODEL_RESULTS`` as one run."""
    run_id, rows = epoch_micros(utc_now()), []
    for result_id, trial in enumerate(trials, start=run_id):
        name = trial.candidate.name
        inputs = trial.candidate.inputs
        pareto_status = "off" if any(other.beats(trial) for other in trials) else "on"
        message = "model %s of %s: area %.4f, latency %.0f ms, %s the front"
        log.info(
            message,
            name,
            " and ".join(inputs),
            trial.aucpr,
            trial.latency_ms,
            pareto_status,
        )
        rows.append(
            (result_id, run_id, name, trial.aucpr, trial.latency_ms, len(inputs))
        )
    results = create_literal_df(warehouse.spark, rows, schemas.MODEL_RESULT)
    warehouse.table(MODEL_RESULTS).append(results)


def promote_best_model(
    warehouse: Warehouse, candidates: Sequence[Candidate] = CANDIDATES
) -> str:
    """Save the candidate with the highest holdout AUCPR (the first if tied) and return its name."""
    trials, _ = compare_on_holdout(warehouse, candidates)
    best = max(trials, key=lambda trial: trial.aucpr)
    save_model(warehouse, PROMOTED, best.candidate.name, best.model)
    return best.candidate.name


def append_model_scores(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Log the promoted model's probability for every video; return the rows with ``model_name``."""
    name, model = load_model(warehouse, PROMOTED)
    videos = prepare_examples(warehouse.features.read()).filter("video_id IS NOT NULL")
    scores = with_probability(model, videos).select(
        "video_id", col("probability").alias("score"), lit(run_time).alias("event_time")
    )
    logged_scores = warehouse.predictions.append(scores).read()
    return logged_scores.select(
        "video_id", lit(name).alias("model_name"), "score", "event_time"
    )


def tune_forest(
    warehouse: Warehouse, depths: Sequence[int] = DEPTHS, forest: Candidate = FOREST
) -> DataFrame:
    """Cross-validate ``depths``, save the best forest refit on all videos, and return the scores."""
    examples = prepare_examples(warehouse.features.read()).filter(
        "video_id IS NOT NULL"
    )
    scores = cross_validate_depths(examples, depths, forest)
    best_depth = select_best_depth(scores)
    best_model = fit(examples, forest.with_params(maxDepth=best_depth))
    save_model(warehouse, TUNED_FOREST, forest.name, best_model)
    rows = [(*score, score.max_depth == best_depth) for score in scores]
    return create_literal_df(warehouse.spark, rows, _FOLD_SCORE_SCHEMA)


def publish_logistic(warehouse: Warehouse) -> None:
    """Fit the logistic model to convergence on the whole snapshot, and save it for the stream."""
    examples = prepare_examples(warehouse.features.read())
    require_both_classes(examples)
    save_model(
        warehouse,
        SERVING_LOGISTIC,
        CONVERGED_LOGISTIC.name,
        fit(examples, CONVERGED_LOGISTIC),
    )


def save_model(
    warehouse: Warehouse, role: str, name: str, model: PipelineModel
) -> None:
    """Save to a new folder, then point ``role`` at it, so readers never load a partial model."""
    folder = f"models/{role}-{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{folder}")
    pointer = create_literal_df(
        warehouse.spark, [(name, folder)], "name string, folder string"
    )
    warehouse.table(f"models/{role}").overwrite(pointer)
    log.info("model %s saved as %s", name, role)


def load_model(warehouse: Warehouse, role: str) -> tuple[str, PipelineModel]:
    """Load the latest model saved for ``role`` and return ``(name, model)``."""
    name, folder = warehouse.table(f"models/{role}").read().first()
    return name, PipelineModel.load(f"{warehouse.root}/{folder}")
