"""Plans for classifier training, evaluation and inference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clippulse.jobs import training
from clippulse.models.examples import prepare_examples
from clippulse.models.forecast import forecast
from clippulse.models.logistic import fit_summary
from clippulse.models.selection import (
    latency_by_batch_size,
    expand_by_feature_set,
    trial_predictions,
    trial_results,
)
from clippulse.models.text import score_holdout_by_text, telling_words
from clippulse.plans.inputs import restore_warehouse, run_replay
from clippulse.sources.archive import AS_OF, load
from clippulse.sources.replay import Replay
from clippulse.streaming.scores import MODEL_SCORES, start_model_scores

# Forecast date range. The model is trained on earlier dates.
FORECAST_FROM = date(2025, 3, 15)
FORECAST_UNTIL = date(2025, 3, 18)


def train_and_select_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate three classifiers on the snapshot, flagging those on the Pareto front."""
    results = training.train_and_select(restore_warehouse(spark, data_dir, "features"))
    return results.select("name", "aucpr", "latency_ms", "feat_count", "on_front")


def compare_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's predicted probabilities on the holdout set."""
    trials, holdout = training.compare_on_holdout(
        restore_warehouse(spark, data_dir, "features")
    )
    return trial_predictions(trials, holdout)


def feature_subset_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all nine classifier and feature subset combinations and flag the Pareto front."""
    warehouse = restore_warehouse(spark, data_dir, "features")
    trials, _ = training.compare_on_holdout(warehouse, expand_by_feature_set())
    return trial_results(spark, trials)


def logistic_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the label and return its coefficients and minimum log loss."""
    return fit_summary(prepare_examples(load(spark, data_dir, "video_features")))


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 4-fold CV over three forest depths, then refit the best on all videos and save it."""
    return training.tune_forest(restore_warehouse(spark, data_dir, "features"))


def model_predictions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the best classifier and append its scores for all videos to the prediction log."""
    warehouse = restore_warehouse(spark, data_dir, "features", changing=["predictions"])
    training.promote_best_model(warehouse)
    return training.append_model_scores(warehouse, AS_OF)


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score videos from streamed windows with a saved logistic model, restarting once midway."""
    warehouse = restore_warehouse(spark, data_dir, "features")
    training.publish_logistic(warehouse)
    _, model = training.load_model(warehouse, training.SERVING_LOGISTIC)
    replay = Replay.in_any_order(load(spark, data_dir, "window_metrics"))
    run_replay(
        replay,
        lambda: start_model_scores(warehouse, replay.stream(), model),
        runs=(2, 1),
    )
    return warehouse.table(MODEL_SCORES).read()


def next_day_top_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each day's active videos are in the next day's top decile."""
    return forecast(load(spark, data_dir, "posts"), FORECAST_FROM, FORECAST_UNTIL)


def text_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict positive-class probabilities for the holdout videos using only post text."""
    posts = load(spark, data_dir, "posts")
    features = load(spark, data_dir, "video_features")
    return score_holdout_by_text(posts, features)


def top_tenth_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that distinguish posts about top-decile videos, with their weights."""
    return telling_words(
        load(spark, data_dir, "posts"), load(spark, data_dir, "video_features")
    )


def model_latency_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure scoring latency and throughput per classifier on 1%, 10% and 100% of the snapshot."""
    return latency_by_batch_size(
        prepare_examples(load(spark, data_dir, "video_features"))
    )
