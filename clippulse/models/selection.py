"""Model evaluation and selection by PR AUC, scoring latency and feature count."""

from __future__ import annotations

import timeit
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import le

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clippulse.models.classifiers import (
    CANDIDATES,
    Candidate,
    Trainer,
    aggregate_for_candidates,
    with_probability,
)
from clippulse.models.examples import (
    INPUTS,
    TARGET,
    WEIGHT,
    require_both_classes,
    get_example_weight,
)
from clippulse.support.literals import create_literal_df
from clippulse.support.scratch import cached
from clippulse.support.threads import parallel_map

FEATURE_SETS = {"engagement": INPUTS[:1], "authors": INPUTS[1:], "both": INPUTS}

_TRIAL_SCHEMA = (
    "name string, feature_set string, feat_count int, aucpr double, latency_ms double, "
    "on_front boolean"
)
_TIMING_SCHEMA = "name string, batch_share double, batch_rows bigint, latency_ms double, rows_per_second double"


@dataclass(frozen=True)
class Trial:
    """A fitted candidate with its PR AUC and scoring latency on an evaluation set."""

    candidate: Candidate
    model: PipelineModel
    aucpr: float
    latency_ms: float

    @property
    def costs(self) -> tuple[float, float, int]:
        """The objectives to minimise: negated PR AUC, latency and feature count."""
        return -self.aucpr, self.latency_ms, len(self.candidate.inputs)

    def beats(self, other: Trial) -> bool:
        """Return whether this trial Pareto-dominates ``other``."""
        return self.costs != other.costs and all(map(le, self.costs, other.costs))


def evaluate_candidates(
    train_df: DataFrame,
    test_df: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> list[Trial]:
    """Fit the candidates on ``train_df`` and evaluate on ``test_df``, which may be the same."""
    train_agg = aggregate_for_candidates(train_df, candidates)
    require_both_classes(train_agg)
    trainer = Trainer(train_agg, candidates)
    test_agg = (
        train_agg
        if test_df is train_df
        else aggregate_for_candidates(test_df, candidates)
    )

    def fit_and_evaluate(
        candidate: Candidate,
    ) -> tuple[Candidate, PipelineModel, float]:
        model = trainer.fit(candidate)
        return candidate, model, area_under_pr(model, test_agg, candidate.inputs)

    results = parallel_map(train_df.sparkSession, fit_and_evaluate, candidates)
    with cached(test_df.drop("video_id")) as cached_df:
        # Time the models sequentially on cached data so that only scoring is measured.
        return [
            Trial(candidate, model, aucpr, measure_scoring_latency_ms(model, cached_df))
            for candidate, model, aucpr in results
        ]


def area_under_pr(
    model: PipelineModel, examples: DataFrame, input_cols: Sequence[str] = INPUTS
) -> float:
    """Compute the area under the precision-recall curve over all thresholds; 0 without positives.

    Examples with identical inputs are scored once and weighted by their count.
    """
    if examples.filter(col(TARGET) == 1).isEmpty():
        return 0.0
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability",
        labelCol=TARGET,
        weightCol=WEIGHT,
        metricName="areaUnderPR",
        numBins=0,
    )
    aggregated_df = examples.groupBy(*input_cols, TARGET).agg(
        F.sum(get_example_weight(examples)).alias(WEIGHT)
    )
    return min(evaluator.evaluate(with_probability(model, aggregated_df)), 1.0)


def measure_scoring_latency_ms(
    model: PipelineModel, df: DataFrame, repeats: int = 2
) -> float:
    """Measure the wall-clock time to score every row, using a noop write to force evaluation.

    Returns the fastest of ``repeats`` runs, since the first includes query compilation.
    """
    writer = with_probability(model, df).select("probability").write
    score_all = writer.format("noop").mode("overwrite").save
    return 1000 * min(timeit.repeat(score_all, repeat=repeats, number=1))


def expand_by_feature_set(
    candidates: Sequence[Candidate] = CANDIDATES,
) -> list[Candidate]:
    """Return a copy of each candidate for every feature set in ``FEATURE_SETS``."""
    return [
        replace(c, inputs=cols) for c in candidates for cols in FEATURE_SETS.values()
    ]


def trial_results(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return ``name, feature_set, feat_count, aucpr, latency_ms, on_front`` per trial of a run."""
    feature_set_names = {input_cols: name for name, input_cols in FEATURE_SETS.items()}

    def build_row(trial: Trial) -> tuple:
        name = trial.candidate.name
        input_cols = trial.candidate.inputs
        feature_set = feature_set_names.get(input_cols, "+".join(input_cols))
        on_pareto_front = not any(other.beats(trial) for other in trials)
        return (
            name,
            feature_set,
            len(input_cols),
            trial.aucpr,
            trial.latency_ms,
            on_pareto_front,
        )

    return create_literal_df(
        spark, [build_row(trial) for trial in trials], _TRIAL_SCHEMA
    )


def trial_predictions(trials: Sequence[Trial], examples: DataFrame) -> DataFrame:
    """Return ``name, video_id, label, probability`` for each trial and example."""
    predictions = (
        with_probability(trial.model, examples).select(
            lit(trial.candidate.name).alias("name"), "video_id", "label", "probability"
        )
        for trial in trials
    )
    return reduce(DataFrame.unionByName, predictions)


def latency_by_batch_size(
    examples: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    fractions: Sequence[float] = (0.01, 0.1, 1.0),
    repeats: int = 3,
) -> DataFrame:
    """Return ``name, batch_share, batch_rows, latency_ms, rows_per_second`` per model and batch.

    Models are fitted on all examples. Each batch is a sampled fraction of them, cached to exclude
    read time. The fastest of ``repeats`` runs is reported.
    """
    spark = examples.sparkSession
    aggregated_df = aggregate_for_candidates(examples, candidates)
    require_both_classes(aggregated_df)
    models = parallel_map(spark, Trainer(aggregated_df, candidates).fit, candidates)
    timings = []
    for fraction in fractions:
        with cached(
            examples.drop("video_id").sample(fraction=fraction, seed=0)
        ) as batch_df:
            num_rows = batch_df.count()
            for candidate, model in zip(candidates, models, strict=True):
                latency_ms = measure_scoring_latency_ms(model, batch_df, repeats)
                timings.append(
                    (
                        candidate.name,
                        fraction,
                        num_rows,
                        latency_ms,
                        1000 * num_rows / latency_ms,
                    )
                )
    return create_literal_df(spark, timings, _TIMING_SCHEMA)
