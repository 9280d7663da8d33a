"""Candidate classifier definitions, training and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark import SparkContext
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clippulse.models.examples import INPUTS, TARGET, WEIGHT, class_counts
from clippulse.models.pooling import (
    compute_bin_edges,
    pool_examples,
    aggregate_examples,
)
from clippulse.support.threads import parallel_map


@dataclass(frozen=True)
class Candidate:
    """A named estimator with its hyperparameters and input columns.

    ``binned`` is set for tree learners, which treat examples in the same quantile bins as
    identical. ``shards`` is set for learners that use bootstrap sampling; see ``pooling``.
    """

    name: str
    estimator: type[Estimator]
    params: Mapping[str, Any]
    inputs: tuple[str, ...] = INPUTS
    binned: bool = False
    shards: int = 1

    @property
    def pooling(self) -> tuple[tuple[str, ...], bool, int]:
        """The settings that determine how the candidate's examples are pooled."""
        return self.inputs, self.binned, self.shards

    def with_params(self, **params: Any) -> Candidate:
        """Return a copy with the given hyperparameters overridden."""
        return replace(self, params={**self.params, **params})


LOGISTIC = Candidate("lr", LogisticRegression, {"maxIter": 50, "regParam": 0.0})
FOREST = Candidate(
    "rf",
    RandomForestClassifier,
    {"numTrees": 200, "maxDepth": 10, "seed": 1, "cacheNodeIds": True},
    binned=True,
    shards=32,
)
BOOSTED = Candidate(
    "gbt", GBTClassifier, {"maxIter": 80, "maxDepth": 6, "seed": 1}, binned=True
)
CANDIDATES = (LOGISTIC, FOREST, BOOSTED)


def aggregate_for_candidates(
    examples: DataFrame, candidates: Sequence[Candidate]
) -> DataFrame:
    """Run ``aggregate_examples`` once, with inputs and shards that cover every candidate."""
    input_cols = sorted({name for c in candidates for name in c.inputs})
    return aggregate_examples(
        examples, input_cols, math.lcm(*(c.shards for c in candidates))
    )


class Trainer:
    """Fits candidates on ``aggregate_for_candidates`` output, sharing pooled data if possible."""

    def __init__(
        self, aggregated_df: DataFrame, candidates: Sequence[Candidate]
    ) -> None:
        spark = aggregated_df.sparkSession
        binned_cols = sorted(
            {name for c in candidates if c.binned for name in c.inputs}
        )
        edges = parallel_map(
            spark, lambda col: compute_bin_edges(aggregated_df, col), binned_cols
        )
        self._edges = dict(zip(binned_cols, edges, strict=True))
        by_pooling = {c.pooling: c for c in candidates}
        pools = parallel_map(
            spark, lambda c: self._pool(aggregated_df, c), by_pooling.values()
        )
        self._pools = dict(zip(by_pooling, pools, strict=True))

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Fit a pipeline that accepts the candidate's raw inputs. Safe to call concurrently."""
        stages, pooled_df = self._pools[candidate.pooling]
        estimator = candidate.estimator(
            labelCol=TARGET, weightCol=WEIGHT, **candidate.params
        )
        return drop_training_summary(PipelineModel([*stages, estimator.fit(pooled_df)]))

    def _pool(
        self, examples: DataFrame, candidate: Candidate
    ) -> tuple[list[Transformer], DataFrame]:
        """Return the stages that build the feature vector, and the transformed, pooled examples."""
        columns, stages = list(candidate.inputs), []
        if candidate.binned:
            bin_cols = [f"{name}_bin" for name in columns]
            edges = [self._edges[name] for name in columns]
            bucketizer = Bucketizer(
                splitsArray=edges, inputCols=columns, outputCols=bin_cols
            )
            examples, columns, stages = (
                bucketizer.transform(examples),
                bin_cols,
                [bucketizer],
            )
        assembler = VectorAssembler(inputCols=columns, outputCol="features")
        return [*stages, assembler], assembler.transform(
            pool_examples(examples, columns, candidate.shards)
        )


def fit(examples: DataFrame, candidate: Candidate) -> PipelineModel:
    """Fit a single candidate."""
    return Trainer(aggregate_for_candidates(examples, [candidate]), [candidate]).fit(
        candidate
    )


def drop_training_summary(model: PipelineModel) -> PipelineModel:
    """Drop the classifier's training summary so it is not serialised with every scoring task.

    The summary references the session, which in Spark 4.1 cannot be serialised once anything in the
    application has used an ``Observation``. PySpark has no public API for dropping it.
    """
    classifier = model.stages[-1]
    if getattr(classifier, "hasSummary", False):
        classifier._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return model


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's predicted ``probability`` of label 1."""
    return model.transform(df).select(
        *df.columns, get_positive_class_value("probability")
    )


def fit_and_predict(
    fit_fn: Callable[[DataFrame], PipelineModel],
    train_df: DataFrame,
    scoring_df: DataFrame,
) -> DataFrame:
    """Fit on ``train_df`` and add ``probability``; with one class, use the smoothed base rate."""
    num_examples, num_positives = class_counts(train_df)
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    return with_probability(fit_fn(train_df), scoring_df)


def get_positive_class_value(vector_col: str) -> Column:
    """Extract the positive-class element of a classifier's output vector, under the same name."""
    return vector_to_array(F.col(vector_col))[1].alias(vector_col)
