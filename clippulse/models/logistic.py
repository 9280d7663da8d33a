"""Logistic regression fitted to convergence, for coefficient inspection and serving."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, lit, log1p

from clippulse.models.classifiers import (
    LOGISTIC,
    Trainer,
    get_positive_class_value,
    aggregate_for_candidates,
)
from clippulse.models.examples import TARGET, class_counts, get_example_weight
from clippulse.support.literals import create_literal_df

# The unregularised model, trained until the loss converges.
CONVERGED_LOGISTIC = LOGISTIC.with_params(maxIter=1000, tol=1e-12)

_SUMMARY_SCHEMA = (
    "videos bigint, positives bigint, intercept double, w_engagement double, w_authors double, "
    "log_loss double"
)


def with_log_odds(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a logistic model's ``log_odds`` and ``probability`` of label 1."""
    log_odds = get_positive_class_value("rawPrediction").alias("log_odds")
    predictions = model.transform(df).select(*df.columns, log_odds)
    return predictions.withColumn("probability", expr("1 / (1 + exp(-log_odds))"))


def fit_summary(examples: DataFrame) -> DataFrame:
    """Fit the model and return one row of class counts, unscaled coefficients and mean log loss.

    With a single class there is no finite optimum, so the coefficients and loss are null.
    """
    aggregated_df = aggregate_for_candidates(examples, [CONVERGED_LOGISTIC])
    num_videos, num_positives = class_counts(aggregated_df)
    coefficients, loss = [None] * 3, None
    if 0 < num_positives < num_videos:
        model = Trainer(aggregated_df, [CONVERGED_LOGISTIC]).fit(CONVERGED_LOGISTIC)
        classifier = model.stages[-1]
        coefficients = [
            classifier.intercept,
            *classifier.coefficients.toArray().tolist(),
        ]
        loss = mean_log_loss(model, aggregated_df)
    return create_literal_df(
        examples.sparkSession,
        [(num_videos, num_positives, *coefficients, loss)],
        _SUMMARY_SCHEMA,
    )


def mean_log_loss(model: PipelineModel, examples: DataFrame) -> float:
    """Compute the mean negative log-likelihood, avoiding overflow and loss of precision."""
    logit = col("log_odds")
    loss = log1p(exp(-F.abs(logit))) + greatest(logit, lit(0)) - col(TARGET) * logit
    weight = get_example_weight(examples)
    return (
        with_log_odds(model, examples)
        .agg(F.sum(loss * weight) / F.sum(weight))
        .first()[0]
    )
