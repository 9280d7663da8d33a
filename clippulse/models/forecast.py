"""Forecasting which videos will be in the next day's top decile."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log1p,
    unix_date,
    zeroifnull,
)

from clippulse.functions.measures import label_by_threshold
from clippulse.models.classifiers import fit_and_predict, drop_training_summary
from clippulse.models.examples import TARGET, with_target
from clippulse.operators.joins import join_many_to_one
from clippulse.operators.quantiles import count_quantile_by_key
from clippulse.reports.trends import deduplicate_dated_posts
from clippulse.settings import DEFAULTS, Settings
from clippulse.support.scratch import materialize

# The model uses log(1 + x) of these columns, all available by the end of the example's day.
_FEATURE_COLUMNS = (
    "post_count",
    "evening_posts",
    "yesterday_posts",
    "week_posts",
    "week_days",
    "cut",
)
_EVENING_HOUR = 18


def forecast(
    landed_df: DataFrame,
    start_date: date,
    end_date: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the next-day top-decile ``probability`` for each video active in the date range.

    The model is trained only on dates before ``start_date``.
    """
    examples = materialize(build_forecast_examples(landed_df, settings))
    train_df = examples.filter(col("event_date") < lit(start_date))
    scoring_df = examples.filter(col("event_date").between(start_date, end_date))
    predictions = fit_and_predict(fit_forecast, train_df, scoring_df)
    return predictions.select(
        "event_date", "video_id", "post_count", "label", "probability"
    )


def build_forecast_examples(
    landed_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one example per video and active day, labelled by next-day top-quantile membership.

    Posts are aggregated first, so the window functions process only one row per video and date.
    """
    daily_counts = materialize(
        deduplicate_dated_posts(landed_df, settings.language)
        .groupBy("event_date", "video_id")
        .agg(
            count("*").alias("post_count"),
            count_if(col("hour") >= _EVENING_HOUR).alias("evening_posts"),
        )
    )
    thresholds = count_quantile_by_key(
        daily_counts, "event_date", "post_count", settings.quantile
    )
    video_window = Window.partitionBy("video_id").orderBy("day_number")
    past_week_window = video_window.rangeBetween(-7, -1)
    window_cols = {
        "yesterday_posts": F.sum("post_count").over(video_window.rangeBetween(-1, -1)),
        "week_posts": F.sum("post_count").over(past_week_window),
        "week_days": count("*").over(past_week_window),
        "top_tomorrow": F.max("top").over(video_window.rangeBetween(1, 1)),
    }
    examples = (
        join_many_to_one(daily_counts, thresholds, ["event_date"])
        .withColumn("top", label_by_threshold("post_count", col("cut")))
        .withColumn("day_number", unix_date("event_date"))
        .withColumns(window_cols)
        .select(
            "event_date",
            "video_id",
            "post_count",
            zeroifnull("top_tomorrow").alias("label"),
            *(
                log1p(zeroifnull(name)).alias(f"log_{name}")
                for name in _FEATURE_COLUMNS
            ),
        )
    )
    return with_target(examples)


def fit_forecast(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, lightly regularised for stability on small training sets."""
    assembler = VectorAssembler(
        inputCols=[f"log_{name}" for name in _FEATURE_COLUMNS], outputCol="features"
    )
    classifier = LogisticRegression(labelCol=TARGET, regParam=0.01, maxIter=50)
    return drop_training_summary(Pipeline(stages=[assembler, classifier]).fit(examples))
