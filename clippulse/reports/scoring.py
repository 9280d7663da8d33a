"""Prediction log monitoring. A run consists of all rows that share an ``event_time``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from clippulse.functions.measures import nan_to_null
from clippulse.operators.precision_recall import (
    area_under_curve,
    precision_recall_curve,
)


def max_scores_by_run(predictions: DataFrame) -> DataFrame:
    """Return each video's maximum score per run, or null if all its scores are null or NaN."""
    per_video = predictions.filter("video_id IS NOT NULL").groupBy(
        "event_time", "video_id"
    )
    return per_video.agg(F.max(nan_to_null("score")).alias("score"))


def aucpr_by_run(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each run's exact area under the precision-recall curve against snapshot labels."""
    aucpr = area_under_curve(
        _join_scores_with_labels(predictions, features), ["event_time"]
    )
    return aucpr.withColumnRenamed("rows", "videos")


def latest_run_pr_curve(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Compute precision and recall at every score threshold in the latest run."""
    latest_run_time = predictions.agg(F.max("event_time")).scalar()
    latest_run = predictions.filter(col("event_time") == latest_run_time)
    return precision_recall_curve(_join_scores_with_labels(latest_run, features))


def _join_scores_with_labels(predictions: DataFrame, features: DataFrame) -> DataFrame:
    labels = features.selectExpr("video_id", "label <=> 1 AS positive")
    return (
        max_scores_by_run(predictions)
        .filter("score IS NOT NULL")
        .join(labels, "video_id")
    )


def drift_by_run(predictions: DataFrame) -> DataFrame:
    """Report each run's score drift and counts of videos added and dropped since the previous run.

    Each video is compared with its previous appearance using a window with one row per run.
    Videos last seen in the immediately preceding run count as retained, which avoids a self-join.
    """
    video_window = Window.partitionBy("video_id").orderBy("event_time")
    cohorts = (
        max_scores_by_run(predictions)
        .withColumn("last_seen", lag("event_time").over(video_window))
        .withColumn("change", F.abs(col("score") - lag("score").over(video_window)))
        .groupBy("event_time", "last_seen")
        .agg(
            expr("count(*) AS videos"),
            expr("count(score) AS scored"),
            expr("sum(score) AS score_sum"),
            expr("avg(change) AS change"),
        )
    )
    runs = cohorts.groupBy("event_time").agg(
        expr("sum(videos) AS videos"),
        expr("try_divide(sum(score_sum), sum(scored)) AS mean_score"),
        expr("max(struct(last_seen, videos, change)) AS latest"),
    )
    run_window = Window.orderBy("event_time")
    seen_in_previous_run = col("latest.last_seen") == lag("event_time").over(run_window)
    return runs.withColumns(
        {
            "carried": when(seen_in_previous_run, col("latest")),
            "videos_before": lag("videos", default=0).over(run_window),
        }
    ).selectExpr(
        "event_time",
        "videos",
        "videos - coalesce(carried.videos, 0) AS new_videos",
        "videos_before - coalesce(carried.videos, 0) AS lost_videos",
        "mean_score",
        "carried.change AS mean_abs_change",
    )
