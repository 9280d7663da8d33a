"""Top-decile video labels based on exact quantile thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from clippulse.functions.measures import label_by_threshold, engagement_score
from clippulse.operators.cleaning import deduplicate_posts
from clippulse.operators.distribution import cumulative_counts, is_quantile
from clippulse.operators.features import (
    join_authors,
    count_unique_authors,
    aggregate_window_totals,
)
from clippulse.operators.joins import join_many_to_one
from clippulse.operators.quantiles import count_quantile_by_key, label_by_quantile
from clippulse.reports.trends import daily_activity
from clippulse.settings import DEFAULTS, Settings
from clippulse.support.scratch import materialize


def label_videos(raw_posts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute exact ``engagement``, ``authors``, ``cut``, ``label`` and ``score`` from raw posts.

    Every post falls in the same number of sliding windows, so the sum over a video's windows is a
    multiple of its post count and no window aggregation is needed.
    """
    windows_per_post, remainder = divmod(settings.window_size, settings.window_slide)
    if remainder:
        raise ValueError("window_size must be a multiple of window_slide")
    engagement = (
        deduplicate_posts(raw_posts, language=settings.language)
        .filter("ts IS NOT NULL")
        .groupBy("video_id")
        .agg((count("*") * windows_per_post).alias("engagement"))
    )
    authors = count_unique_authors(raw_posts, exact=True).withColumnRenamed(
        "uniq_authors_est", "authors"
    )
    videos = materialize(join_authors(engagement, authors))
    labelled, threshold = label_by_quantile(videos, "engagement", settings.quantile)
    return labelled.select(
        *videos.columns,
        lit(threshold).cast("bigint").alias("cut"),
        "label",
        engagement_score("engagement", "authors", settings.author_weight).alias(
            "score"
        ),
    )


def label_days(raw_posts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count daily posts and authors per video, labelled against each day's post count threshold."""
    daily_counts = materialize(
        daily_activity(raw_posts, settings.language).drop("active_hours")
    )
    thresholds = count_quantile_by_key(
        daily_counts, "event_date", "post_count", settings.quantile
    )
    with_threshold = join_many_to_one(daily_counts, thresholds, ["event_date"])
    return with_threshold.withColumn(
        "label", label_by_threshold("post_count", col("cut"))
    )


def find_label_changes(
    features: DataFrame, silver: DataFrame, quantile: float = DEFAULTS.quantile
) -> DataFrame:
    """Return videos that would enter or leave the positive class in a rebuild from ``silver``."""
    totals = aggregate_window_totals(silver.filter("video_id IS NOT NULL"))
    new_engagement = materialize(
        totals.selectExpr("video_id", "engagement_24h AS new_engagement")
    )
    new_labels, _ = label_by_quantile(
        new_engagement, "new_engagement", quantile, "new_label"
    )
    old_labels = features.filter("video_id IS NOT NULL").selectExpr(
        "video_id", "engagement_24h AS old_engagement", "label AS old_label"
    )
    return (
        old_labels.join(new_labels, "video_id", "full")
        .filter("(old_label <=> 1) != (new_label <=> 1)")
        .select(
            "video_id", "old_engagement", "new_engagement", "old_label", "new_label"
        )
        .withColumn("movement", expr("if(new_label <=> 1, 'entered', 'left')"))
    )


def engagement_distribution(
    features: DataFrame, quantile: float = DEFAULTS.quantile
) -> DataFrame:
    """Compute the exact CDF of engagement; ``is_cut`` marks the value at ``quantile``."""
    return cumulative_counts(features, "engagement_24h").select(
        "engagement_24h",
        expr("count AS videos"),
        expr("running_count AS videos_at_or_below"),
        expr("running_count / total_count AS cdf"),
        is_quantile(quantile).alias("is_cut"),
    )
