"""Video engagement trends, computed from silver windows or directly from posts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    unix_micros,
    when,
)

from clippulse.functions.clock import seconds, utc_date, utc_hour
from clippulse.operators.cleaning import deduplicate_posts
from clippulse.operators.ranking import top_n_per_group, top_n_rows
from clippulse.operators.windows import filter_windows_ending_from
from clippulse.settings import DEFAULTS

_DAY = timedelta(days=1)


def window_counts(silver: DataFrame) -> DataFrame:
    """Return ``video_id, window_end, post_count``, keeping the max count of duplicate windows."""
    windows = silver.selectExpr(
        "video_id", "time_window.end AS window_end", "post_count"
    )
    return windows.groupBy("video_id", "window_end").agg(
        F.max("post_count").alias("post_count")
    )


def non_overlapping_window_counts(
    silver: DataFrame, now: datetime, window_size: timedelta = DEFAULTS.window_size
) -> DataFrame:
    """Return ``window_counts`` for tumbling windows up to ``now``, so each post is counted once."""
    is_aligned = unix_micros("window_end") % (seconds(window_size) * 10**6) == 0
    return window_counts(silver).filter(is_aligned & (col("window_end") <= lit(now)))


def posts_by_horizon(
    silver: DataFrame, now: datetime, window_size: timedelta = DEFAULTS.window_size
) -> DataFrame:
    """Return ``posts_24h``, ``posts_7d`` and ``posts_total`` per video, without double counting."""
    return (
        non_overlapping_window_counts(silver, now, window_size)
        .groupBy("video_id")
        .agg(
            _sum_posts_between(now - _DAY, now).alias("posts_24h"),
            _sum_posts_between(now - 7 * _DAY, now).alias("posts_7d"),
            F.sum("post_count").alias("posts_total"),
        )
    )


def get_fastest_growing_videos(
    silver: DataFrame,
    now: datetime,
    count: int = 200,
    period: timedelta = _DAY,
    window_size: timedelta = DEFAULTS.window_size,
) -> DataFrame:
    """Return the videos with the highest relative period-over-period growth in post count."""
    growth = (
        non_overlapping_window_counts(
            filter_windows_ending_from(silver, now - 2 * period), now, window_size
        )
        .filter("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(
            _sum_posts_between(now - period, now).alias("current_posts"),
            _sum_posts_between(now - 2 * period, now - period).alias("previous_posts"),
        )
        .filter("current_posts > 0")
        .selectExpr(
            "*",
            "(current_posts - previous_posts) / greatest(previous_posts, 1) AS growth",
        )
    )
    return top_n_rows(
        growth, [desc("growth"), desc("current_posts"), "video_id"], count
    )


def _sum_posts_between(start: datetime, end: datetime) -> Column:
    in_range = (col("window_end") > lit(start)) & (col("window_end") <= lit(end))
    return F.sum(when(in_range, col("post_count")).otherwise(0))


def top_videos_by_window(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return each window's top videos by post count, with their ``share`` of the window total."""
    counts = window_counts(silver).filter(
        "video_id IS NOT NULL AND window_end IS NOT NULL"
    )
    top_videos = top_n_per_group(
        counts, ["window_end"], [desc("post_count"), "video_id"], count
    )
    totals = counts.groupBy("window_end").agg(F.sum("post_count").alias("total"))
    return top_videos.join(totals, "window_end").selectExpr(
        "window_end",
        "position",
        "video_id",
        "post_count",
        "try_divide(post_count, total) AS share",
    )


def deduplicate_dated_posts(
    landed_posts: DataFrame, language: str = DEFAULTS.language
) -> DataFrame:
    """Deduplicate posts, drop those with no video or time, and add UTC ``event_date``, ``hour``."""
    posts = deduplicate_posts(landed_posts, language=language)
    return posts.filter("video_id IS NOT NULL AND event_time IS NOT NULL").withColumns(
        {"event_date": utc_date("event_time"), "hour": utc_hour("event_time")}
    )


def daily_activity(
    landed_posts: DataFrame, language: str = DEFAULTS.language
) -> DataFrame:
    """Return exact ``post_count``, ``authors`` and ``active_hours`` per event date and video."""
    by_day = deduplicate_dated_posts(landed_posts, language).groupBy(
        "event_date", "video_id"
    )
    return by_day.agg(
        F.count("*").alias("post_count"),
        count_distinct("author_id").alias("authors"),
        # Count hours with a bitmask, since a second distinct aggregate would double the rows.
        expr("bit_count(bit_or(shiftleft(1, hour)))").alias("active_hours"),
    )
