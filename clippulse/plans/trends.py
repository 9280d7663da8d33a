"""Growth metrics and leaderboards computed from the silver windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clippulse.plans.sql_parts import WINDOWS
from clippulse.reports.trends import (
    get_fastest_growing_videos,
    posts_by_horizon,
    top_videos_by_window,
)
from clippulse.sources.archive import AS_OF, load

_HOURLY_COUNTS_SQL = f"""
    SELECT video_id, max(post_count) AS posts,
           (epoch(TIMESTAMP '2025-03-20 12:00:00') - epoch(window_end)) / 3600 AS hours_ago
    FROM ({WINDOWS}) WHERE window_end = date_trunc('hour', window_end)
    GROUP BY video_id, window_end HAVING hours_ago >= 0
"""


def top_growth_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 videos by post growth in the last 24 hours versus the previous 24."""
    return get_fastest_growing_videos(load(spark, data_dir, "window_metrics"), AS_OF)


TOP_GROWTH_VIDEOS_SQL = f"""
SELECT row_number() OVER (ORDER BY growth DESC, current_posts DESC, video_id)::INT AS position, *
FROM (SELECT video_id,
             sum(if(hours_ago < 24, posts, 0))::BIGINT AS current_posts,
             sum(if(hours_ago BETWEEN 24 AND 47, posts, 0))::BIGINT AS previous_posts,
             (current_posts - previous_posts) / greatest(previous_posts, 1) AS growth
      FROM ({_HOURLY_COUNTS_SQL}) WHERE video_id IS NOT NULL GROUP BY video_id)
WHERE current_posts > 0 QUALIFY position <= 200
"""


def engagement_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per video for the last day, last week and all time, without double counting."""
    return posts_by_horizon(load(spark, data_dir, "window_metrics"), AS_OF)


ENGAGEMENT_BY_HORIZON_SQL = f"""
SELECT video_id, sum(if(hours_ago < 24, posts, 0))::BIGINT AS posts_24h,
       sum(if(hours_ago < 168, posts, 0))::BIGINT AS posts_7d, sum(posts)::BIGINT AS posts_total
FROM ({_HOURLY_COUNTS_SQL}) GROUP BY video_id
"""


def trending_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sliding window's top 10 videos by post count, with their share of its posts."""
    return top_videos_by_window(load(spark, data_dir, "window_metrics"))


TRENDING_PER_WINDOW_SQL = f"""
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY post_count DESC, video_id)::INT
           AS position,
       video_id, post_count,
       post_count / nullif(sum(post_count) OVER (PARTITION BY window_end), 0) AS share
FROM (SELECT window_end, video_id, max(post_count) AS post_count FROM ({WINDOWS})
      WHERE video_id IS NOT NULL AND window_end IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""
