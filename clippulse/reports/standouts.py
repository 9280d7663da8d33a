"""Skyline queries for videos that are Pareto-optimal across multiple metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clippulse.operators.skyline import skyline
from clippulse.reports.trends import daily_activity
from clippulse.settings import DEFAULTS
from clippulse.support.scratch import materialize


def find_skyline_videos(features: DataFrame) -> DataFrame:
    """Compute three skylines over engagement and author count, identified by ``direction``.

    ``max`` maximizes both, ``min`` minimizes both, and ``mixed`` maximizes engagement while
    minimizing authors. All three run in one pass: ``~x`` reverses integer order without overflow.
    """
    stacked = features.filter("video_id IS NOT NULL").selectExpr(
        """stack(3,
            'max', engagement_24h, uniq_authors_est,
            'min', ~engagement_24h, ~uniq_authors_est,
            'mixed', engagement_24h, ~uniq_authors_est) AS (direction, x, y)""",
        "video_id",
        "engagement_24h",
        "uniq_authors_est",
    )
    return skyline(stacked, {"x": "max", "y": "max"}, by=["direction"]).drop("x", "y")


def daily_standouts(
    raw_posts: DataFrame, language: str = DEFAULTS.language
) -> DataFrame:
    """Compute the daily skyline maximizing ``post_count``, ``authors`` and ``active_hours``."""
    objectives = dict.fromkeys(("post_count", "authors", "active_hours"), "max")
    return skyline(
        materialize(daily_activity(raw_posts, language)), objectives, by=["event_date"]
    )
