"""Per-video features computed from window aggregates and posts.

Despite its name, ``engagement_24h`` is the sum of all of a video's window counts. It has no time
limit, and a post counts once per window that it falls in. Use ``reports.trends.posts_by_horizon``
for actual post counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lit, when

from clippulse.functions.measures import estimate_distinct


def aggregate_window_totals(
    silver_df: DataFrame, peak_authors: bool = False
) -> DataFrame:
    """Compute ``engagement_24h`` and ``last_window_end`` per video from batch or streaming windows.

    ``peak_authors`` adds ``uniq_authors_est``, the maximum estimate across the video's windows.
    """
    agg_exprs = [F.sum("post_count").alias("engagement_24h")]
    if peak_authors:
        agg_exprs.append(F.max(author_estimate(silver_df)).alias("uniq_authors_est"))
    agg_exprs.append(F.max("time_window.end").alias("last_window_end"))
    return silver_df.groupBy("video_id").agg(*agg_exprs)


def author_estimate(silver_df: DataFrame) -> Column:
    """Return a window's distinct author estimate from either silver column, or null if absent."""
    estimate_cols = [
        name
        for name in ("uniq_authors_est", "uniq_users_est")
        if name in silver_df.columns
    ]
    return coalesce(*estimate_cols, lit(None).cast("bigint"))


def features_from_silver(silver_df: DataFrame) -> DataFrame:
    """Build features from silver only. As with bronze, a null video id gets no author estimate."""
    unique_authors = when(isnotnull("video_id"), col("uniq_authors_est"))
    return aggregate_window_totals(silver_df, peak_authors=True).withColumn(
        "uniq_authors_est", unique_authors
    )


def count_unique_authors(posts_df: DataFrame, exact: bool = False) -> DataFrame:
    """Count distinct authors per video as ``uniq_authors_est``.

    Falls back to counting distinct posts if there is no ``author_id`` column.
    """
    id_col = "author_id" if "author_id" in posts_df.columns else "post_id"
    distinct_count = count_distinct(id_col) if exact else estimate_distinct(id_col)
    return posts_df.groupBy("video_id").agg(distinct_count.alias("uniq_authors_est"))


def join_authors(totals_df: DataFrame, authors_df: DataFrame) -> DataFrame:
    """Left-join the author counts. The count is null for an unmatched or null ``video_id``.

    Both sides have one row per video, so the join has no key skew.
    """
    return totals_df.join(authors_df, "video_id", "left")
