"""Approximate queries backed by persisted Bloom filters and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clippulse.jobs import summaries
from clippulse.jobs.bronze import read_recent_posts
from clippulse.plans.inputs import restore_warehouse
from clippulse.reports.audits import audit_dedup_filter
from clippulse.reports.dashboard import get_known_videos, look_up_videos_in_filter
from clippulse.sources.archive import AS_OF, load
from clippulse.warehouse import Warehouse


def drop_seen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts against a Bloom filter of last week's bronze and audit each id's result."""
    warehouse = restore_warehouse(spark, data_dir, "bronze")
    posts = load(spark, data_dir, "posts")
    bloom_filter = summaries.filter_unseen_posts(warehouse, posts, AS_OF.date())
    return audit_dedup_filter(
        posts, read_recent_posts(warehouse.bronze.read(), AS_OF.date()), bloom_filter
    )


def lookup_videos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ids in a persisted Bloom filter: "possibly present" or "definitely absent"."""
    silver = load(spark, data_dir, "window_metrics")
    known_videos = get_known_videos(
        silver, load(spark, data_dir, "video_features"), AS_OF.date()
    )
    bloom_filter = summaries.build_known_videos_filter(
        Warehouse.scratch(spark), known_videos.ids
    )
    return look_up_videos_in_filter(
        load(spark, data_dir, "lookup_requests"), known_videos.origin, bloom_filter
    )


def daily_filters_locate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bronze partitions that may contain each landed post, using daily Bloom filters."""
    warehouse = restore_warehouse(spark, data_dir, "bronze")
    summaries.update_daily_filters(warehouse)
    return summaries.find_candidate_partitions(
        warehouse, load(spark, data_dir, "posts")
    )


def rolling_unique_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and cumulative distinct authors per video from daily sketches."""
    warehouse = restore_warehouse(spark, data_dir, "bronze")
    summaries.update_author_sketches(warehouse)
    return summaries.rolling_authors(warehouse)


# Uses exact distinct author counts instead of sketch estimates.
ROLLING_AUTHORS_SQL = """
WITH authored AS (FROM bronze_posts WHERE video_id IS NOT NULL AND author_id IS NOT NULL),
days AS (SELECT video_id, ingest_date, count(*) AS day_rows FROM authored GROUP BY ALL)
SELECT days.*,
       count(DISTINCT author_id) FILTER (authored.ingest_date > days.ingest_date - 7) AS authors_7d,
       count(DISTINCT author_id) AS authors_to_date
FROM days JOIN authored
  ON authored.video_id = days.video_id AND authored.ingest_date <= days.ingest_date
GROUP BY ALL
"""
