"""Gold-layer plans for video features and top-decile labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clippulse.functions.clock import utc_midnight
from clippulse.jobs.gold import (
    read_daily_labels,
    merge_new_windows,
    rebuild_features,
    store_daily_labels,
)
from clippulse.plans.inputs import restore_warehouse
from clippulse.plans.sql_parts import DEDUPLICATED_POSTS, WINDOWS
from clippulse.reports.labels import find_label_changes, label_videos
from clippulse.sources.archive import load
from clippulse.warehouse import Warehouse

# The latest window end included in the archived feature snapshot.
SNAPSHOT_HIGH_WATERMARK = utc_midnight(date(2025, 3, 18))


def top_tenth_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact features, top-decile labels and scores per video from the raw posts."""
    return label_videos(load(spark, data_dir, "posts"))


TOP_TENTH_VIDEOS_SQL = f"""
WITH videos AS (
    SELECT *, quantile_disc(engagement, 0.9) OVER () AS cut,
           engagement + 0.1::DOUBLE * authors AS reach
    FROM (SELECT video_id, 12 * count(*) AS engagement
          FROM ({DEDUPLICATED_POSTS}) WHERE ts IS NOT NULL GROUP BY video_id)
    LEFT JOIN (SELECT video_id, count(DISTINCT author_id) AS authors FROM posts GROUP BY video_id)
    USING (video_id))
SELECT video_id, engagement, authors, cut, (engagement >= cut)::INT AS label,
       reach / (reach + 1) AS score
FROM videos
"""


def gold_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the features with engagement from silver and estimated author counts from bronze."""
    warehouse = restore_warehouse(spark, data_dir, "silver", "bronze")
    rebuild_features(warehouse)
    return warehouse.features.read()


# Omits the label and uses exact author counts instead of estimates.
ENGAGEMENT_AND_AUTHORS_SQL = """
FROM (SELECT video_id, sum(post_count)::BIGINT AS engagement_24h FROM window_metrics GROUP BY ALL)
LEFT JOIN (SELECT video_id, count(DISTINCT author_id) AS authors FROM bronze_posts GROUP BY ALL)
USING (video_id)
"""


def gold_features_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the features from silver only, using each video's peak author count estimate."""
    warehouse = restore_warehouse(spark, data_dir, "silver")
    rebuild_features(warehouse, authors_from="silver")
    return warehouse.features.read()


# Omits the label because its threshold is approximate.
ENGAGEMENT_AND_PEAK_AUTHORS_SQL = """
SELECT video_id, sum(post_count)::BIGINT AS engagement_24h,
       max(uniq_users_est) FILTER (video_id IS NOT NULL) AS uniq_authors_est
FROM window_metrics GROUP BY video_id
"""


def features_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge windows past the high watermark into the feature snapshot and recompute labels."""
    warehouse = restore_warehouse(spark, data_dir, "silver", changing=["features"])
    merge_new_windows(warehouse, covers_until=SNAPSHOT_HIGH_WATERMARK)
    return warehouse.features.read()


FEATURES_INCREMENTAL_MERGE_SQL = f"""
WITH merged AS (
    SELECT video_id, (coalesce(engagement_24h, 0) + coalesce(gain, 0))::BIGINT AS engagement_24h,
           uniq_authors_est
    FROM video_features
    FULL JOIN (SELECT video_id, sum(post_count) AS gain FROM ({WINDOWS})
               WHERE window_end > TIMESTAMP '2025-03-18' GROUP BY video_id) USING (video_id)
    WHERE video_id IS NOT NULL)
SELECT *, (engagement_24h >= quantile_disc(engagement_24h, 0.9) OVER ())::INT AS label FROM merged
"""


def daily_top_tenth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily history of each video's post count, author count and top-decile label."""
    warehouse = Warehouse.scratch(spark)
    store_daily_labels(warehouse, load(spark, data_dir, "posts"))
    return read_daily_labels(warehouse)


DAILY_TOP_TENTH_LABELS_SQL = f"""
WITH days AS (
    SELECT make_timestamp(second * 1000000)::DATE AS event_date, video_id,
           count(*) AS post_count, count(DISTINCT author_id) AS authors
    FROM ({DEDUPLICATED_POSTS}) WHERE ts IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL)
SELECT *, (post_count >= cut)::INT AS label
FROM (SELECT *, quantile_disc(post_count, 0.9) OVER (PARTITION BY event_date) AS cut FROM days)
"""


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that would enter or leave the top decile if the snapshot were rebuilt."""
    features = load(spark, data_dir, "video_features")
    return find_label_changes(features, load(spark, data_dir, "window_metrics"))


LABEL_CHANGES_SQL = """
WITH rebuilt AS (
    SELECT *, (new_engagement >= quantile_disc(new_engagement, 0.9) OVER ())::INT AS new_label
    FROM (SELECT video_id, sum(post_count)::BIGINT AS new_engagement
          FROM window_metrics WHERE video_id IS NOT NULL GROUP BY video_id))
SELECT video_id, engagement_24h AS old_engagement, new_engagement, label AS old_label, new_label,
       CASE WHEN new_label = 1 THEN 'entered' ELSE 'left' END AS movement
FROM video_features FULL JOIN rebuilt USING (video_id)
WHERE video_id IS NOT NULL AND coalesce(label = 1, false) != coalesce(new_label = 1, false)
"""
