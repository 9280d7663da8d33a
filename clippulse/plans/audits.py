"""Data quality audits for the landing, bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clippulse.operators.cleaning import deduplicate_posts
from clippulse.plans.sql_parts import (
    DEDUPLICATED_POSTS,
    DEDUPLICATED_BRONZE_POSTS,
    SLIDING_METRICS,
    WINDOWS,
)
from clippulse.reports import audits
from clippulse.sources.archive import load


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's landed rows by outcome: retained, or dropped by a given cleaning rule."""
    return audits.funnel(load(spark, data_dir, "posts"))


CLEANING_FUNNEL_SQL = """
WITH classed AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_date,
           CASE WHEN post_id IS NULL THEN 'no_post_id'
                WHEN lang IS DISTINCT FROM 'en' THEN 'other_lang'
                WHEN row_number() OVER (PARTITION BY post_id, lang ORDER BY landed_at, ts) > 1
                    THEN 'repeats'
                WHEN ts IS NULL THEN 'no_ts'
                ELSE 'counted' END AS fate
    FROM posts)
SELECT landed_date, count(*) AS rows_landed,
       count(*) FILTER (fate = 'no_post_id') AS no_post_id,
       count(*) FILTER (fate = 'other_lang') AS other_lang,
       count(*) FILTER (fate = 'repeats') AS repeats,
       count(*) FILTER (fate = 'no_ts') AS no_ts,
       count(*) FILTER (fate = 'counted') AS counted
FROM classed GROUP BY landed_date
"""


def repeated_post_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate posts in bronze and flag those outside the deduplication lookback window."""
    return audits.find_duplicate_posts(load(spark, data_dir, "bronze_posts"))


REPEATED_POST_AUDIT_SQL = """
SELECT post_id, count(*) AS copies,
       count(DISTINCT (video_id, author_id, text, lang, ts)) AS versions,
       min(ingest_date) AS first_date, max(ingest_date) AS last_date,
       max(gap)::INT AS longest_gap_days, max(gap) > 7 AS beyond_lookback
FROM (SELECT *, ingest_date - lag(ingest_date) OVER (PARTITION BY post_id ORDER BY ingest_date)
                AS gap
      FROM bronze_posts WHERE post_id IS NOT NULL)
GROUP BY post_id HAVING copies > 1
"""


def landing_bronze_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are missing from landing or bronze, or whose content differs between them."""
    landing_df = load(spark, data_dir, "posts")
    return audits.reconcile_bronze(landing_df, load(spark, data_dir, "bronze_posts"))


_POST_VERSIONS_SQL = """
    SELECT post_id, count(*) AS copies,
           list_sort(list(DISTINCT json_array(video_id, author_id, text, lang, ts))) AS versions
    FROM {} WHERE post_id IS NOT NULL GROUP BY post_id
"""

LANDING_BRONZE_RECONCILE_SQL = f"""
SELECT post_id,
       CASE WHEN stored.copies IS NULL THEN 'landing_only'
            WHEN landed.copies IS NULL THEN 'bronze_only' ELSE 'differs' END AS status,
       coalesce(landed.copies, 0) AS landing_rows, coalesce(stored.copies, 0) AS bronze_rows
FROM ({_POST_VERSIONS_SQL.format("posts")}) AS landed
FULL JOIN ({_POST_VERSIONS_SQL.format("bronze_posts")}) AS stored USING (post_id)
WHERE landed.versions IS DISTINCT FROM stored.versions
"""


def unique_authors_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and exact distinct author counts for each video."""
    return audits.author_estimate_errors(load(spark, data_dir, "bronze_posts"))


def counted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated posts used in the metrics, to trace a metric to its source rows."""
    posts_df = deduplicate_posts(load(spark, data_dir, "posts")).filter(
        "event_time IS NOT NULL"
    )
    return posts_df.select(
        "post_id", "video_id", "author_id", "event_time", "landed_at"
    )


COUNTED_POSTS_SQL = f"""
SELECT post_id, video_id, author_id, make_timestamp(second * 1000000) AS event_time,
       make_timestamp(epoch_us(landed_at)) AS landed_at
FROM ({DEDUPLICATED_POSTS}) WHERE ts IS NOT NULL
"""


def ingest_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily ingest volume per source to detect stalled or degraded feeds."""
    return audits.ingest_volumes(load(spark, data_dir, "bronze_posts"))


INGEST_VOLUME_BY_DAY_SQL = """
SELECT ingest_date, source, count(*) AS rows_stored, count(DISTINCT post_id) AS posts,
       count(*) - count(post_id) AS no_post_id, count(*) - count(video_id) AS no_video_id,
       count(*) - count(ts) AS no_ts
FROM bronze_posts GROUP BY ALL
"""


def landing_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily lag from event time to landing time to detect delayed feeds."""
    return audits.summarize_landing_lag(load(spark, data_dir, "posts"))


LANDING_LAG_BY_DAY_SQL = """
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_date,
       count(*) FILTER (behind <= -60) AS ahead,
       count(*) FILTER (behind BETWEEN -59 AND 599) AS within_10_minutes,
       count(*) FILTER (behind BETWEEN 600 AND 3599) AS within_hour,
       count(*) FILTER (behind BETWEEN 3600 AND 86399) AS within_day,
       count(*) FILTER (behind >= 86400) AS later
FROM (SELECT *, epoch_us(landed_at) // 1000000 - ts // 1000 AS behind
      FROM posts WHERE post_id IS NOT NULL AND lang = 'en')
GROUP BY landed_date
"""


def hot_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post, video and author IDs that each account for more than 0.1% of landed rows."""
    return audits.hot_ids(load(spark, data_dir, "posts"))


HOT_ID_AUDIT_SQL = """
SELECT field_name, id, count(*) AS id_rows, (SELECT count(*) FROM posts) AS total_rows
FROM (UNPIVOT (SELECT post_id, video_id, author_id FROM posts)
      ON post_id, video_id, author_id INTO NAME field_name VALUE id)
GROUP BY field_name, id HAVING 1000 * count(*) > (SELECT count(*) FROM posts)
"""


def silver_bronze_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day what a backfill from bronze would change in silver, as a dry run."""
    silver_df = load(spark, data_dir, "window_metrics")
    return audits.reconcile_silver(silver_df, load(spark, data_dir, "bronze_posts"))


SILVER_BRONZE_RECONCILE_SQL = f"""
WITH counted AS ({DEDUPLICATED_BRONZE_POSTS}),
fresh AS ({SLIDING_METRICS}),
stored AS (
    SELECT window_start, window_end, video_id, count(*) AS copies,
           list(DISTINCT post_count) AS counts
    FROM ({WINDOWS}) GROUP BY ALL)
SELECT coalesce(stored.window_end, fresh.window_end)::DATE AS window_date,
       count(*) FILTER (copies IS NULL) AS missing,
       count(*) FILTER (post_count IS NULL) AS unbacked,
       count(post_count) FILTER (counts != [post_count]) AS differing,
       count(post_count) FILTER (counts = [post_count]) AS matching,
       count(*) FILTER (copies > 1) AS repeated
FROM stored FULL JOIN fresh
  ON stored.window_start = fresh.window_start AND stored.window_end = fresh.window_end
 AND stored.video_id IS NOT DISTINCT FROM fresh.video_id
GROUP BY window_date
"""
