"""What-if analyses of alternative settings on the archived data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clippulse.jobs.bronze import read_recent_posts
from clippulse.reports import what_if
from clippulse.sources.archive import AS_OF, load


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and posts the stream would drop for each candidate watermark delay."""
    return what_if.losses_by_delay(load(spark, data_dir, "posts"))


WATERMARK_DELAY_TUNING_SQL = """
WITH lags AS (
    SELECT post_id, max(ts // 1000) OVER (
               ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - ts // 1000 AS behind
    FROM posts WHERE post_id IS NOT NULL AND ts IS NOT NULL AND lang = 'en')
SELECT delay_minutes,
       (SELECT count(*) FROM lags) AS total_rows,
       (SELECT count(*) FROM lags WHERE behind >= 60 * delay_minutes) AS late_rows,
       (SELECT count(*) FROM (SELECT min(coalesce(behind, -1)) AS behind FROM lags GROUP BY post_id)
        WHERE behind >= 60 * delay_minutes) AS lost_posts
FROM (SELECT unnest([0, 1, 5, 10, 30, 60, 360, 1440]) AS delay_minutes)
"""


def lookback_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts the daily ingest would duplicate for each candidate lookback period."""
    return what_if.duplicates_by_lookback(load(spark, data_dir, "posts"))


LOOKBACK_TUNING_SQL = """
WITH RECURSIVE landings AS (
    SELECT DISTINCT post_id, make_timestamp(epoch_us(landed_at))::DATE AS day
    FROM posts WHERE post_id IS NOT NULL),
stored AS (
    SELECT unnest([0, 1, 3, 7, 14, 30]) AS lookback_days, post_id, min(day) AS day, 1 AS nth
    FROM landings GROUP BY post_id
    UNION ALL
    SELECT lookback_days, post_id, min(landings.day), nth + 1
    FROM stored JOIN landings USING (post_id)
    WHERE landings.day > stored.day + lookback_days GROUP BY ALL)
SELECT lookback_days, count(*) FILTER (nth = 1) AS posts,
       count(*) FILTER (nth = 2) AS posts_stored_again,
       count(*) FILTER (nth > 1) AS times_stored_again
FROM (SELECT unnest([0, 1, 3, 7, 14, 30]) AS lookback_days) LEFT JOIN stored USING (lookback_days)
GROUP BY lookback_days
"""


def filter_rate_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes and lost posts per false positive rate for a Bloom filter of last week's ids."""
    history = read_recent_posts(load(spark, data_dir, "bronze_posts"), AS_OF.date())
    return what_if.losses_by_filter_rate(load(spark, data_dir, "posts"), history)


def label_cut_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label threshold and the number of positive videos for each candidate quantile."""
    return what_if.labels_by_quantile(load(spark, data_dir, "video_features"))


LABEL_CUT_TUNING_SQL = """
WITH cuts AS (
    SELECT unnest([0.5, 0.75, 0.9, 0.95, 0.99])::DOUBLE AS quantile,
           unnest(quantile_disc(engagement_24h, [0.5, 0.75, 0.9, 0.95, 0.99])) AS cut
    FROM video_features)
SELECT quantile, cut, count(*) AS positives,
       count(*) / (SELECT count(*) FROM video_features) AS positive_share
FROM cuts JOIN video_features ON engagement_24h >= cut GROUP BY quantile, cut
"""
