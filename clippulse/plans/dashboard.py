"""Plans for dashboard metrics, tables, searches and distributions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clippulse.operators.distribution import percentile_table, range_histogram
from clippulse.plans.inputs import restore_warehouse
from clippulse.plans.sql_parts import PREDICTIONS, WINDOWS
from clippulse.reports import dashboard
from clippulse.reports.labels import engagement_distribution
from clippulse.sources.archive import AS_OF, load

SEARCHES = ("", "K")
KEYWORD = "zumra"
MEASURES = ("engagement_24h", "uniq_authors_est")

# The archive's as-of date, and a date late enough that no video counts as recently active.
LOOKUP_DAYS = (AS_OF.date(), date(2025, 4, 30))


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-decile threshold, the recently active video count and the lookup source."""
    warehouse = restore_warehouse(spark, data_dir, "features", "silver")
    return dashboard.get_summary_metrics(warehouse, AS_OF.date())


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 videos by engagement, with and without a video ID search filter."""
    features_df = load(spark, data_dir, "video_features")
    return _union_reports(
        "search_text",
        SEARCHES,
        lambda term: dashboard.get_top_videos(features_df, term),
    )


TOP_VIDEOS_SQL = """
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY engagement_24h DESC, video_id)::INT
           AS position,
       video_id, engagement_24h, uniq_authors_est, label
FROM (SELECT *, unnest(['', 'K']) AS search_text FROM video_features)
WHERE search_text = '' OR contains(video_id, search_text) QUALIFY position <= 200
"""


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 logged predictions, with and without a video ID search filter."""
    log_df = load(spark, data_dir, "prediction_log")
    return _union_reports(
        "search_text", SEARCHES, lambda term: dashboard.get_latest_scores(log_df, term)
    )


LATEST_PREDICTIONS_SQL = f"""
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY event_time DESC, video_id, score)::INT
           AS position,
       video_id, score, event_time
FROM (SELECT *, unnest(['', 'K']) AS search_text FROM ({PREDICTIONS}))
WHERE search_text = '' OR contains(video_id, search_text) QUALIFY position <= 200
"""


def search_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's video ID substring match count and top match by engagement."""
    requests_df = load(spark, data_dir, "lookup_requests")
    return dashboard.search_videos(requests_df, load(spark, data_dir, "video_features"))


SEARCH_LOOKUPS_SQL = """
SELECT lookup_id, count(engagement_24h) AS matches,
       first(video_id ORDER BY engagement_24h DESC, video_id) AS top_video_id,
       max(engagement_24h) AS top_engagement
FROM lookup_requests
LEFT JOIN video_features ON coalesce(query_text, '') = '' OR contains(video_id, query_text)
GROUP BY lookup_id
"""


def keyword_search_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 videos by count of posts containing ``KEYWORD``, with their engagement."""
    bronze_df = load(spark, data_dir, "bronze_posts")
    return dashboard.search_videos_by_keyword(
        bronze_df, load(spark, data_dir, "video_features"), KEYWORD
    )


KEYWORD_SEARCH_VIDEOS_SQL = f"""
SELECT row_number() OVER (ORDER BY matching_posts DESC, video_id)::INT AS position,
       video_id, matching_posts, engagement_24h
FROM (SELECT video_id, count(DISTINCT post_id) AS matching_posts FROM bronze_posts
      WHERE post_id IS NOT NULL AND video_id IS NOT NULL AND contains(text, '{KEYWORD}')
      GROUP BY video_id)
LEFT JOIN video_features USING (video_id) QUALIFY position <= 200
"""


def recent_active_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos with an active window in the last seven days."""
    return dashboard.active_videos(
        load(spark, data_dir, "window_metrics"), AS_OF.date()
    )


RECENT_ACTIVE_VIDEOS_SQL = f"""
SELECT video_id, count(DISTINCT window_end) AS active_windows, max(window_end) AS last_window_end
FROM ({WINDOWS}) WHERE window_end >= TIMESTAMP '2025-03-13' GROUP BY video_id
"""


def lookup_videos_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each requested ID against recent videos, falling back to gold if there are none."""
    requests_df = load(spark, data_dir, "lookup_requests")
    silver_df = load(spark, data_dir, "window_metrics")
    features_df = load(spark, data_dir, "video_features")

    def run_lookups(as_of: date) -> DataFrame:
        return dashboard.look_up_videos(
            requests_df, dashboard.get_known_videos(silver_df, features_df, as_of)
        )

    return _union_reports("as_of", LOOKUP_DAYS, run_lookups)


LOOKUP_VIDEOS_EXACT_SQL = f"""
WITH asked AS (
    SELECT *, unnest([DATE '2025-03-20', DATE '2025-04-30']) AS as_of
    FROM lookup_requests WHERE query_text != ''),
silver AS ({WINDOWS})
SELECT as_of, lookup_id,
       if(EXISTS (FROM silver WHERE window_end >= as_of - 7), 'recent', 'gold') AS origin,
       if(EXISTS (FROM silver WHERE window_end >= as_of - 7),
          EXISTS (FROM silver WHERE window_end >= as_of - 7 AND video_id = query_text),
          EXISTS (FROM video_features WHERE video_id = query_text)) AS present
FROM asked
"""


def histogram_fixed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos in 30 equal-width engagement buckets up to 10,000, plus underflow and overflow."""
    return dashboard.engagement_histogram(load(spark, data_dir, "video_features"))


HISTOGRAM_FIXED_BUCKETS_SQL = """
SELECT CASE WHEN engagement_24h < 0 THEN 0 WHEN engagement_24h >= 10000 THEN 31
            ELSE 30 * engagement_24h // 10000 + 1 END::INT AS bucket,
       count(*) AS videos
FROM video_features GROUP BY bucket
"""


def histogram_data_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos in 20 equal-width bins over the observed range of each gold measure."""
    histogram_df = range_histogram(load(spark, data_dir, "video_features"), MEASURES)
    return histogram_df.withColumnRenamed("count", "videos")


HISTOGRAM_DATA_RANGE_SQL = """
WITH measured AS (
    UNPIVOT (SELECT engagement_24h::HUGEINT AS engagement_24h,
                    uniq_authors_est::HUGEINT AS uniq_authors_est FROM video_features)
    ON engagement_24h, uniq_authors_est INTO NAME measure VALUE v),
bins AS (
    SELECT *, unnest(range(if(a = b, 1, 20)))::INT AS bin
    FROM (SELECT measure, min(v) AS a, max(v) AS b FROM measured GROUP BY measure))
SELECT bins.measure, bin, a + bin * (b - a) / 20 AS lo, a + (bin + 1) * (b - a) / 20 AS hi,
       count(v) AS videos
FROM bins LEFT JOIN measured
  ON bins.measure = measured.measure AND bin = least(20 * (v - a) // greatest(b - a, 1), 19)
GROUP BY ALL
"""


def engagement_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cumulative distribution of engagement, flagging the top-decile threshold."""
    return engagement_distribution(load(spark, data_dir, "video_features"))


ENGAGEMENT_CDF_SQL = """
SELECT engagement_24h, count(*) AS videos,
       (sum(count(*)) OVER (ORDER BY engagement_24h))::BIGINT AS videos_at_or_below,
       videos_at_or_below / (SELECT count(*) FROM video_features) AS cdf,
       engagement_24h = (SELECT quantile_disc(engagement_24h, 0.9) FROM video_features) AS is_cut
FROM video_features GROUP BY engagement_24h
"""


def engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles 1 through 99 for each gold measure."""
    percentiles_df = percentile_table(load(spark, data_dir, "video_features"), MEASURES)
    return percentiles_df.withColumnRenamed("count", "videos")


def _union_reports(
    param_col: str, values: Sequence, build_report: Callable[..., DataFrame]
) -> DataFrame:
    """Build a report for each value and union the results, with the value as the first column."""
    report_dfs = (
        build_report(value).select(lit(value).alias(param_col), "*") for value in values
    )
    return reduce(DataFrame.unionByName, report_dfs)
