"""Queries for the dashboard's metrics, tables and searches."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
)

from clippulse.functions.clock import utc_midnight
from clippulse.operators.bloom import BloomFilter
from clippulse.operators.distribution import fixed_histogram
from clippulse.operators.joins import join_salted
from clippulse.operators.membership import with_presence
from clippulse.operators.quantiles import approx_quantile
from clippulse.operators.ranking import min_row_by, top_n_rows
from clippulse.operators.substring import filter_contains, explode_candidate_substrings
from clippulse.operators.windows import filter_windows_ending_from
from clippulse.settings import DEFAULTS, Settings
from clippulse.support.scratch import materialize
from clippulse.warehouse import Warehouse

MAX_TABLE_ROWS = 200

# Range and bucket count of the engagement histogram.
HISTOGRAM_LOW = 0
HISTOGRAM_HIGH = 10_000
HISTOGRAM_BUCKETS = 30


def get_summary_metrics(
    warehouse: Warehouse, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row of ``videos, engagement_cut, recent_videos, lookup_origin``.

    Null video ids count as one recent video. Raises ``TableNotFoundError`` if a table is missing.
    """
    recent_windows = get_recent_windows(
        warehouse.silver.read(), as_of, settings.lookback_days
    )
    recent_video_count = (
        recent_windows.select("video_id").distinct().agg(count("*")).scalar()
    )
    threshold = approx_quantile(
        "engagement_24h", settings.quantile, settings.rank_error
    )
    return (
        warehouse.features.read()
        .agg(count("*").alias("videos"), threshold.alias("engagement_cut"))
        .withColumn("recent_videos", recent_video_count)
        .withColumn("lookup_origin", expr("if(recent_videos > 0, 'recent', 'gold')"))
    )


def engagement_histogram(features: DataFrame) -> DataFrame:
    """Count videos per bucket: 1 to 30 cover 0 to 10,000, 0 is underflow and 31 is overflow."""
    bucket_spec = (HISTOGRAM_LOW, HISTOGRAM_HIGH, HISTOGRAM_BUCKETS)
    return fixed_histogram(features, "engagement_24h", *bucket_spec).withColumnRenamed(
        "count", "videos"
    )


def get_top_videos(
    features: DataFrame, search: str = "", limit: int = MAX_TABLE_ROWS
) -> DataFrame:
    """Return the top videos whose id contains ``search``, ranked by engagement and then id."""
    order_by = [desc("engagement_24h"), asc_nulls_last("video_id")]
    return top_n_rows(filter_contains(features, "video_id", search), order_by, limit)


def get_latest_scores(
    predictions: DataFrame, search: str = "", limit: int = MAX_TABLE_ROWS
) -> DataFrame:
    """Return the latest predictions whose video id contains ``search``. Videos may repeat."""
    order_by = [desc("event_time"), asc_nulls_last("video_id"), asc_nulls_last("score")]
    return top_n_rows(filter_contains(predictions, "video_id", search), order_by, limit)


def get_recent_windows(
    silver: DataFrame, as_of: date, lookback_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Return windows that end at or after UTC midnight ``lookback_days`` days before ``as_of``."""
    return filter_windows_ending_from(
        silver, utc_midnight(as_of - timedelta(days=lookback_days))
    )


def active_videos(
    silver: DataFrame, as_of: date, lookback_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Return the distinct window count and latest window end for each recently active video."""
    window_ends = get_recent_windows(silver, as_of, lookback_days).selectExpr(
        "video_id", "time_window.end AS window_end"
    )
    return (
        window_ends.distinct()
        .groupBy("video_id")
        .agg(
            count("*").alias("active_windows"),
            F.max("window_end").alias("last_window_end"),
        )
    )


@dataclass(frozen=True)
class KnownVideos:
    """Video ids used for lookups, possibly with duplicates, and the name of their source."""

    origin: str
    ids: DataFrame

    def contains(self, video_id: str) -> bool:
        """Return whether ``video_id`` exactly matches a known id."""
        return not self.ids.filter(col("video_id") == video_id).isEmpty()


def get_known_videos(
    silver: DataFrame,
    features: DataFrame,
    as_of: date,
    lookback_days: int = DEFAULTS.lookback_days,
) -> KnownVideos:
    """Return video ids from recent windows, falling back to gold if no window is recent."""
    recent_windows = get_recent_windows(silver, as_of, lookback_days)
    origin, source = (
        ("gold", features) if recent_windows.isEmpty() else ("recent", recent_windows)
    )
    return KnownVideos(origin, source.select("video_id"))


def look_up_videos(requests: DataFrame, known_videos: KnownVideos) -> DataFrame:
    """Return ``lookup_id, origin, present`` for each non-empty query, matching ids exactly."""
    return with_presence(
        _get_requested_ids(requests, known_videos.origin), known_videos.ids, "video_id"
    ).drop("video_id")


def look_up_videos_in_filter(
    requests: DataFrame, origin: str, bloom_filter: BloomFilter
) -> DataFrame:
    """Like ``look_up_videos``, but return ``maybe_present``, with a ~1% false positive rate."""
    return bloom_filter.probe(
        _get_requested_ids(requests, origin), "video_id", "maybe_present"
    ).drop("video_id")


def _get_requested_ids(requests: DataFrame, origin: str) -> DataFrame:
    requested_ids = requests.filter("query_text != ''").selectExpr(
        "lookup_id", "query_text AS video_id"
    )
    return requested_ids.withColumn("origin", lit(origin))


def search_videos(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Count the video ids containing each request's query and return the top match by engagement.

    An empty or null query matches every video. Matches are partially aggregated per query before
    the shuffle, so even a query that matches every id shuffles at most one row per task.
    """
    videos = features.selectExpr("video_id", "engagement_24h")
    matches = explode_candidate_substrings(
        videos, "video_id", requests, "query_text"
    ).unionByName(videos.withColumn("query_text", lit("")))
    top_match = min_row_by(["descending", "video_id"], ["engagement_24h"])
    query_results = (
        matches.withColumn("descending", bitwise_not("engagement_24h"))
        .groupBy("query_text")
        .agg(count("*").alias("matches"), top_match.alias("best"))
    )
    queries = requests.selectExpr("lookup_id", "coalesce(query_text, '') AS query_text")
    return join_salted(queries, query_results, ["query_text"], "left").selectExpr(
        "lookup_id",
        "coalesce(matches, 0) AS matches",
        "best.video_id AS top_video_id",
        "best.engagement_24h AS top_engagement",
    )


def search_videos_by_keyword(
    posts: DataFrame, features: DataFrame, keyword: str, limit: int = MAX_TABLE_ROWS
) -> DataFrame:
    """Return the top videos by distinct posts containing ``keyword``, with their engagement."""
    mention_counts = (
        filter_contains(posts, "text", keyword)
        .filter("post_id IS NOT NULL AND video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(count_distinct("post_id").alias("matching_posts"))
    )
    top_videos = materialize(
        top_n_rows(mention_counts, [desc("matching_posts"), "video_id"], limit)
    )
    # Broadcast to avoid shuffling the feature snapshot. Each broadcast has at most ``limit`` rows.
    matched_features = features.join(broadcast(top_videos), "video_id", "left_semi")
    return top_videos.join(broadcast(matched_features), "video_id", "left").select(
        "position", "video_id", "matching_posts", "engagement_24h"
    )
