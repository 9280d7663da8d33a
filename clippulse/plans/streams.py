"""Streaming job plans that replay the archive in multiple micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clippulse.plans.inputs import (
    DELIVERY_CUTOFFS,
    replay_lines,
    replay_posts,
    restore_warehouse,
    run_replay,
)
from clippulse.plans.sql_parts import (
    DELIVERED_POSTS,
    LINE_POSTS,
    MEASURED_RESULTS,
    WINDOWS,
)
from clippulse.sources.archive import load
from clippulse.sources.replay import Replay
from clippulse.streaming import posts, scores, summaries
from clippulse.streaming.alerts import BREAKOUT_ALERTS, start_breakout_alerts
from clippulse.warehouse import Warehouse


def stream_dedupe_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the post stream, evicting ids from state as the watermark passes."""
    replay = replay_posts(spark, data_dir, DELIVERY_CUTOFFS)
    warehouse = Warehouse.scratch(spark, landing=replay.folder)
    run_replay(replay, lambda: posts.start_clean_posts(warehouse))
    return warehouse.table(posts.CLEAN_POSTS).read()


_EMITTED_SQL_TEMPLATE = """
    FROM on_time AS own WHERE delivery = {delivery} AND NOT EXISTS (
        FROM ({earlier}) AS past
        WHERE past.post_id = own.post_id AND past.second + 600 > own.watermark)
"""

STREAM_DEDUPE_BOUNDED_SQL = f"""
WITH on_time AS (
    FROM ({DELIVERED_POSTS}) WHERE ts IS NOT NULL AND (second <= watermark) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY delivery, post_id ORDER BY landed_at, ts, video_id, author_id) = 1),
one AS (FROM on_time WHERE delivery = 1),
two AS ({_EMITTED_SQL_TEMPLATE.format(delivery=2, earlier="FROM one")}),
three AS ({_EMITTED_SQL_TEMPLATE.format(delivery=3, earlier="FROM one UNION ALL FROM two")})
SELECT delivery, post_id, video_id, author_id, make_timestamp(second * 1000000) AS event_time
FROM (FROM one UNION ALL FROM two UNION ALL FROM three)
"""


def stream_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that arrive behind the watermark, which persists across a restart."""
    replay = replay_posts(spark, data_dir, DELIVERY_CUTOFFS)
    warehouse = Warehouse.scratch(spark, landing=replay.folder)
    run_replay(replay, lambda: posts.start_late_posts(warehouse), runs=(2, 1))
    return posts.late_posts(warehouse).select(
        "delivery", "post_id", "video_id", "event_time", "watermark", "seconds_late"
    )


STREAM_LATE_POSTS_SQL = f"""
SELECT delivery, post_id, video_id, make_timestamp(second * 1000000) AS event_time,
       make_timestamp(late.watermark * 1000000) AS watermark,
       late.watermark - second AS seconds_late
FROM ({DELIVERED_POSTS}) AS late WHERE second <= late.watermark
"""


def stream_hourly_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and return the top 10 videos by post count for each finalized hour."""
    replay = replay_lines(spark, data_dir)
    warehouse = Warehouse.scratch(spark, landing=replay.folder)
    run_replay(replay, lambda: posts.start_hourly_leaders(warehouse))
    return warehouse.table(posts.HOURLY_LEADERS).read()


STREAM_HOURLY_TOP_VIDEOS_SQL = f"""
WITH countable AS (FROM ({LINE_POSTS}) WHERE post_id IS NOT NULL AND lang = 'en'),
hours AS (
    SELECT date_trunc('hour', make_timestamp(ts // 1000 * 1000000)) AS window_start, video_id,
           count(*) AS post_count
    FROM (FROM countable QUALIFY row_number() OVER (
              PARTITION BY post_id ORDER BY landed_at, file_id, line_no) = 1)
    WHERE ts IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY post_count DESC, video_id)::INT
           AS position,
       video_id, post_count
FROM hours WHERE epoch(window_start) + 3600 <= (SELECT max(ts // 1000) - 600 FROM countable)
QUALIFY position <= 10
"""


def stream_running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each video's features and score per micro-batch, restarting the stream midway."""
    replay = Replay.in_any_order(load(spark, data_dir, "window_metrics"))
    warehouse = Warehouse.scratch(spark)
    run_replay(
        replay,
        lambda: scores.start_running_scores(warehouse, replay.stream()),
        runs=(2, 1),
    )
    return warehouse.table(scores.RUNNING_SCORES).read()


STREAM_RUNNING_SCORES_SQL = f"""
SELECT * EXCLUDE (reach), reach / nullif(reach + 1, 0) AS score
FROM (SELECT video_id, sum(post_count)::BIGINT AS engagement_24h,
             max(uniq_users_est) AS uniq_authors_est, max(window_end) AS last_window_end,
             engagement_24h + 0.1::DOUBLE * uniq_authors_est AS reach
      FROM ({WINDOWS}) WHERE video_id IS NOT NULL GROUP BY video_id)
"""


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per video whose running engagement reaches the snapshot's 90th percentile."""
    windows = load(spark, data_dir, "window_metrics")
    replay = Replay.by_time(
        windows, "time_window.end", DELIVERY_CUTOFFS, file_format="parquet"
    )
    warehouse = restore_warehouse(spark, data_dir, "features")
    run_replay(
        replay, lambda: start_breakout_alerts(warehouse, replay.stream()), runs=(2, 1)
    )
    return warehouse.table(BREAKOUT_ALERTS).read()


STREAM_BREAKOUT_ALERTS_SQL = f"""
WITH running AS (
    SELECT DISTINCT video_id, window_end,
           (sum(post_count) OVER (PARTITION BY video_id ORDER BY window_end))::BIGINT
               AS running_engagement,
           (SELECT quantile_disc(engagement_24h, 0.9) FROM video_features) AS cut
    FROM ({WINDOWS}) WHERE video_id IS NOT NULL AND window_end IS NOT NULL)
SELECT running.*, label AS stored_label FROM running LEFT JOIN video_features USING (video_id)
WHERE running_engagement >= cut QUALIFY window_end = min(window_end) OVER (PARTITION BY video_id)
"""


def stream_sample_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deterministic sample of up to 50 posts per video across a stream restart."""
    replay = Replay.in_any_order(
        load(spark, data_dir, "posts").select("video_id", "post_id")
    )
    warehouse = Warehouse.scratch(spark)
    run_replay(
        replay,
        lambda: summaries.start_standing_sample(warehouse, replay.stream()),
        runs=(2, 1),
    )
    return summaries.standing_sample(warehouse)


STREAM_SAMPLE_PER_VIDEO_SQL = """
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY priority, post_id)::INT
           AS position,
       post_id, priority
FROM (SELECT DISTINCT video_id, post_id, md5('42:' || post_id) AS priority
      FROM posts WHERE post_id IS NOT NULL)
QUALIFY position <= 50
"""


def stream_pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the Pareto front of AUCPR and latency for each feature count."""
    replay = Replay.in_any_order(load(spark, data_dir, "model_results"))
    warehouse = Warehouse.scratch(spark)
    run_replay(replay, lambda: summaries.start_model_front(warehouse, replay.stream()))
    return warehouse.table(summaries.MODEL_FRONT).read()


STREAM_PARETO_FRONT_SQL = f"""
WITH results AS ({MEASURED_RESULTS})
FROM results AS own ANTI JOIN results AS rival
  ON rival.feat_count = own.feat_count AND rival.aucpr >= own.aucpr
 AND rival.latency_ms <= own.latency_ms
 AND (rival.aucpr > own.aucpr OR rival.latency_ms < own.latency_ms)
"""


def stream_heavy_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter videos by share of all posts, using a fixed number of counters."""
    replay = Replay.in_any_order(
        load(spark, data_dir, "posts").select("video_id", "landed_at")
    )
    warehouse = Warehouse.scratch(spark)
    run_replay(
        replay, lambda: summaries.start_frequent_videos(warehouse, replay.stream())
    )
    return summaries.heavy_videos(warehouse)
