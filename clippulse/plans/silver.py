"""Silver-layer plans for streaming, batch and backfilled sliding-window metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clippulse.functions.clock import utc_midnight, utc_date
from clippulse.jobs.retention import read_silver_and_history, roll_up_old_windows
from clippulse.jobs.silver import backfill, backfill_windows, read_windows
from clippulse.operators.cleaning import deduplicate_posts
from clippulse.operators.windows import flatten_window, compute_sliding_metrics
from clippulse.plans.inputs import (
    DELIVERY_CUTOFFS,
    replay_posts,
    restore_warehouse,
    run_replay,
)
from clippulse.plans.sql_parts import (
    DELIVERED_POSTS,
    DEDUPLICATED_POSTS,
    DEDUPLICATED_BRONZE_POSTS,
    SLIDING_METRICS,
    WINDOWS,
)
from clippulse.settings import DEFAULTS
from clippulse.sources.archive import AS_OF, load
from clippulse.streaming.posts import get_closed_window_cutoff, start_silver
from clippulse.warehouse import Warehouse

BACKFILL_RANGE = (utc_midnight(date(2025, 3, 8)), utc_midnight(date(2025, 3, 15)))

_CLOSED_WINDOW_METRICS_SQL = f"""
FROM ({SLIDING_METRICS})
WHERE epoch(window_end) <= (
    SELECT max(ts // 1000) - 600 FROM posts WHERE post_id IS NOT NULL AND lang = 'en')
"""


def silver_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stream on all posts in a single delivery and return the closed windows."""
    replay = replay_posts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, landing=replay.folder)
    run_replay(replay, lambda: start_silver(warehouse))
    return read_windows(warehouse.silver)


# Uses exact author counts instead of the stream's estimates.
CLOSED_WINDOWS_SQL = (
    f"WITH counted AS ({DEDUPLICATED_POSTS}) {_CLOSED_WINDOW_METRICS_SQL}"
)


def silver_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three deliveries into silver, restarting after each; the last run has no new files."""
    replay = replay_posts(spark, data_dir, DELIVERY_CUTOFFS)
    warehouse = Warehouse.scratch(spark, landing=replay.folder)
    run_replay(replay, lambda: start_silver(warehouse), runs=(1, 1, 1, 1))
    return read_windows(warehouse.silver)


# Uses exact author counts instead of the stream's estimates.
CLOSED_WINDOWS_WITHOUT_LATE_POSTS_SQL = f"""
WITH counted AS (
    FROM ({DELIVERED_POSTS}) WHERE (second <= watermark) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY landed_at, ts, video_id, author_id) = 1)
{_CLOSED_WINDOW_METRICS_SQL}
"""


def window_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all sliding windows per video with exact author counts, including late posts."""
    return flatten_window(
        compute_sliding_metrics(deduplicate_posts(load(spark, data_dir, "posts")))
    )


WINDOW_METRICS_EXACT_SQL = f"WITH counted AS ({DEDUPLICATED_POSTS}) {SLIDING_METRICS}"


def silver_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute windows from bronze, upsert them into silver, and return the updated table."""
    warehouse = restore_warehouse(spark, data_dir, "bronze", changing=["silver"])
    backfill(warehouse)
    return read_windows(warehouse.silver)


SILVER_BACKFILL_UPSERT_SQL = f"""
WITH counted AS ({DEDUPLICATED_BRONZE_POSTS}),
fresh AS ({SLIDING_METRICS})
FROM ({WINDOWS}) AS stored ANTI JOIN fresh
  ON stored.window_start = fresh.window_start AND stored.window_end = fresh.window_end
 AND stored.video_id IS NOT DISTINCT FROM fresh.video_id
UNION ALL
FROM fresh
"""


def silver_backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one week of silver from bronze while the stream processes a new delivery."""
    since, until = BACKFILL_RANGE
    metadata_columns = {
        "ingest_date": utc_date("landed_at"),
        "source": lit(DEFAULTS.source),
    }
    with replay_posts(spark, data_dir, DELIVERY_CUTOFFS) as replay:
        warehouse = Warehouse.scratch(spark, landing=replay.folder)
        warehouse.bronze.append(
            load(spark, data_dir, "posts").withColumns(metadata_columns)
        )
        with start_silver(warehouse) as stream:
            for _ in DELIVERY_CUTOFFS:
                replay.deliver()
                stream.catch_up()
            closed_window_cutoff = get_closed_window_cutoff(warehouse, until)
            replay.deliver()
            backfill_windows(warehouse, since, closed_window_cutoff)
            stream.catch_up()
    return read_windows(warehouse.silver)


_IS_BACKFILLED_SQL = """coalesce(
    window_end >= TIMESTAMP '2025-03-08' AND window_end < TIMESTAMP '2025-03-15'
    AND epoch(window_end) <= (
        SELECT max(ts // 1000) - 600 FROM posts
        WHERE post_id IS NOT NULL AND lang = 'en'
          AND landed_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'), false)"""

# Uses exact author counts instead of the stream's estimates.
PARTIALLY_BACKFILLED_WINDOWS_SQL = f"""
FROM ({CLOSED_WINDOWS_WITHOUT_LATE_POSTS_SQL}) WHERE NOT {_IS_BACKFILLED_SQL}
UNION ALL
FROM ({WINDOW_METRICS_EXACT_SQL}) WHERE {_IS_BACKFILLED_SQL}
"""


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retention rollup on two dates and return the retained windows and daily totals."""
    warehouse = restore_warehouse(spark, data_dir, changing=["silver"])
    for days_ago in (3, 0):
        roll_up_old_windows(warehouse, AS_OF.date() - timedelta(days=days_ago))
    windows, daily_totals = read_silver_and_history(warehouse)
    retained_windows = flatten_window(windows).withColumnRenamed(
        "window_date", "end_date"
    )
    tiers = retained_windows.withColumn("tier", lit("window")).unionByName(
        daily_totals.withColumn("tier", lit("daily")), allowMissingColumns=True
    )
    return tiers.select(
        "tier",
        "video_id",
        "end_date",
        "window_start",
        "window_end",
        "post_count",
        "uniq_users_est",
    )


SILVER_RETENTION_SQL = f"""
SELECT 'window' AS tier, video_id, window_end::DATE AS end_date, window_start, window_end,
       post_count, uniq_users_est
FROM ({WINDOWS}) WHERE (window_end < TIMESTAMP '2025-03-13') IS NOT TRUE
UNION ALL
SELECT 'daily', video_id, window_end::DATE, NULL, NULL, sum(post_count)::BIGINT, max(uniq_users_est)
FROM ({WINDOWS}) WHERE window_end < TIMESTAMP '2025-03-13' GROUP BY 2, 3
"""
