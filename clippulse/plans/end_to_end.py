"""End-to-end pipeline plans, from landing files to predictions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import timedelta
from functools import reduce
from itertools import islice
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clippulse.operators.joins import join_many_to_one
from clippulse.plans.inputs import DELIVERY_CUTOFFS, replay_posts, restore_warehouse
from clippulse.plans.sql_parts import WINDOWS
from clippulse.refresh import RefreshReport, run_refresh_loop, refresh, run_all
from clippulse.reports.dashboard import get_summary_metrics
from clippulse.sources.archive import AS_OF
from clippulse.streaming.runtime import StreamJob
from clippulse.support.literals import create_literal_df
from clippulse.support.scratch import materialize
from clippulse.warehouse import Warehouse

DAILY_REFRESHES = tuple(AS_OF - timedelta(days=days) for days in (2, 1, 0))

_FEED_POLL_SECONDS = 0.1


def landing_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage once on an empty warehouse and return each video's features and score."""
    with replay_posts(spark, data_dir) as replay:
        replay.deliver()
        warehouse = Warehouse.scratch(spark, landing=replay.folder)
        run_all(warehouse, AS_OF)
    scores = warehouse.predictions.read().drop("event_time")
    return join_many_to_one(warehouse.features.read(), scores, ["video_id"])


def daily_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch refresh at noon on three days and return each day's features and scores."""
    cutoffs = [run_time + timedelta(microseconds=1) for run_time in DAILY_REFRESHES]
    snapshots = []
    with replay_posts(spark, data_dir, cutoffs) as replay:
        warehouse = restore_warehouse(spark, data_dir, "silver", landing=replay.folder)
        for run_time in DAILY_REFRESHES:
            replay.deliver()
            refresh(warehouse, run_time)
            snapshot = materialize(warehouse.features.read())
            snapshots.append(snapshot.select(lit(run_time).alias("event_time"), "*"))
    features = reduce(DataFrame.unionByName, snapshots).drop("label")
    return join_many_to_one(
        features, warehouse.predictions.read(), ["event_time", "video_id"]
    )


# Omits the score and uses exact author counts instead of estimates.
DAILY_ENGAGEMENT_AND_AUTHORS_SQL = f"""
WITH noons AS (
    SELECT TIMESTAMP '2025-03-18 12:00:00' + to_days(unnest([0, 1, 2])) AS event_time),
stored AS (
    FROM posts JOIN noons ON epoch_us(landed_at) <= epoch_us(event_time)
    QUALIFY post_id IS NULL OR event_time = min(event_time) OVER (PARTITION BY post_id))
FROM (SELECT event_time, video_id, sum(post_count)::BIGINT AS engagement_24h
      FROM ({WINDOWS}) JOIN noons ON window_end <= event_time GROUP BY ALL)
LEFT JOIN (SELECT noons.event_time, video_id, count(DISTINCT author_id) AS authors
           FROM stored JOIN noons ON stored.event_time <= noons.event_time GROUP BY ALL)
USING (event_time, video_id)
"""


def live_refresh_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh loop until the archive is fully replayed and return per-cycle metrics.

    The silver stream runs throughout. Each cycle ingests new data, rebuilds the features, retrains
    and scores, and then the dashboard summary metrics are read. The next delivery lands as soon as
    ingestion finishes, so the stream processes it while that cycle reads silver and trains.
    """
    run_times = (DELIVERY_CUTOFFS[-1], AS_OF)
    replay = replay_posts(spark, data_dir, run_times[:-1])
    warehouse = Warehouse.scratch(spark, landing=replay.folder)
    stop_event = Event()

    def deliver_remaining() -> None:
        for min_version in range(1, replay.count):
            while warehouse.bronze.version() < min_version:
                if stop_event.wait(_FEED_POLL_SECONDS):
                    return
            replay.deliver()

    def summarize_cycle(report: RefreshReport) -> tuple:
        summary = get_summary_metrics(warehouse, report.run_time.date()).first()
        cycle_stats = (
            report.rows_appended,
            report.videos_scored,
            ",".join(report.front),
        )
        return (
            report.run_time,
            *cycle_stats,
            summary.engagement_cut,
            summary.recent_videos,
        )

    replay.deliver()
    # Unlike a continuous run, this one has a final cycle, which must see all landed data.
    cycles = run_refresh_loop(
        warehouse, clock=iter(run_times).__next__, before_cycle=StreamJob.catch_up
    )
    with replay, closing(cycles), ThreadPoolExecutor(1) as pool:
        delivery_future = pool.submit(deliver_remaining)
        try:
            rows = [
                summarize_cycle(report) for report in islice(cycles, len(run_times))
            ]
        finally:
            stop_event.set()
        delivery_future.result()
    schema = (
        "event_time timestamp, rows_appended bigint, videos_scored bigint, models_on_front string, "
        "engagement_cut bigint, recent_videos bigint"
    )
    return create_literal_df(spark, rows, schema)
