"""Alerts for videos whose cumulative engagement reaches the top decile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when, zeroifnull

from clippulse.operators.joins import prefilter_by_batch_keys
from clippulse.operators.quantiles import exact_quantile
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.table import StreamBatch
from clippulse.sources.upsert import upsert
from clippulse.streaming.runtime import StreamJob, append_batch, write_batches
from clippulse.support.scratch import cached
from clippulse.warehouse import Warehouse

BREAKOUT_ALERTS = "breakout_alerts"

_ALERT_STATE_SCHEMA = "video_id string, engagement bigint, alerted boolean"


def start_breakout_alerts(
    warehouse: Warehouse, windows: DataFrame, settings: Settings = DEFAULTS
) -> StreamJob:
    """Append one alert per video to ``BREAKOUT_ALERTS`` when its engagement reaches the threshold.

    The threshold is the exact quantile of the feature snapshot at startup. Windows must arrive in
    end-time order. The alert records the window that reached the threshold, even mid-batch.

    Per-video state is stored in a table because a stateful function would process all of a hot
    key's rows in one task. Alerts are committed first: if the job stops between the two commits,
    the batch is replayed from the same state and only the state update is committed.
    """
    features = warehouse.features.read()
    threshold = exact_quantile(features, "engagement_24h", settings.quantile)
    labels = features.selectExpr("video_id", "label AS stored_label")
    alerts_table = warehouse.table(BREAKOUT_ALERTS)
    state_table = warehouse.table("breakout_progress")

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with cached(_aggregate_engagement_deltas(batch_df)) as deltas:
            previous_state = prefilter_by_batch_keys(
                state_table.read_or_empty(_ALERT_STATE_SCHEMA), deltas, "video_id"
            )
            with cached(
                _update_alert_state(deltas, previous_state, threshold)
            ) as new_state:
                new_alerts = new_state.filter("crossing IS NOT NULL").select(
                    "video_id", "crossing.*"
                )
                alert_labels = prefilter_by_batch_keys(labels, new_alerts, "video_id")
                append_batch(
                    alerts_table,
                    new_alerts.join(alert_labels, "video_id", "left"),
                    batch,
                )
                upsert(state_table, "video_id", new_state.drop("crossing"), batch)

    checkpoint = warehouse.checkpoint(BREAKOUT_ALERTS)
    return write_batches(windows, state_table, process_batch, checkpoint, settings)


def _aggregate_engagement_deltas(windows: DataFrame) -> DataFrame:
    """Sum post counts per video and window end, so even hot keys have few rows."""
    counts = windows.selectExpr(
        "video_id", "time_window.end AS window_end", "post_count"
    )
    valid_counts = counts.filter("video_id IS NOT NULL AND window_end IS NOT NULL")
    return valid_counts.groupBy("video_id", "window_end").agg(
        F.sum("post_count").alias("gain")
    )


def _update_alert_state(
    deltas: DataFrame, previous_state: DataFrame, threshold: int | None
) -> DataFrame:
    """Apply deltas to each video's state, setting ``crossing`` on its first threshold crossing."""
    cumulative_window = Window.partitionBy("video_id").orderBy("window_end")
    reached_threshold = col("running_engagement") >= col("cut")
    was_alerted = col("alerted").eqNullSafe(True)
    alert = struct("window_end", "running_engagement", "cut")
    return (
        deltas.join(previous_state, "video_id", "left")
        .withColumn(
            "running_engagement",
            zeroifnull("engagement") + F.sum("gain").over(cumulative_window),
        )
        .withColumn("cut", lit(threshold).cast("bigint"))
        .groupBy("video_id")
        .agg(
            max_by("running_engagement", "window_end").alias("engagement"),
            bool_or(was_alerted | reached_threshold).eqNullSafe(True).alias("alerted"),
            F.min(when(reached_threshold & ~was_alerted, alert)).alias("crossing"),
        )
    )
