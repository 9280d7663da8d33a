"""Gold layer: one feature row per video, labelled by whether it is in the top engagement decile."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from clippulse.functions.clock import epoch_micros
from clippulse.functions.measures import label_by_threshold
from clippulse.jobs.retention import read_all_time_windows
from clippulse.operators.features import (
    features_from_silver,
    join_authors,
    count_unique_authors,
    aggregate_window_totals,
)
from clippulse.operators.quantiles import approx_quantile, exact_quantile
from clippulse.operators.windows import filter_windows_ending_from
from clippulse.reports.labels import label_days
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.table import Table
from clippulse.support.scratch import cached
from clippulse.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY_FEATURES = "daily_features"

AUTHOR_SOURCES = ("auto", "silver", "bronze")

# Table metadata key for the latest window end included in the snapshot, in epoch microseconds.
_WATERMARK_KEY = "covers_until"
_INITIAL_WATERMARK = -(2**62)


@dataclass(frozen=True)
class GoldReport:
    """The snapshot's video count and the minimum engagement for a positive label."""

    videos: int
    cut: int | None


def rebuild_features(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    authors_from: str = "auto",
    until: datetime | None = None,
) -> GoldReport:
    """Rebuild the snapshot from all silver windows, or only those ending at or before ``until``.

    ``authors_from`` selects the source of ``uniq_authors_est``. ``"bronze"`` estimates distinct
    authors across all of a video's posts. ``"silver"`` takes the maximum per-window estimate, which
    avoids scanning bronze. ``"auto"`` uses silver only if it has a ``uniq_authors_est`` column,
    otherwise falls back to bronze, and leaves the column null if bronze does not exist. Rolled-up
    windows are still included.
    """
    silver = read_all_time_windows(warehouse)
    if until is not None:
        silver = silver.filter(col("time_window.end") <= lit(until))
    with cached(_build_features(silver, warehouse.bronze, authors_from)) as features:
        video_count, threshold, watermark = features.agg(
            count("*"),
            approx_quantile("engagement_24h", settings.quantile, settings.rank_error),
            coalesce(unix_micros(F.max("last_window_end")), lit(_INITIAL_WATERMARK)),
        ).first()
        warehouse.features.overwrite(
            _add_labels(features, threshold), marks={_WATERMARK_KEY: watermark}
        )
    log.info(
        "gold: %d videos, labelled 1 from an engagement of %s", video_count, threshold
    )
    return GoldReport(video_count, threshold)


def merge_new_windows(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    covers_until: datetime | None = None,
) -> GoldReport:
    """Incrementally merge newly closed windows into the snapshot and relabel all videos.

    The watermark is committed atomically with the snapshot, so reruns are idempotent.
    ``covers_until`` is only required if the snapshot has no watermark yet. Older silver partitions
    are not read, so a backfill or a rollup of unmerged windows requires a full rebuild.
    """
    table = warehouse.features
    version = table.version()
    watermark = table.mark(
        _WATERMARK_KEY, epoch_micros(covers_until) if covers_until else None
    )
    if watermark is None:
        raise ValueError(
            "the snapshot does not record how far it reaches; pass covers_until"
        )
    new_windows = filter_windows_ending_from(
        warehouse.silver.read(), timestamp_micros(lit(watermark + 1))
    )
    with cached(_merge_window_counts(table.read(), new_windows)) as merged:
        watermark_expr = coalesce(unix_micros(F.max("last_window_end")), lit(watermark))
        video_count, new_watermark = merged.agg(count("*"), watermark_expr).first()
        threshold = exact_quantile(merged, "engagement_24h", settings.quantile)
        table.overwrite(
            _add_labels(merged, threshold),
            marks={_WATERMARK_KEY: new_watermark},
            if_version=version,
        )
    log.info(
        "gold: merged into %d videos, labelled 1 from an engagement of %s",
        video_count,
        threshold,
    )
    return GoldReport(video_count, threshold)


def store_daily_labels(
    warehouse: Warehouse, landed_posts: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Compute daily video labels from ``landed_posts`` and overwrite those history partitions."""
    history = warehouse.dated_table(DAILY_FEATURES, "event_date")
    history.replace_dates(label_days(landed_posts, settings))


def read_daily_labels(warehouse: Warehouse) -> DataFrame:
    """Read the daily history of post counts, author counts and labels."""
    history = warehouse.dated_table(DAILY_FEATURES, "event_date").read()
    return history.select("event_date", *history.drop("event_date").columns)


def _build_features(silver: DataFrame, bronze: Table, authors_from: str) -> DataFrame:
    if authors_from not in AUTHOR_SOURCES:
        raise ValueError(
            f"authors_from must be one of {AUTHOR_SOURCES}, not {authors_from!r}"
        )
    if authors_from == "auto" and "uniq_authors_est" in silver.columns:
        authors_from = "silver"
    if authors_from == "silver":
        return features_from_silver(silver)
    if authors_from == "bronze" or bronze.exists():
        return join_authors(
            aggregate_window_totals(silver), count_unique_authors(bronze.read())
        )
    return aggregate_window_totals(silver).withColumn(
        "uniq_authors_est", lit(None).cast("bigint")
    )


def _merge_window_counts(snapshot: DataFrame, windows: DataFrame) -> DataFrame:
    """Add window counts to the snapshot, using a union and aggregation instead of a full join."""
    increments = windows.select(
        "video_id",
        col("post_count").alias("engagement_24h"),
        col("time_window.end").alias("window_end"),
    )
    return (
        snapshot.unionByName(increments, allowMissingColumns=True)
        .filter("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(
            F.sum("engagement_24h").alias("engagement_24h"),
            F.max("uniq_authors_est").alias("uniq_authors_est"),
            F.max("window_end").alias("last_window_end"),
        )
    )


def _add_labels(features: DataFrame, threshold: int | None) -> DataFrame:
    label = label_by_threshold("engagement_24h", threshold).alias("label")
    return features.select("video_id", "engagement_24h", "uniq_authors_est", label)
