"""Maintain the prediction log (one score per video and run) and the table of current scores."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from clippulse import schemas
from clippulse.functions.measures import engagement_score, nan_to_null
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.table import Table, TableWrite
from clippulse.warehouse import Warehouse

log = logging.getLogger(__name__)


def append_scores(
    warehouse: Warehouse, run_time: datetime, settings: Settings = DEFAULTS
) -> TableWrite:
    """Atomically append each video's formula-based score to the log and return the write result."""
    scores = warehouse.features.read().select(
        "video_id",
        engagement_score(author_weight=settings.author_weight).alias("score"),
        lit(run_time).alias("event_time"),
    )
    appended = warehouse.predictions.append(scores)
    log.info("predictions: appended %d scores", appended.row_count)
    return appended


def current_scores(warehouse: Warehouse) -> Table:
    """Return the serving table, which has one row per video."""
    return warehouse.table("current_scores")


def upsert_current_scores(warehouse: Warehouse, predictions: DataFrame) -> None:
    """Upsert the latest score for each video, breaking ties by highest score.

    Loads are idempotent and may arrive out of order: an older row never replaces a newer one.
    """
    table = current_scores(warehouse)
    version = table.version()
    existing = table.read_or_empty(schemas.PREDICTION)
    combined = existing.unionByName(
        predictions.filter("video_id IS NOT NULL").select(*existing.columns)
    )
    latest_score = F.max(
        struct("event_time", nan_to_null("score").alias("score"))
    ).alias("newest")
    latest_per_video = combined.groupBy("video_id").agg(latest_score)
    current = latest_per_video.select("video_id", "newest.score", "newest.event_time")
    table.overwrite(current, if_version=version)
