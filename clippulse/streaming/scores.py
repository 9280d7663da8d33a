"""Streaming jobs that update per-video scores as silver windows arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from clippulse.functions.measures import engagement_score
from clippulse.models.logistic import with_log_odds
from clippulse.operators.features import aggregate_window_totals
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.upsert import upsert
from clippulse.streaming.runtime import StreamJob, write_batches
from clippulse.warehouse import Warehouse

RUNNING_SCORES = "running_scores"
MODEL_SCORES = "model_scores"


def start_running_scores(
    warehouse: Warehouse, windows: DataFrame, settings: Settings = DEFAULTS
) -> StreamJob:
    """Upsert each video's features and engagement score into ``RUNNING_SCORES``."""

    def score(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "score", engagement_score(author_weight=settings.author_weight)
        )

    return _upsert_totals(warehouse, RUNNING_SCORES, windows, score, settings)


def start_model_scores(
    warehouse: Warehouse,
    windows: DataFrame,
    model: PipelineModel,
    settings: Settings = DEFAULTS,
) -> StreamJob:
    """Upsert each video's features and logistic model output into ``MODEL_SCORES``."""

    def score(totals: DataFrame) -> DataFrame:
        return with_log_odds(
            model, totals.drop("last_window_end").fillna(0, "uniq_authors_est")
        )

    return _upsert_totals(warehouse, MODEL_SCORES, windows, score, settings)


def _upsert_totals(
    warehouse: Warehouse,
    table_name: str,
    windows: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> StreamJob:
    """Keep running totals in the state store, scoring and upserting only each batch's videos."""
    table = warehouse.table(table_name)
    checkpoint = warehouse.checkpoint(table_name)
    totals = aggregate_window_totals(
        windows.filter("video_id IS NOT NULL"), peak_authors=True
    )
    upsert_batch = partial(upsert, table, "video_id")
    return write_batches(
        score(totals), table, upsert_batch, checkpoint, settings, "update"
    )
