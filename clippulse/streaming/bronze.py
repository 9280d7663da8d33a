"""Incremental bronze ingestion, scheduled or continuous, that reads each landing file once."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct, when

from clippulse.functions.clock import to_utc_date, utc_now
from clippulse.jobs.bronze import IngestReport, append_new_posts, ingest_posts
from clippulse.operators.picking import numbered
from clippulse.operators.ranking import first_per_key
from clippulse.schemas import POST_FIELDS
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.landing import LINE_ORDER, stream_posts, with_line_order
from clippulse.sources.table import StreamBatch
from clippulse.streaming.runtime import StreamJob, write_batches
from clippulse.warehouse import Warehouse


def ingest_new_files(
    warehouse: Warehouse, day: date, settings: Settings = DEFAULTS
) -> IngestReport:
    """Run batch ingestion on the files that have landed since the last incremental run.

    Cost scales with the new data rather than the folder size, and rows with a null id are stored
    once instead of being appended again on every run.
    """
    reports: list[IngestReport] = []

    def ingest_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        reports.append(
            ingest_posts(warehouse, batch_df.select(*POST_FIELDS), day, settings, batch)
        )

    posts = stream_posts(
        warehouse.spark, warehouse.landing, POST_FIELDS, settings.max_batch_bytes
    )
    checkpoint = warehouse.checkpoint("ingest")
    once_settings = replace(settings, once=True)
    write_batches(
        posts, warehouse.bronze, ingest_batch, checkpoint, once_settings
    ).finish()
    return IngestReport(
        rows_read=sum(report.rows_read for report in reports),
        rows_appended=sum(report.rows_appended for report in reports),
    )


def start_bronze(
    warehouse: Warehouse, settings: Settings = DEFAULTS, day: date | None = None
) -> StreamJob:
    """Stream to bronze the first line of each post not recently ingested, and all null-id rows.

    Posts are deduplicated against bronze itself, so batch boundaries and restarts do not affect
    the result. Landing file names must sort in arrival order. The ingest date is ``day`` if given,
    otherwise the date on which the batch runs.
    """
    bronze = warehouse.bronze

    def ingest_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        ingest_date = day or to_utc_date(utc_now())
        with numbered(_deduplicate_lines(batch_df)) as deduplicated:
            append_new_posts(bronze, deduplicated, ingest_date, settings, batch)

    posts = stream_posts(
        warehouse.spark, warehouse.landing, POST_FIELDS, settings.max_batch_bytes
    )
    return write_batches(
        posts, bronze, ingest_batch, warehouse.checkpoint("bronze"), settings
    )


def _deduplicate_lines(posts: DataFrame) -> DataFrame:
    """Keep the first line for each post id, and every line with a null id."""
    lines = with_line_order(posts).select(*POST_FIELDS, *LINE_ORDER)
    null_id_key = when(isnull("post_id"), struct(*LINE_ORDER))
    deduplicated = first_per_key(
        lines.withColumn("loner", null_id_key), ["post_id", "loner"], LINE_ORDER
    )
    return deduplicated.select(*POST_FIELDS)
