"""Event-time streaming jobs on the landing folder, each with its own checkpoint and watermark."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, unix_seconds

from clippulse.operators.cleaning import clean_posts
from clippulse.operators.ranking import top_n_per_group
from clippulse.operators.windows import compute_span_metrics
from clippulse.schemas import POST_FIELDS
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.landing import LINE_ORDER, stream_posts
from clippulse.sources.table import StreamBatch
from clippulse.streaming.intake import (
    StreamIntake,
    emit_closed_spans,
    event_window,
    stream_window,
)
from clippulse.streaming.lateness import Watermark, late_rows, pack_late_rows
from clippulse.streaming.runtime import (
    StreamJob,
    append_batch,
    append_stream,
    write_batches,
)
from clippulse.support.scratch import cached
from clippulse.warehouse import Warehouse

CLEAN_POSTS = "clean_posts"
LATE_POSTS = "late_posts"
HOURLY_LEADERS = "hourly_leaders"


def start_silver(warehouse: Warehouse, settings: Settings = DEFAULTS) -> StreamJob:
    """Append post and distinct author counts per video and closed sliding window to silver.

    Each post is counted only once, so its id stays in the state store indefinitely. With the
    ``keep_late`` setting, rows dropped as late are written to ``LATE_POSTS``.
    """
    size = settings.window_size
    slide = settings.window_slide

    def append_windows(closed_spans: DataFrame, batch: StreamBatch) -> None:
        windows = compute_span_metrics(closed_spans, size, slide).withColumnRenamed(
            "authors", "uniq_users_est"
        )
        append_batch(warehouse.silver, windows, batch)

    def start_consumer(
        posts: DataFrame, checkpoint: str, consumer_settings: Settings
    ) -> StreamJob:
        spans = emit_closed_spans(posts.dropDuplicates(["post_id"]), size, slide)
        return write_batches(
            spans, warehouse.silver, append_windows, checkpoint, consumer_settings
        )

    late_table = warehouse.table(LATE_POSTS) if settings.keep_late else None
    valid_posts = _stream_valid_posts(warehouse, settings, with_text=settings.keep_late)
    return StreamIntake(warehouse, "silver", settings, late=late_table).start(
        valid_posts, start_consumer
    )


def get_closed_window_cutoff(
    warehouse: Warehouse, until: datetime, settings: Settings = DEFAULTS
) -> datetime:
    """Return the time before which the silver stream has closed all windows, capped at ``until``."""
    watermark = StreamIntake(warehouse, "silver", settings).watermark.second()
    cutoff = min(until.timestamp(), max(watermark or 0, 0) + 1)
    return datetime.fromtimestamp(cutoff, timezone.utc)


def start_clean_posts(warehouse: Warehouse, settings: Settings = DEFAULTS) -> StreamJob:
    """Append deduplicated posts with a non-null event time to ``CLEAN_POSTS``, using bounded state.

    An id is evicted once the watermark is a full delay past its event time, and may then be
    emitted again.
    """

    def start_consumer(
        posts: DataFrame, checkpoint: str, consumer_settings: Settings
    ) -> StreamJob:
        deduplicated = posts.dropDuplicatesWithinWatermark(["post_id"])
        output = deduplicated.drop("stream_time", "closes_until")
        return append_stream(
            output, warehouse.table(CLEAN_POSTS), checkpoint, consumer_settings
        )

    timestamped_posts = _stream_valid_posts(warehouse, settings).filter(
        "event_time IS NOT NULL"
    )
    return StreamIntake(warehouse, CLEAN_POSTS, settings).start(
        timestamped_posts, start_consumer
    )


def start_late_posts(warehouse: Warehouse, settings: Settings = DEFAULTS) -> StreamJob:
    """Append late rows to ``LATE_POSTS``, each with the watermark in effect when it arrived.

    Use this when the silver stream runs without ``keep_late``; enabling both writes each row twice.
    """
    table = warehouse.table(LATE_POSTS)
    watermark = Watermark(table, settings.watermark_delay)

    def append_late_rows(posts: DataFrame, batch: StreamBatch) -> None:
        classified = watermark.classify(posts, batch)
        with cached(
            pack_late_rows(classified).select("event_time", "late_row")
        ) as packed:
            marks = watermark.marks_after(packed, "event_time")
            table.append(late_rows(packed), batch=batch, marks=marks)

    valid_posts = _stream_valid_posts(warehouse, settings, with_text=True)
    return write_batches(
        valid_posts, table, append_late_rows, warehouse.checkpoint(LATE_POSTS), settings
    )


def late_posts(warehouse: Warehouse) -> DataFrame:
    """Read the stored late rows, adding each row's lag behind its watermark as ``seconds_late``."""
    seconds_late = unix_seconds("watermark") - unix_seconds("event_time")
    return warehouse.table(LATE_POSTS).read().withColumn("seconds_late", seconds_late)


def start_hourly_leaders(
    warehouse: Warehouse, settings: Settings = DEFAULTS, top_n: int = 10
) -> StreamJob:
    """Append the ``top_n`` videos by post count for each closed hour to ``HOURLY_LEADERS``.

    Deduplication keeps each post's first line, so landing file names must sort in arrival order.
    """
    table = warehouse.table(HOURLY_LEADERS)
    hour = timedelta(hours=1)

    def append_leaders(hourly_counts: DataFrame, batch: StreamBatch) -> None:
        # The state store emits all videos for an hour in the same batch.
        leaders = top_n_per_group(
            hourly_counts, ["window_start"], [desc("post_count"), "video_id"], top_n
        )
        columns = ("window_start", "position", "video_id", "post_count")
        append_batch(table, leaders.select(*columns), batch)

    def start_consumer(
        posts: DataFrame, checkpoint: str, consumer_settings: Settings
    ) -> StreamJob:
        counts = (
            posts.dropDuplicates(["post_id"])
            .filter("video_id IS NOT NULL")
            .groupBy(stream_window(hour, hour), "video_id")
            .agg(count("*").alias("post_count"))
            .select(
                event_window()["start"].alias("window_start"), "video_id", "post_count"
            )
        )
        return write_batches(
            counts, table, append_leaders, checkpoint, consumer_settings
        )

    intake = StreamIntake(warehouse, HOURLY_LEADERS, settings, order=LINE_ORDER)
    return intake.start(_stream_valid_posts(warehouse, settings), start_consumer)


def _stream_valid_posts(
    warehouse: Warehouse, settings: Settings, with_text: bool = False
) -> DataFrame:
    fields = [name for name in POST_FIELDS if with_text or name != "text"]
    raw_posts = stream_posts(
        warehouse.spark, warehouse.landing, fields, settings.max_batch_bytes
    )
    return clean_posts(raw_posts, settings.language)
