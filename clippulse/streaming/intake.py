"""The first stage of the event-time post streams.

Spark's streaming deduplication keeps an arbitrary duplicate from a micro-batch, shuffles all rows
for an id to one task, and silently drops late rows. The intake runs upstream of it, and its only
state is the maximum event time. For each micro-batch (a *delivery*), it separates the late rows and
reduces the rest to the first record per post with a batch aggregation. A second query, the
consumer, streams the result and runs Spark's built-in stateful operators::

    landing files -> intake -> admitted posts -> consumer: watermark, dedupe, windows -> table
                        `-> late posts

The intake commits a delivery only after the consumer has processed the previous one, so both see
the same batches and watermarks, and the output does not depend on timing. Each delivery overwrites
the previous one, so at most two are retained.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from clippulse.functions.clock import seconds
from clippulse.operators.cleaning import TIE_BREAK_COLUMNS
from clippulse.operators.ranking import min_row_by
from clippulse.operators.windows import window_index_range
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.landing import with_line_order
from clippulse.sources.table import StreamBatch, Table
from clippulse.streaming.following import stream_overwrites
from clippulse.streaming.lateness import Watermark, late_rows, pack_late_rows
from clippulse.streaming.runtime import StreamJob, write_batches
from clippulse.support.conf import get_parallelism
from clippulse.support.scratch import cached, spilled
from clippulse.warehouse import Warehouse

LANDING_ORDER = ("landed_at", *TIE_BREAK_COLUMNS)

_ADMITTED_POST_SCHEMA = (
    "delivery int, post_id string, video_id string, author_id string, event_time timestamp, "
    "newest_copy timestamp, closes_until timestamp"
)

# Spark's watermark starts at the Unix epoch, so posts from unset clocks would be late immediately.
# Shift the consumer's timestamps forward 144,000 years, enough to put any event time after it.
_TIME_SHIFT_SECONDS = seconds(timedelta(days=52_594_920))

# The intake blocks on the consumer's next polls, so the consumer polls this many times as often.
_CONSUMER_PACE = 4

# Maximum state rows per task for posts from one delivery that are waiting on the same window.
_BUNDLES_PER_TASK = 256

_Consumer = Callable[[DataFrame, str, Settings], StreamJob]


class StreamIntake:
    """The intake stage of the streaming job named ``job``.

    Deduplication keeps each post's first record by ``order``. Late rows are appended to the
    ``late`` table, if given.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        settings: Settings = DEFAULTS,
        order: Sequence[str] = LANDING_ORDER,
        late: Table | None = None,
    ) -> None:
        self._folder = warehouse.checkpoint(job)
        self._settings = settings
        self._order = order
        self._late = late
        self._admitted = Table(warehouse.spark, f"{self._folder}/admitted")
        self.watermark = Watermark(self._admitted, settings.watermark_delay)
        self._consumer = StreamJob()

    def start(self, posts: DataFrame, start_consumer: _Consumer) -> StreamJob:
        """Start the intake query on cleaned posts, along with its consumer.

        The consumer is started with ``start_consumer(admitted, checkpoint, settings)``. Admitted
        posts have ``delivery`` (1-based), ``post_id``, ``video_id``, ``author_id`` and
        ``event_time``, and a watermark on ``stream_time``, which ``stream_window`` groups by.
        ``closes_until`` is the watermark, in event time, after their delivery.
        """
        interval = (
            timedelta(0) if self._settings.once else self._settings.trigger_interval
        )
        consumer_settings = replace(
            self._settings, once=False, trigger_interval=interval / _CONSUMER_PACE
        )
        self._consumer = start_consumer(
            self._admitted_posts(), f"{self._folder}/consumer", consumer_settings
        )
        checkpoint = f"{self._folder}/intake"
        try:
            intake = write_batches(
                posts, self._admitted, self._admit, checkpoint, self._settings
            )
        except BaseException:
            self._consumer.stop()
            raise
        return StreamJob(*intake.queries, *self._consumer.queries)

    def _admit(self, posts: DataFrame, batch: StreamBatch) -> None:
        classified = self.watermark.classify(with_line_order(posts), batch)
        if self._late is None:
            self._publish_first_copies(classified, batch)
        else:
            with cached(pack_late_rows(classified)) as packed:
                self._late.append(late_rows(packed), batch=batch)
                self._publish_first_copies(packed, batch)

    def _publish_first_copies(self, classified: DataFrame, batch: StreamBatch) -> None:
        with spilled(self._first_copies(classified)) as deduplicated:
            marks = self.watermark.marks_after(deduplicated, "newest_copy")
            admitted = deduplicated.withColumn(
                "closes_until", self.watermark.set_by(marks)
            )
            staged = self._admitted.stage(admitted)
        if batch.number:
            self._consumer.catch_up()
        self._admitted.overwrite(staged, batch=batch, marks=marks)

    def _first_copies(self, classified: DataFrame) -> DataFrame:
        value_columns = ("video_id", "author_id", "event_time")
        first_record = min_row_by(self._order, value_columns).alias("first")
        return (
            classified.filter("NOT is_late")
            .groupBy("delivery", "post_id")
            .agg(first_record, F.max("event_time").alias("newest_copy"))
            .select(
                "delivery",
                "post_id",
                *(f"first.{name}" for name in value_columns),
                "newest_copy",
            )
        )

    def _admitted_posts(self) -> DataFrame:
        """Read the admitted posts as a watermarked stream.

        A dropped duplicate's later event time must still advance the watermark, so it is emitted
        as an extra row that is filtered out immediately after ``withWatermark``.
        """
        event_times = array_distinct(array("event_time", "newest_copy"))
        return (
            stream_overwrites(self._admitted, _ADMITTED_POST_SCHEMA)
            .withColumn("stream_time", explode(event_times))
            .withColumn(
                "stream_time", _shift_timestamp("stream_time", _TIME_SHIFT_SECONDS)
            )
            .withWatermark(
                "stream_time", f"{seconds(self._settings.watermark_delay)} seconds"
            )
            .filter(
                col("stream_time").eqNullSafe(
                    _shift_timestamp("event_time", _TIME_SHIFT_SECONDS)
                )
            )
            .drop("newest_copy")
        )


def stream_window(size: timedelta, slide: timedelta) -> Column:
    """Return the grouping ``window`` for admitted posts, starting every ``slide`` from the epoch."""
    size_seconds = seconds(size)
    slide_seconds = seconds(slide)
    offset = _TIME_SHIFT_SECONDS % slide_seconds
    return window(
        "stream_time",
        f"{size_seconds} seconds",
        f"{slide_seconds} seconds",
        f"{offset} seconds",
    )


def emit_closed_spans(posts: DataFrame, size: timedelta, slide: timedelta) -> DataFrame:
    """Buffer admitted posts until their windows close, then emit them for ``compute_span_metrics``.

    A post is buffered once per window that stays open, but only once for all windows closed by its
    own delivery. The watermark passes those in a single step, so all posts in a window are emitted
    from the state store in the same batch. Posts are grouped into hash buckets because state store
    cost depends far more on row count than on row size.
    """
    first_window, last_window = window_index_range(col("event_time"), size, slide)
    first_open, _ = window_index_range(col("closes_until"), size, slide)
    window_index = col("number")
    last_closed = first_open - 1
    pending_windows = sequence(
        greatest(first_window, last_closed), greatest(last_window, last_closed)
    )
    window_end = timestamp_seconds(
        window_index * seconds(slide) + seconds(size) + _TIME_SHIFT_SECONDS
    )
    # Copy the stream_time metadata so that the watermark also applies to this column.
    emit_time = window_end.alias("due", metadata=posts.schema["stream_time"].metadata)
    bucket = pmod(
        F.hash("post_id"), lit(_BUNDLES_PER_TASK * get_parallelism(posts.sparkSession))
    )
    span = struct(
        "video_id",
        "author_id",
        when(window_index == last_closed, first_window)
        .otherwise(window_index)
        .alias("first_window"),
        least(window_index, last_window).alias("last_window"),
    )
    return (
        posts.withColumn(
            "number", explode(when(isnotnull("event_time"), pending_windows))
        )
        .select(bucket.alias("bundle"), "delivery", emit_time, span.alias("span"))
        .groupBy("bundle", "delivery", "due")
        .agg(collect_list("span").alias("spans"))
        .select(inline("spans"), lit(1).alias("posts"))
    )


def event_window() -> Column:
    """Convert the bounds of a ``stream_window`` back to event time, as ``time_window``."""
    bounds = (
        _shift_timestamp(f"window.{bound}", -_TIME_SHIFT_SECONDS).alias(bound)
        for bound in ("start", "end")
    )
    return struct(*bounds).alias("time_window")


def _shift_timestamp(time_column: str, offset_seconds: int) -> Column:
    return timestamp_seconds(unix_seconds(time_column) + offset_seconds)
