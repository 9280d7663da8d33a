"""Detection of late posts, which Spark's built-in watermark would drop silently."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clippulse.functions.clock import seconds
from clippulse.schemas import POST_FIELDS
from clippulse.sources.table import StreamBatch, Table

_MAX_EVENT_TIME_KEY = "newest_second"


@dataclass(frozen=True)
class Watermark:
    """The maximum event time across all committed micro-batches, minus ``delay``.

    The maximum is stored in the commit metadata (marks) of ``table`` with each batch's rows, so it
    survives restarts and a replayed batch is classified identically.
    """

    table: Table
    delay: timedelta

    def classify(self, posts: DataFrame, batch: StreamBatch) -> DataFrame:
        """Add the ``delivery`` (1-based batch number), ``watermark`` and ``is_late`` columns.

        A row is late if its event time is at or before the watermark. The first batch has no
        watermark, and a row with a null event time is never late.
        """
        watermark = timestamp_seconds(self._newest() - seconds(self.delay))
        return posts.withColumns(
            {
                "delivery": lit(batch.number + 1),
                "watermark": watermark,
                "is_late": coalesce(col("event_time") <= watermark, lit(False)),
            }
        )

    def second(self) -> int | None:
        """Return the watermark in epoch seconds, or ``None`` until an event time is committed."""
        max_event_time = self.table.mark(_MAX_EVENT_TIME_KEY)
        return None if max_event_time is None else max_event_time - seconds(self.delay)

    def marks_after(self, rows: DataFrame, time_column: str) -> dict[str, int | None]:
        """Return the marks to commit with a batch to advance the watermark for the next one."""
        [max_event_time] = rows.agg(
            greatest(unix_seconds(F.max(time_column)), self._newest())
        ).first()
        return {_MAX_EVENT_TIME_KEY: max_event_time}

    def set_by(self, marks: dict[str, int | None]) -> Column:
        """Return the watermark that takes effect once ``marks`` are committed."""
        return timestamp_seconds(
            lit(marks[_MAX_EVENT_TIME_KEY]).cast("bigint") - seconds(self.delay)
        )

    def _newest(self) -> Column:
        return lit(self.table.mark(_MAX_EVENT_TIME_KEY)).cast("bigint")


def pack_late_rows(classified: DataFrame) -> DataFrame:
    """Pack late rows into a ``late_row`` struct and drop top-level ``text`` to save cache space."""
    record = struct("delivery", *POST_FIELDS, "landed_at", "event_time", "watermark")
    return classified.withColumn("late_row", when(col("is_late"), record)).drop("text")


def late_rows(packed: DataFrame) -> DataFrame:
    """Unpack the late rows from the output of ``pack_late_rows``, with all post fields."""
    return packed.filter("late_row IS NOT NULL").select("late_row.*")
