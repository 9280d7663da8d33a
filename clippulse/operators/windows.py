"""Compute sliding event-time windows over a batch of posts, and filter stored windows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from clippulse.functions.clock import seconds, utc_date
from clippulse.settings import DEFAULTS

# Windows are indexed from the epoch and grouped into runs of this many consecutive windows.
_WINDOWS_PER_RUN = 12


def compute_sliding_metrics(
    posts_df: DataFrame,
    size: timedelta = DEFAULTS.window_size,
    slide: timedelta = DEFAULTS.window_slide,
) -> DataFrame:
    """Compute exact ``post_count`` and distinct ``authors`` per video and non-empty ``time_window``.

    Windows are epoch-aligned, start every ``slide`` and are end-exclusive. Grouping by ``window()``
    would send each post through both shuffles once per window (twelve times by default). Instead,
    each row holds one counter per window in a run, so a post goes through at most twice. Windows
    are exploded after the final shuffle.
    """
    first_index, last_index = window_index_range(col("event_time"), size, slide)
    span_cols = {
        "first_window": first_index,
        "last_window": last_index,
        "posts": lit(1),
    }
    return compute_span_metrics(
        posts_df.filter("event_time IS NOT NULL").withColumns(span_cols), size, slide
    )


def window_index_range(
    timestamp: Column, size: timedelta, slide: timedelta
) -> tuple[Column, Column]:
    """Return the epoch-based indexes of the first and last windows containing ``timestamp``."""
    epoch_secs = unix_seconds(timestamp)
    size_secs = seconds(size)
    slide_secs = seconds(slide)
    return floor((epoch_secs - size_secs) / slide_secs) + 1, floor(
        epoch_secs / slide_secs
    )


def compute_span_metrics(
    spans_df: DataFrame, size: timedelta, slide: timedelta
) -> DataFrame:
    """Compute the same metrics as ``compute_sliding_metrics`` from precomputed window ranges.

    Each row holds a ``posts`` count for one author and video, which applies to every window from
    ``first_window`` through ``last_window``.
    """
    size_secs = seconds(size)
    slide_secs = seconds(slide)
    start = (col("run") * _WINDOWS_PER_RUN + col("place")) * slide_secs
    bounds = struct(
        timestamp_seconds(start).alias("start"),
        timestamp_seconds(start + size_secs).alias("end"),
    )
    return (
        _aggregate_runs(_explode_runs(spans_df))
        .select("video_id", "run", posexplode("windows").alias("place", "metrics"))
        .filter("metrics.post_count > 0")
        .select("video_id", bounds.alias("time_window"), "metrics.*")
    )


def filter_windows_ending_from(
    windows_df: DataFrame, cutoff: datetime | Column
) -> DataFrame:
    """Keep windows ending at or after ``cutoff``, pruning earlier silver date partitions."""
    if "window_date" in windows_df.columns:
        windows_df = windows_df.filter(col("window_date") >= utc_date(lit(cutoff)))
    return windows_df.filter(col("time_window.end") >= lit(cutoff))


def flatten_window(windows_df: DataFrame) -> DataFrame:
    """Replace ``time_window`` with leading ``window_start`` and ``window_end`` columns."""
    bounds = ("time_window.start AS window_start", "time_window.end AS window_end")
    return windows_df.selectExpr(*bounds, "*").drop("time_window")


def _explode_runs(spans_df: DataFrame) -> DataFrame:
    """Explode spans into one row per overlapping ``run``, with ``first`` and ``last`` offsets."""
    first_window = col("first_window")
    last_window = col("last_window")
    runs = sequence(
        floor(first_window / _WINDOWS_PER_RUN), floor(last_window / _WINDOWS_PER_RUN)
    )
    return (
        spans_df.withColumn("run", explode(runs))
        .withColumn("first", first_window - col("run") * _WINDOWS_PER_RUN)
        .withColumn("last", last_window - col("run") * _WINDOWS_PER_RUN)
    )


def _aggregate_runs(spans_df: DataFrame) -> DataFrame:
    """Aggregate each video and run into a ``windows`` array of ``post_count`` and ``authors``.

    Grouping by author first spreads hot videos across tasks and deduplicates authors.
    """
    author_posts_template = (
        "sum(if({place} BETWEEN first AND last, posts, 0)) AS posts_{place}"
    )
    metrics_template = """struct(
        sum(posts_{place}) AS post_count,
        count_if(posts_{place} > 0 AND author_id IS NOT NULL) AS authors)"""

    def build_window_exprs(template: str) -> list[Column]:
        return [
            expr(template.format(place=offset)) for offset in range(_WINDOWS_PER_RUN)
        ]

    return (
        spans_df.groupBy("video_id", "run", "author_id")
        .agg(*build_window_exprs(author_posts_template))
        .groupBy("video_id", "run")
        .agg(array(*build_window_exprs(metrics_template)).alias("windows"))
    )
