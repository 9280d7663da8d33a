"""Batch backfills for silver. The stream that normally writes it is in ``streaming.posts``."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    unix_date,
    zeroifnull,
)

from clippulse.functions.clock import to_utc_date, utc_midnight
from clippulse.jobs.retention import folded_before
from clippulse.operators.cleaning import deduplicate_posts
from clippulse.operators.joins import join_salted
from clippulse.operators.windows import (
    filter_windows_ending_from,
    flatten_window,
    compute_sliding_metrics,
)
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.dated_table import DatedTable
from clippulse.sources.table import Table
from clippulse.support.scratch import cached
from clippulse.warehouse import Warehouse, window_date

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("window_start", "window_end", "video_id")


@dataclass(frozen=True)
class UpsertReport:
    """Counts of existing rows replaced and unmatched new rows inserted by an upsert."""

    rows_replaced: int
    rows_inserted: int


def backfill(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
    until: datetime | None = None,
) -> UpsertReport:
    """Recompute windows from bronze, including late-arriving posts, and upsert them into silver.

    ``since`` and ``until`` limit the backfill to windows ending in that range. Stop the silver
    stream first, and keep ``until`` behind its watermark if the stream will be resumed.
    """
    windows = _recompute_windows(
        warehouse, settings, _skip_rolled_up_dates(warehouse, since)
    )
    if until:
        windows = windows.filter(col("time_window.end") <= lit(until))
    report = upsert_windows(warehouse.silver, windows)
    log.info(
        "silver: replaced %d rows, inserted %d",
        report.rows_replaced,
        report.rows_inserted,
    )
    return report


def backfill_windows(
    warehouse: Warehouse,
    since: datetime,
    until: datetime,
    settings: Settings = DEFAULTS,
) -> None:
    """Overwrite all windows ending in ``[since, until)`` with windows recomputed from bronze.

    Rows with no source posts are deleted. The silver stream may keep running if it has already
    closed these windows; a concurrent append to an affected date partition makes this job fail.
    """
    silver = warehouse.silver
    since = _skip_rolled_up_dates(warehouse, since)
    if since >= until:
        return
    first_date = to_utc_date(since)
    last_date = to_utc_date(until - timedelta(microseconds=1))
    dates = [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    window_end = col("time_window.end")
    in_range = (window_end >= lit(since)) & (window_end < lit(until))

    version = silver.version()
    existing = silver.read()
    unchanged = existing.filter(col("window_date").isin(dates) & ~in_range)
    recomputed = _recompute_windows(warehouse, settings, since, until).filter(in_range)
    merged = unchanged.unionByName(recomputed, allowMissingColumns=True)
    silver.replace_dates(merged, [day.isoformat() for day in dates], if_version=version)
    log.info(
        "silver: recounted the windows that end from %s and before %s", since, until
    )


def upsert_windows(silver: DatedTable, windows: DataFrame) -> UpsertReport:
    """Upsert by window and video with null-safe key matching, replacing all matching rows.

    Only the date partitions present in ``windows`` are rewritten, in one atomic commit.
    """
    version = silver.version()
    if not silver.exists():
        return UpsertReport(0, silver.append(windows, if_version=version).row_count)
    with cached(windows) as updates:
        # Collect epoch days, because a bad timestamp can fall outside Python's date range.
        epoch_days, update_count = updates.agg(
            collect_set(unix_date(window_date())), count("*")
        ).head()
        existing = silver.read().filter(unix_date("window_date").isin(epoch_days))
        with cached(_find_matching_keys(existing, updates)) as matching_keys:
            matched_count, replaced_count = matching_keys.agg(
                count("*"), zeroifnull(F.sum("count"))
            ).first()
            unchanged = join_salted(
                _with_key_columns(existing), matching_keys, _KEY_COLUMNS, "left_anti"
            )
            merged = unchanged.select(*existing.columns).unionByName(
                updates, allowMissingColumns=True
            )
            silver.replace_dates(merged, if_version=version)
    return UpsertReport(replaced_count, update_count - matched_count)


def read_windows(silver: Table) -> DataFrame:
    """Read silver for display, with flattened window bounds and no partition column."""
    return flatten_window(silver.read().drop("window_date"))


def _skip_rolled_up_dates(
    warehouse: Warehouse, since: datetime | None
) -> datetime | None:
    """Advance ``since`` past any dates already rolled up into daily totals."""
    cutoff = folded_before(warehouse)
    return max(filter(None, (since, cutoff and utc_midnight(cutoff))), default=None)


def _recompute_windows(
    warehouse: Warehouse,
    settings: Settings,
    since: datetime | None,
    until: datetime | None = None,
) -> DataFrame:
    """Recompute windows ending at or after ``since``; any ending after ``until`` are incomplete."""
    bronze = warehouse.bronze.read()
    arrival_column = "landed_at" if "landed_at" in bronze.columns else "ingest_date"
    posts = deduplicate_posts(bronze, arrival_column, settings.language)
    if since:
        posts = posts.filter(col("event_time") >= lit(since - settings.window_size))
    if until:
        posts = posts.filter(col("event_time") < lit(until))
    windows = compute_sliding_metrics(
        posts, settings.window_size, settings.window_slide
    )
    windows = filter_windows_ending_from(windows, since) if since else windows
    return windows.withColumnRenamed("authors", "uniq_users_est")


def _find_matching_keys(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the keys present in both inputs, with the ``count`` of existing rows for each."""
    existing_keys = flatten_window(existing).select(
        *_KEY_COLUMNS, lit(False).alias("is_fresh")
    )
    update_keys = flatten_window(updates).select(
        *_KEY_COLUMNS, lit(True).alias("is_fresh")
    )
    return (
        existing_keys.unionByName(update_keys)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count_if(~col("is_fresh")).alias("count"),
            F.max("is_fresh").alias("renewed"),
        )
        .filter("renewed AND count > 0")
    )


def _with_key_columns(windows: DataFrame) -> DataFrame:
    bounds = {
        "window_start": col("time_window.start"),
        "window_end": col("time_window.end"),
    }
    return windows.withColumns(bounds)
