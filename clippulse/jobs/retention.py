"""Silver retention: bound the table's size by rolling up old windows into daily totals per video.

The totals and silver are separate tables, so they cannot be updated atomically. Each run therefore
appends its totals under a unique rollup id. They become visible only with the commit that removes
the windows from silver and records that id, so a run that fails in between does not affect readers.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
)

from clippulse.operators.features import author_estimate
from clippulse.settings import DEFAULTS
from clippulse.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER_HISTORY = "silver_history"

_HISTORY_SCHEMA = (
    "video_id string, end_date date, post_count bigint, uniq_users_est bigint, fold int"
)

# Silver metadata keys: the committed rollup ids, and the exclusive rollup cutoff as an ISO date.
_FOLDS, _FOLDED_BEFORE = "folds", "folded_before"


def roll_up_old_windows(
    warehouse: Warehouse, run_date: date, retention_days: int = DEFAULTS.lookback_days
) -> int:
    """Roll up windows ending before ``run_date`` minus ``retention_days`` and return their count.

    Only each video's total post count and maximum author estimate are retained, which is all the
    features need. Only the partitions being rolled up are read.
    """
    silver = warehouse.silver
    history = warehouse.table(SILVER_HISTORY)
    version = silver.version()
    cutoff = run_date - timedelta(days=retention_days)
    windows, marks = silver.read_with_marks()
    expired = windows.filter(col("window_date") < lit(cutoff))
    dates, row_count = expired.agg(
        collect_set(col("window_date").cast("string")), count("*")
    ).first()
    if row_count:
        rollup_id = history.version()
        history.append(
            _aggregate_daily_totals(expired).withColumn("fold", lit(rollup_id)),
            if_version=rollup_id,
        )
        updated_marks = {
            _FOLDS: [*marks.get(_FOLDS, []), rollup_id],
            _FOLDED_BEFORE: max(marks.get(_FOLDED_BEFORE, ""), cutoff.isoformat()),
        }
        silver.replace_dates(
            expired.limit(0), dates, marks=updated_marks, if_version=version
        )
    log.info("silver: folded %d windows that ended before %s", row_count, cutoff)
    return row_count


def read_silver_and_history(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the current silver windows and the rolled-up daily totals, with no overlap."""
    windows, marks = warehouse.silver.read_with_marks()
    return windows, _read_history(warehouse, marks)


def read_all_time_windows(warehouse: Warehouse) -> DataFrame:
    """Read silver, adding each daily total as a zero-length window at the start of its date."""
    windows, marks = warehouse.silver.read_with_marks()
    if _FOLDS not in marks:
        return windows
    day_start = timestamp_seconds(unix_date("end_date").cast("bigint") * 86_400)
    bounds = struct(day_start.alias("start"), day_start.alias("end"))
    daily_totals = (
        _read_history(warehouse, marks)
        .withColumn("time_window", bounds)
        .drop("end_date")
    )
    return windows.unionByName(daily_totals, allowMissingColumns=True)


def folded_before(warehouse: Warehouse) -> date | None:
    """Return the rollup cutoff date. Writing earlier windows to silver would double-count them."""
    cutoff = warehouse.silver.mark(_FOLDED_BEFORE)
    return cutoff and date.fromisoformat(cutoff)


def _read_history(warehouse: Warehouse, marks: Mapping[str, Any]) -> DataFrame:
    totals = warehouse.table(SILVER_HISTORY).read_or_empty(_HISTORY_SCHEMA)
    return totals.filter(col("fold").isin(marks.get(_FOLDS, []))).drop("fold")


def _aggregate_daily_totals(windows: DataFrame) -> DataFrame:
    return windows.groupBy("video_id", col("window_date").alias("end_date")).agg(
        F.sum("post_count").alias("post_count"),
        F.max(author_estimate(windows)).alias("uniq_users_est"),
    )
