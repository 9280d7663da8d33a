"""Test helpers for comparing results against DuckDB and brute-force reference implementations."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from operator import le
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clippulse.sources.archive import TABLES, table_path
from clippulse.support.folder import Folder

# 2024-01-01 00:00:00 UTC, the base timestamp for synthetic posts.
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T0_MILLIS = 1_704_067_200_000
HOUR = timedelta(hours=1)


def post(post_id, second=0, video="v", author="u", lang="en", **more) -> dict:
    """Build a test post with an event time ``second`` seconds after ``T0``."""
    ts = None if second is None else T0_MILLIS + 1000 * second
    return (
        dict(post_id=post_id, video_id=video, author_id=author, lang=lang, ts=ts) | more
    )


def window(video, hour, post_count, author_count=None) -> tuple:
    """Build a silver-layer test row whose window starts ``hour`` hours after ``T0``."""
    return (
        video,
        {"start": T0 + hour * HOUR, "end": T0 + (hour + 1) * HOUR},
        post_count,
        author_count,
    )


def land(landing_dir: str, records: Iterable[dict | str]) -> None:
    """Atomically write records to the next sequentially numbered file in a landing directory."""
    landing_path = Path(landing_dir)
    landing_path.mkdir(parents=True, exist_ok=True)
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    temp_file = landing_path / ".draft"
    temp_file.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    # Streaming sources order files by modification time, so the timestamps must differ.
    time.sleep(0.01)
    temp_file.rename(
        landing_path / f"{len(list(landing_path.glob('*.json'))):04d}.json"
    )


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against an archive's tables and return the result."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns and then by float columns, with nulls last."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (v is None, v) if not isinstance(v, float) else (False, 0) for v in row
        ]
        return non_float_key, [
            math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 relative float tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, to_sorted_rows(expected))


def assert_estimates_within_tolerance(
    pairs: Iterable[tuple[int | None, int | None]],
) -> None:
    """Assert that (estimated, exact) distinct counts are consistent with a 5% standard error."""
    pairs = list(pairs)
    assert all((estimate is None) == (exact is None) for estimate, exact in pairs)
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in pairs if exact is not None
    ]
    assert all(error <= max(10, 0.35 * exact) for error, exact in errors)
    outlier_count = sum(error > max(2, 0.15 * exact) for error, exact in errors)
    assert outlier_count <= math.ceil(len(pairs) / 100)


def assert_near_quantile(
    value: float, values: Iterable[float], quantile: float
) -> None:
    """Assert that ``value`` is in ``values`` and within 0.1% rank error of the quantile."""
    sorted_values = sorted(values)
    min_rank = max(math.floor((quantile - 0.001) * len(sorted_values)), 1)
    assert (
        value
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + 0.001) * len(sorted_values))
        ]
    )


def assert_top_decile_labels(features: DataFrame | pa.Table) -> None:
    """Assert that the label is 1 exactly when engagement meets a threshold near its 0.9 quantile."""
    rows = to_sorted_rows(features.select(["engagement_24h", "label"]))
    threshold = min(engagement for engagement, label in rows if label == 1)
    assert all(label == (engagement >= threshold) for engagement, label in rows)
    assert_near_quantile(threshold, [engagement for engagement, _ in rows], 0.9)


def dominator_counts(points: Sequence[Sequence[float]]) -> list[int]:
    """Count each point's Pareto dominators by brute force, minimizing every dimension."""
    return [
        sum(other != point and all(map(le, other, point)) for other in points)
        for point in points
    ]


def pr_area(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute the area under the precision-recall curve directly from its definition."""
    score_array = np.asarray(scores, float)
    is_positive = np.asarray(labels) == 1
    hits_by_threshold = [
        is_positive[score_array >= threshold]
        for threshold in np.unique(score_array)[::-1]
    ]
    precision = [hits.mean() for hits in hits_by_threshold]
    recall = [hits.sum() / is_positive.sum() for hits in hits_by_threshold]
    return float(np.trapezoid([precision[0], *precision], [0, *recall]))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan_text = df._jdf.queryExecution().executedPlan().toString()
    return plan_text.split("\n+- == Initial Plan ==")[0]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at_rename(count: int) -> Iterator[None]:
    """Simulate a process crash: allow ``count`` directory renames, then abort the block on the next."""
    original_rename = Folder.rename
    allowed_renames = iter([True] * count)

    def rename_or_crash(*args) -> None:
        if not next(allowed_renames, False):
            raise SystemExit
        original_rename(*args)

    with patch.object(Folder, "rename", rename_or_crash), suppress(SystemExit):
        yield


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(_normalize_type(column.type))) for column in table.schema]
