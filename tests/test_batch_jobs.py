"""Tests for batch job writes and reports, which the plan output tests do not cover."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from clippulse import Settings, Warehouse, schemas
from clippulse.jobs.bronze import (
    IngestReport,
    compact,
    ingest,
    replay_daily_runs,
    get_sample_store,
)
from clippulse.jobs.gold import GoldReport, merge_new_windows, rebuild_features
from clippulse.jobs.predictions import (
    append_scores,
    current_scores,
    upsert_current_scores,
)
from clippulse.jobs.retention import read_silver_and_history, roll_up_old_windows
from clippulse.jobs.silver import (
    UpsertReport,
    backfill,
    backfill_windows,
    upsert_windows,
)
from clippulse.reports.dashboard import get_summary_metrics
from clippulse.sources.table import TableNotFoundError
from clippulse.streaming.bronze import ingest_new_files
from tests.helpers import (
    HOUR,
    T0,
    T0_MILLIS,
    assert_rows,
    land,
    post,
    to_sorted_rows,
    stopping_at_rename,
    window,
)

DAY = date(2024, 1, 30)


def stored(post_id, day=DAY, video="v", author="u"):
    return (post_id, video, author, None, "en", 0, day, "feed")


def test_ingest_drops_only_ids_stored_within_lookback(warehouse, frame):
    history = [
        stored("too old", date(2024, 1, 22)),
        stored("recent", date(2024, 1, 23)),
    ]
    warehouse.bronze.append(frame(schemas.BRONZE, history))
    land(warehouse.landing, map(post, ["too old", "recent", "new", "new", None]))
    assert ingest(warehouse, DAY) == IngestReport(rows_read=5, rows_appended=4)
    assert ingest(warehouse, DAY) == IngestReport(rows_read=5, rows_appended=1)
    files = warehouse.bronze.read().inputFiles()
    assert any("/ingest_date=2024-01-30/source=mock_api/" in file for file in files)


def test_each_ingest_samples_before_deduplication(warehouse):
    settings = Settings(sample_key="author_id", sample_size=2)
    land(
        warehouse.landing, [post(f"p{n}", author="007" if n else "") for n in range(6)]
    )
    days = [DAY, DAY + timedelta(days=1)]
    for day in days:
        ingest(warehouse, day, settings)
    store = get_sample_store(warehouse, settings)
    for author, sample_size in (("007", 2), ("", 1)):
        sample_df = store.read_key(schemas.BRONZE, author)
        assert_rows(
            sample_df.select("ingest_date"), [(day,) for day in days * sample_size]
        )


def test_ingest_fails_when_bronze_exists_but_cannot_be_read(warehouse, frame):
    warehouse.bronze.append(frame(schemas.BRONZE, [stored("a")]))
    # Simulate a corrupt Parquet file.
    next(Path(warehouse.bronze.path).rglob("*.parquet")).write_bytes(b"not parquet")
    land(warehouse.landing, [post("a")])
    with pytest.raises(Py4JJavaError):
        ingest(warehouse, DAY, Settings(sample_size=0))
    assert warehouse.bronze.version() == 1


@pytest.mark.parametrize("job", [ingest, ingest_new_files])
def test_concurrent_ingest_does_not_write_duplicates(warehouse, monkeypatch, job):
    land(warehouse.landing, [post("a")])
    concurrent_writers = [Warehouse(warehouse.spark, warehouse.root)]
    stage = warehouse.bronze.stage

    def stage_after_concurrent_ingest(rows, cluster):
        if concurrent_writers:
            assert ingest(concurrent_writers.pop(), DAY).rows_appended == 1
        return stage(rows, cluster)

    monkeypatch.setattr(warehouse.bronze, "stage", stage_after_concurrent_ingest)
    assert job(warehouse, DAY).rows_appended == 0
    assert warehouse.bronze.read().count() == 1
    assert get_sample_store(warehouse).read(schemas.BRONZE).count() == 2


@pytest.mark.parametrize("renames, runs", [(0, 1), (1, 1), (2, 2)])
def test_ingest_publishes_sample_only_if_append_committed(warehouse, renames, runs):
    land(warehouse.landing, [post(f"p{n}") for n in range(80)])
    with stopping_at_rename(renames):
        ingest(warehouse, DAY)
    assert warehouse.bronze.exists() == (runs == 2)
    assert get_sample_store(warehouse).read(schemas.BRONZE).isEmpty()
    ingest(warehouse, DAY)
    assert warehouse.bronze.read().count() == 80
    assert (
        get_sample_store(warehouse).read_key(schemas.BRONZE, "v").count() == 50 * runs
    )


def test_compaction_recovers_from_crash_and_reports_removed_rows(warehouse, frame):
    expected = [stored("a", date(2024, 1, 1)), stored(None), stored(None)]
    warehouse.bronze.append(
        frame(schemas.BRONZE, [*expected, stored("a"), stored("a")])
    )
    with stopping_at_rename(1):
        compact(warehouse.bronze)
    assert [compact(warehouse.bronze), compact(warehouse.bronze)] == [2, 0]
    assert_rows(warehouse.bronze.read(), expected)


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_dropped_duplicates_do_not_extend_lookback(frame, max_bytes):
    landed_rows = [
        (*stored("a")[:6], T0 + timedelta(days=day - 1)) for day in (1, 6, 9, 9, 16, 17)
    ]
    replayed_df = replay_daily_runs(
        frame(schemas.LANDED_POST, landed_rows), Settings(), max_bytes
    )
    assert_rows(replayed_df.selectExpr("day(ingest_date)"), [(1,), (9,), (9,), (17,)])


def test_upsert_replaces_all_matching_rows_and_preserves_other_partitions(
    warehouse, frame
):
    silver = warehouse.silver
    initial_rows = [
        window(None, 0, 1),
        window(None, 0, 2),
        window("a", 0, 3),
        window("a", 48, 4),
    ]
    assert upsert_windows(silver, frame(schemas.SILVER, initial_rows)) == UpsertReport(
        0, 4
    )
    unaffected_files = {
        file for file in silver.read().inputFiles() if "2024-01-03" in file
    }
    updates_df = frame(schemas.SILVER, [window(None, 0, 5), window("b", 0, 6)])
    assert upsert_windows(silver, updates_df) == UpsertReport(
        rows_replaced=2, rows_inserted=1
    )
    assert upsert_windows(silver, updates_df) == UpsertReport(
        rows_replaced=2, rows_inserted=0
    )
    expected = [(None, 5), ("a", 3), ("a", 4), ("b", 6)]
    assert_rows(silver.read().select("video_id", "post_count"), expected)
    assert unaffected_files and unaffected_files < set(silver.read().inputFiles())


def test_range_backfill_updates_only_windows_ending_in_range(warehouse, frame):
    posts = [
        (f"p{n}", "v", "u", None, "en", T0_MILLIS + n * 3_600_000) for n in range(4)
    ]
    warehouse.bronze.append(
        frame(schemas.BRONZE, [(*fields, DAY, "feed") for fields in posts])
    )
    warehouse.silver.append(
        frame(schemas.SILVER, [window("v", hour, 9) for hour in (0, 1, 3)])
    )
    hourly_settings = Settings(window_slide=HOUR)
    assert backfill(
        warehouse, hourly_settings, T0 + 2 * HOUR, T0 + 3 * HOUR
    ) == UpsertReport(1, 1)
    counts = to_sorted_rows(
        warehouse.silver.read().select("time_window.end", "post_count")
    )
    assert [count for _, count in counts] == [9, 1, 1, 9]


def test_range_repair_deletes_orphaned_rows_and_preserves_rows_outside_range(
    warehouse, frame
):
    warehouse.bronze.append(
        frame(schemas.BRONZE, [(*stored("p")[:5], T0_MILLIS, DAY, "feed")])
    )
    rows = [
        window("v", 0, 9),
        window("unbacked", 1, 9),
        window("v", 2, 8),
        window("v", 48, 7),
    ]
    warehouse.silver.append(frame(schemas.SILVER, rows))
    unaffected_files = {
        file for file in warehouse.silver.read().inputFiles() if "2024-01-03" in file
    }
    for _ in range(2):
        backfill_windows(
            warehouse, T0 + HOUR, T0 + 3 * HOUR, Settings(window_slide=HOUR)
        )
        assert_rows(warehouse.silver.read().select("post_count"), [(1,), (8,), (7,)])
    assert unaffected_files < set(warehouse.silver.read().inputFiles())


@pytest.mark.parametrize("renames", range(1, 5))
def test_rollup_recovers_from_crash_and_preserves_features(warehouse, frame, renames):
    rows = [
        window("a", 0, 1, 5),
        window("a", 1, 2, 3),
        window(None, 24, 4),
        window("a", 48, 8, 1),
    ]
    warehouse.silver.append(frame(schemas.SILVER, rows))

    def assert_all_time_features():
        rebuild_features(warehouse, authors_from="silver")
        assert_rows(
            warehouse.features.read().drop("label"), [("a", 11, 5), (None, 4, None)]
        )

    with stopping_at_rename(renames):
        roll_up_old_windows(warehouse, date(2024, 1, 10))
    assert_all_time_features()
    roll_up_old_windows(warehouse, date(2024, 1, 10))
    assert_all_time_features()
    windows_df, totals_df = read_silver_and_history(warehouse)
    assert_rows(
        totals_df, [("a", date(2024, 1, 1), 3, 5), (None, date(2024, 1, 2), 4, None)]
    )
    assert windows_df.count() == 1 and not list(
        Path(warehouse.silver.path).rglob("*=2024-01-01")
    )


def test_backfill_does_not_reinsert_rolled_up_windows(warehouse, frame):
    warehouse.bronze.append(
        frame(schemas.BRONZE, [(*stored("p")[:5], T0_MILLIS, DAY, "feed")])
    )
    backfill(warehouse)
    assert roll_up_old_windows(warehouse, DAY) == 12
    assert backfill(warehouse) == UpsertReport(0, 0)
    assert rebuild_features(warehouse).cut == 12


@pytest.mark.parametrize("ts", [T0_MILLIS * 1000, -T0_MILLIS * 1000])
def test_backfill_is_idempotent_with_extreme_timestamps(warehouse, frame, ts):
    warehouse.bronze.append(
        frame(schemas.BRONZE, [("p", "v", "u", None, "en", ts, DAY, "feed")])
    )
    assert [backfill(warehouse), backfill(warehouse)] == [
        UpsertReport(0, 12),
        UpsertReport(12, 0),
    ]
    assert warehouse.silver.read().count() == 12


@pytest.mark.parametrize(
    "silver_column, bronze_drops, authors_from, authors",
    [
        ("uniq_users_est", (), "auto", 2),
        ("uniq_users_est", ("author_id",), "auto", 3),
        ("uniq_users_est", None, "auto", None),
        ("uniq_authors_est", (), "auto", 9),
        ("uniq_authors_est", (), "bronze", 2),
        ("uniq_users_est", (), "silver", 9),
    ],
)
def test_gold_author_count_source_selection(
    warehouse, frame, silver_column, bronze_drops, authors_from, authors
):
    rows = [window("v", 0, 5, 9), window("v", 1, 5, 4), window(None, 0, 1, 1)]
    windows_df = frame(schemas.SILVER, rows)
    warehouse.silver.append(
        windows_df.withColumnRenamed("uniq_users_est", silver_column)
    )
    if bronze_drops is not None:
        posts = [
            stored("a"),
            stored("b"),
            stored("c", author="w"),
            stored("d", video=None),
        ]
        warehouse.bronze.append(frame(schemas.BRONZE, posts).drop(*bronze_drops))
    assert rebuild_features(warehouse, authors_from=authors_from) == GoldReport(
        videos=2, cut=10
    )
    assert_rows(warehouse.features.read(), [("v", 10, authors, 1), (None, 1, None, 0)])


def test_merge_resumes_from_rebuild_and_is_idempotent(warehouse, frame):
    warehouse.silver.append(frame(schemas.SILVER, [window("a", 0, 5, 2)]))
    rebuild_features(warehouse, authors_from="silver")
    warehouse.silver.append(
        frame(schemas.SILVER, [window("a", 1, 1, 7), window("b", 1, 9, 7)])
    )
    with stopping_at_rename(1):
        merge_new_windows(warehouse)
    assert_rows(warehouse.features.read(), [("a", 5, 2, 1)])
    for _ in range(2):
        assert merge_new_windows(warehouse, covers_until=T0) == GoldReport(
            videos=2, cut=9
        )
        assert_rows(warehouse.features.read(), [("a", 6, 2, 0), ("b", 9, None, 1)])


def test_merge_succeeds_after_rebuild_from_empty_silver(warehouse, frame):
    warehouse.silver.append(frame(schemas.SILVER, []))
    assert rebuild_features(warehouse) == GoldReport(videos=0, cut=None)
    warehouse.silver.append(frame(schemas.SILVER, [window("a", 0, 5)]))
    assert merge_new_windows(warehouse) == GoldReport(videos=1, cut=5)


def test_merge_requires_snapshot_high_water_mark(warehouse, frame):
    warehouse.features.overwrite(frame(schemas.FEATURES, [("a", 1, 1, 1)]))
    with pytest.raises(ValueError, match="covers_until"):
        merge_new_windows(warehouse)


def test_score_formula(warehouse, frame):
    features = [
        ("zero", 0, 0, 0),
        ("nine", 8, 10, 1),
        ("unknown", 5, None, 0),
        (None, -2, 10, 0),
    ]
    warehouse.features.overwrite(frame(schemas.FEATURES, features))
    with stopping_at_rename(1):
        append_scores(warehouse, T0)
    assert append_scores(warehouse, T0).row_count == 4
    expected = [("zero", 0.0), ("nine", 0.9), ("unknown", None), (None, None)]
    assert_rows(warehouse.predictions.read().drop("event_time"), expected)


def test_score_upsert_is_idempotent_and_order_independent(warehouse, frame):
    newer = [("a", None, T0 + HOUR), ("b", 0.5, T0 + HOUR)]
    older = [("a", 0.9, T0), ("b", 0.2, T0 + HOUR), ("c", 0.1, T0)]
    for batch in (older, newer, older):
        upsert_current_scores(warehouse, frame(schemas.PREDICTION, batch))
    scores = to_sorted_rows(current_scores(warehouse).read().drop("event_time"))
    assert scores == [("a", None), ("b", 0.5), ("c", 0.1)]


def test_dashboard_raises_when_tables_are_missing(warehouse):
    with pytest.raises(TableNotFoundError, match="no data yet"):
        get_summary_metrics(warehouse, DAY)
