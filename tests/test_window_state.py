"""Tests for the amount of window state the silver stream writes. All posts are synthetic."""

from contextlib import closing
from datetime import timedelta

import pytest

from clippulse import Settings
from clippulse.refresh import run_refresh_loop
from clippulse.streaming.posts import start_silver
from tests.helpers import T0_MILLIS, assert_rows, configured, land, post

BACKLOG = [post(f"p{n}", 300 * n, video=f"v{n}") for n in range(20)]
FAR_FUTURE_POST = post("far ahead", 99_000)


def window_rows_written(job):
    operators = (
        op
        for progress in job.queries[-1].recentProgress
        for op in progress.stateOperators
    )
    return sum(
        op.numRowsUpdated for op in operators if op.operatorName == "stateStoreSave"
    )


def assert_closed_windows(warehouse, posts, size=3600, slide=300):
    """Assert that silver matches a brute-force count. Assumes no late or duplicate posts."""
    watermark = max(record["ts"] for record in posts) // 1000 - 600
    authors = {}
    for start in range(
        (T0_MILLIS // 1000 - size) // slide * slide, watermark - size + 1, slide
    ):
        for record in posts:
            if start <= record["ts"] // 1000 < start + size:
                authors.setdefault((start, record["video_id"]), []).append(
                    record["author_id"]
                )
    silver_df = warehouse.silver.read().selectExpr(
        "unix_seconds(time_window.start)", "video_id", "post_count", "uniq_users_est"
    )
    assert_rows(
        silver_df,
        [(*key, len(ids), len(set(ids) - {None})) for key, ids in authors.items()],
    )


def test_windows_closed_by_same_batch_use_one_state_row_per_post(warehouse):
    land(warehouse.landing, [*BACKLOG, FAR_FUTURE_POST])
    with start_silver(warehouse) as job:
        job.catch_up()
        assert window_rows_written(job) == len(BACKLOG) + 12
    assert_closed_windows(warehouse, [*BACKLOG, FAR_FUTURE_POST])


@pytest.mark.parametrize("size, slide", [(3600, 300), (3000, 420)])
def test_posts_with_some_open_windows_merge_with_new_posts_after_restart(
    warehouse, size, slide
):
    settings = Settings(
        window_size=timedelta(seconds=size), window_slide=timedelta(seconds=slide)
    )
    first_batch = [
        post("a", 0),
        post("b", 10, author=None),
        post("c", 2400, video=None),
    ]
    second_batch = [
        post("d", 1801),
        post("e", 1900, author=""),
        *BACKLOG[7:],
        FAR_FUTURE_POST,
    ]
    land(warehouse.landing, first_batch)
    start_silver(warehouse, settings).finish()
    assert_closed_windows(warehouse, first_batch, size, slide)
    land(warehouse.landing, second_batch)
    with start_silver(warehouse, settings) as job:
        job.catch_up()
        assert len(second_batch) <= window_rows_written(job) < len(second_batch) + 12
    assert_closed_windows(warehouse, first_batch + second_batch, size, slide)


def test_refresh_loop_processes_backlog_without_per_window_state(warehouse):
    state_row_counts = []

    def catch_up(stream):
        stream.catch_up()
        state_row_counts.append(window_rows_written(stream))

    land(warehouse.landing, [*BACKLOG, FAR_FUTURE_POST])
    with closing(
        run_refresh_loop(warehouse, candidates=(), before_cycle=catch_up)
    ) as cycles:
        assert next(cycles).videos_scored == len(BACKLOG)
    assert_rows(
        warehouse.features.read().select("engagement_24h"), [(12,)] * len(BACKLOG)
    )
    assert state_row_counts == [len(BACKLOG) + 12]


def test_state_rows_stay_bounded_for_large_batches_across_restart(warehouse):
    all_posts = []
    for start, count in ((0, 3000), (20_000, 9000)):
        backlog = [
            post(f"p{start + n}", start + n, video=f"v{n % 3}", author=f"u{n % 997}")
            for n in range(count)
        ]
        batch = [*backlog, post(f"ahead of {start}", start + 19_000, video="v0")]
        all_posts += batch
        land(warehouse.landing, batch)
        two_shuffle_partitions = configured(
            warehouse.spark, {"spark.sql.shuffle.partitions": "2"}
        )
        with two_shuffle_partitions, start_silver(warehouse) as job:
            job.catch_up()
            assert window_rows_written(job) <= 2 * 256 + 12
    assert_closed_windows(warehouse, all_posts)
