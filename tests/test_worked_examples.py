"""Tests for reports on small synthetic datasets, checked against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from clippulse.plans import audits, gold, models, predictions, trends, what_if
from clippulse.sources.archive import AS_OF, TABLES, table_path
from tests.helpers import HOUR, T0, T0_MILLIS, assert_rows, to_sorted_rows, window

MINUTE = timedelta(minutes=1)


@pytest.fixture
def run(spark, frame, tmp_path):
    """Provide a function that writes the given tables to an archive and runs a plan on it."""

    def run_plan(plan, **tables):
        for name, rows in tables.items():
            frame(TABLES[name], rows).write.parquet(table_path(str(tmp_path), name))
        return plan(spark, str(tmp_path))

    return run_plan


def landed(post_id, event_minute, arrival_minute, lang="en"):
    ts = None if event_minute is None else T0_MILLIS + 60_000 * event_minute
    return (post_id, "v", "u", None, lang, ts, T0 + arrival_minute * MINUTE)


def test_score_drift(run):
    first_run = [("a", 0.2), ("a", 0.4), ("b", 0.6), ("c", None), (None, 0.9)]
    second_run = [("a", 0.1), ("c", 0.5), ("d", float("nan"))]
    third_run = [("b", 0.8)]
    runs = enumerate([first_run, second_run, third_run])
    log = [(*row, T0 + hour * HOUR) for hour, rows in runs for row in rows]
    assert_rows(
        run(predictions.score_drift_by_run, prediction_log=log),
        [
            (datetime(2024, 1, 1, 0), 3, 3, 0, 0.5, None),
            (datetime(2024, 1, 1, 1), 3, 1, 1, 0.3, 0.3),
            (datetime(2024, 1, 1, 2), 1, 1, 3, 0.8, None),
        ],
    )


def test_dropped_posts_by_watermark_delay(run):
    posts = [
        landed("clock", 100, 100),
        landed("same file", 0, 100),
        landed("five behind", 95, 101),
        landed("an hour behind", 40, 101),
        landed("same file", 0, 102),
        landed("foreign", 0, 102, lang="de"),
        landed("timeless", None, 102),
    ]
    late_counts = {0: (3, 2), 1: (3, 2), 5: (3, 2), 10: (2, 1), 30: (2, 1), 60: (2, 1)}
    expected = [
        (delay, 5, *late_counts.get(delay, (0, 0)))
        for delay in (*late_counts, 360, 1440)
    ]
    assert_rows(run(what_if.watermark_delay_tuning, posts=posts), expected)


def test_landing_lag_by_day(run):
    lags = [-2, -1, 0, 9, 10, 59, 60, 1439, 1440]
    posts = [landed(f"p{lag}", -lag, 0) for lag in lags] + [
        landed("next day", 1440, 1440)
    ]
    assert_rows(
        run(
            audits.landing_lag_by_day,
            posts=[*posts, landed(None, 0, 0), landed("p", None, 0)],
        ),
        [(date(2024, 1, 1), 2, 2, 2, 2, 1), (date(2024, 1, 2), 0, 1, 0, 0, 0)],
    )


def test_silver_bronze_reconciliation(run):
    event_ts = T0_MILLIS + 3 * 3_600_000
    bronze = [
        (video, video, "u", None, "en", event_ts, T0.date(), "feed") for video in "ab"
    ]
    # Each post falls in twelve sliding windows, but silver contains only one of them.
    silver = [
        window("a", 3, 1),
        window("a", 3, 1),
        window("b", 3, 2),
        window("c", 30, 1),
    ]
    assert_rows(
        run(audits.silver_bronze_reconcile, bronze_posts=bronze, window_metrics=silver),
        [(date(2024, 1, 1), 22, 0, 1, 1, 1), (date(2024, 1, 2), 0, 1, 0, 0, 0)],
    )


def test_label_changes(run):
    # For ten videos with engagement 1 to 10, the ninth value sets the label threshold.
    silver = [window(f"v{n}", 0, n) for n in range(1, 11)] + [window(None, 0, 99)]
    features = [("v10", 5, 1, 1), ("v8", 7, 1, 1), ("gone", 6, 1, 1), ("v1", 1, 1, 0)]
    assert_rows(
        run(gold.label_changes, window_metrics=silver, video_features=features),
        [
            ("v9", None, 9, None, 1, "entered"),
            ("v8", 7, 8, 1, 0, "left"),
            ("gone", 6, None, 1, None, "left"),
        ],
    )


def test_top_growth_videos(run):
    def make_window(video, end_hours_ago, post_count):
        return window(video, (AS_OF - T0) / HOUR - end_hours_ago - 1, post_count)

    silver = [
        *(
            make_window("doubled", *row)
            for row in [(0, 3), (0, 2), (23, 1), (24, 2), (48, 50)]
        ),
        *(make_window("new", *row) for row in [(1, 3), (1.5, 40), (-1, 40)]),
        *(make_window("halved", *row) for row in [(2, 1), (30, 2)]),
        make_window("tied", 1, 1),
        make_window("silent", 25, 9),
    ]
    assert_rows(
        run(trends.top_growth_videos, window_metrics=silver),
        [
            (1, "new", 3, 0, 3.0),
            (2, "doubled", 4, 2, 1.0),
            (3, "tied", 1, 0, 1.0),
            (4, "halved", 1, 2, -0.5),
        ],
    )


def test_top_tenth_words_returns_all_discriminative_words(run):
    words = [f"w{n:04d}" for n in range(1200)]
    texts = [" ".join(words) if n < 5 else f"own{n}" for n in range(20)]
    posts = [
        (f"p{n}", f"v{n}", "u", f"{text} both", "en", 0, T0)
        for n, text in enumerate(texts)
    ]
    features = [(f"v{n}", 0, 0, int(n < 5)) for n in range(20)]
    words_df = run(models.top_tenth_words, posts=posts, video_features=features)
    assert words_df.dtypes[0] == ("position", "int")
    assert to_sorted_rows(words_df.select("position", "word")) == list(
        enumerate(words, 1)
    )
