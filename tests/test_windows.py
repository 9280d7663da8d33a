"""Tests for post cleaning, event time and sliding windows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from clippulse import Settings
from clippulse.functions.clock import event_time
from clippulse.operators.cleaning import clean_posts
from clippulse.operators.windows import flatten_window, compute_sliding_metrics
from tests.helpers import assert_rows

EPOCH = datetime(1970, 1, 1)


def test_clean_posts_requires_post_id_and_exact_language_match(frame):
    rows = [(None, "v", "en"), ("a", "v", "EN"), ("b", "v", "en "), ("c", "v", None)]
    rows.append(("d", None, "en"))
    posts_df = frame("post_id string, video_id string, lang string", rows).withColumn(
        "ts", lit(0)
    )
    assert_rows(clean_posts(posts_df).select("post_id"), [("d",)])
    assert_rows(clean_posts(posts_df, "EN").select("post_id"), [("a",)])


def test_event_time_is_truncated_to_seconds_and_never_overflows(frame):
    expected = {
        1_704_067_200_999: datetime(2024, 1, 1),
        -1500: datetime(1969, 12, 31, 23, 59, 59),
        None: None,
        2**63 - 1: None,
        -(2**63): None,
    }
    result_df = frame("ts bigint", [(ts,) for ts in expected]).select(
        "ts", event_time()
    )
    assert_rows(result_df, expected.items())


@pytest.mark.parametrize("size, slide", [(3600, 300), (60, 60), (70, 30), (100, 1)])
def test_sliding_metrics_match_brute_force(frame, size, slide):
    choice = random.Random(size).choice
    posts = [
        (
            choice([None, "a", "b"]),
            choice([None, "", "x", "y"]),
            choice(range(-2 * size, 3 * size, 10)),
        )
        for _ in range(200)
    ]
    authors_by_window = defaultdict(list)
    for video, author, epoch_seconds in posts:
        for start in range(
            epoch_seconds // slide * slide, epoch_seconds - size, -slide
        ):
            authors_by_window[EPOCH + timedelta(seconds=start), video].append(author)
    window_size = timedelta(seconds=size)
    window_slide = timedelta(seconds=slide)
    expected = [
        (start, start + window_size, video, len(authors), len(set(authors) - {None}))
        for (start, video), authors in authors_by_window.items()
    ]
    df = frame(
        "video_id string, author_id string, second bigint", [*posts, ("a", "x", None)]
    )
    events_df = df.withColumn("event_time", timestamp_seconds("second"))
    assert_rows(
        flatten_window(compute_sliding_metrics(events_df, window_size, window_slide)),
        expected,
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"window_slide": timedelta(hours=2)},
        {"window_slide": timedelta(milliseconds=1500)},
        {"watermark_delay": timedelta(minutes=-1)},
        {"quantile": 90},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
