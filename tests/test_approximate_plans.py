"""Check sampling and approximate plans against exact results and error bounds."""

from collections import Counter

import pandas as pd
import pytest

from clippulse.plans import (
    audits,
    dashboard,
    gold,
    pareto,
    samples,
    silver,
    streams,
    summaries,
    what_if,
)
from clippulse.plans.sql_parts import MEASURED_RESULTS
from tests.helpers import (
    assert_estimates_within_tolerance,
    assert_matches_sql,
    assert_near_quantile,
    assert_top_decile_labels,
    to_sorted_rows,
    run_sql,
)

POST_COLUMNS = ["post_id", "video_id", "author_id", "text", "lang", "ts", "landed_at"]


def sql_rows(data_dir, sql):
    return to_sorted_rows(run_sql(data_dir, sql))


def assert_sampled_from(sample, data_dir, table):
    assert not Counter(to_sorted_rows(sample)) - Counter(
        sql_rows(data_dir, f"FROM {table}")
    )


def assert_rows_match_with_estimates(result, expected, num_estimate_cols=1):
    actual = to_sorted_rows(result)
    assert [row[:-num_estimate_cols] for row in actual] == [
        row[:-num_estimate_cols] for row in expected
    ]
    for column in range(-num_estimate_cols, 0):
        assert_estimates_within_tolerance(
            (a[column], b[column]) for a, b in zip(actual, expected, strict=True)
        )


def test_streamed_windows(spark, data_dir):
    expected = sql_rows(data_dir, silver.CLOSED_WINDOWS_SQL)
    assert_rows_match_with_estimates(
        silver.silver_metrics_stream(spark, data_dir), expected
    )


def test_streamed_windows_across_restarts(spark, data_dir):
    expected = sql_rows(data_dir, silver.CLOSED_WINDOWS_WITHOUT_LATE_POSTS_SQL)
    assert_rows_match_with_estimates(
        silver.silver_metrics_restart(spark, data_dir), expected
    )


def test_streamed_windows_with_range_backfill(spark, data_dir):
    expected = sql_rows(data_dir, silver.PARTIALLY_BACKFILLED_WINDOWS_SQL)
    assert_rows_match_with_estimates(
        silver.silver_backfill_range(spark, data_dir), expected
    )


def test_features_with_authors_from_bronze(spark, data_dir):
    features_df = gold.gold_features_build(spark, data_dir)
    expected = sql_rows(data_dir, gold.ENGAGEMENT_AND_AUTHORS_SQL)
    assert_rows_match_with_estimates(features_df.drop("label"), expected)
    assert_top_decile_labels(features_df)


def test_features_from_silver_only(spark, data_dir):
    features_df = gold.gold_features_from_silver(spark, data_dir)
    assert_matches_sql(
        features_df.drop("label"), data_dir, gold.ENGAGEMENT_AND_PEAK_AUTHORS_SQL
    )
    assert_top_decile_labels(features_df)


def test_headline_metrics(spark, data_dir):
    [(video_count, threshold, recent_count, origin)] = to_sorted_rows(
        dashboard.dashboard_headline(spark, data_dir)
    )
    engagement = run_sql(data_dir, "FROM video_features")["engagement_24h"].to_pylist()
    assert_near_quantile(threshold, engagement, 0.9)
    active_count = run_sql(data_dir, dashboard.RECENT_ACTIVE_VIDEOS_SQL).num_rows
    assert (video_count, recent_count, origin) == (
        len(engagement),
        active_count,
        "recent",
    )


def test_headline_metrics_with_empty_tables(spark, empty_archive):
    assert to_sorted_rows(dashboard.dashboard_headline(spark, empty_archive)) == [
        (0, None, 0, "gold")
    ]


def test_percentiles(spark, data_dir):
    rows = to_sorted_rows(dashboard.engagement_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (m, p) for m in dashboard.MEASURES for p in range(1, 100)
    ]
    features = run_sql(data_dir, "FROM video_features")
    for measure, percentile, video_count, estimate in rows:
        values = features[measure].drop_null().to_pylist()
        assert video_count == len(values)
        assert_near_quantile(estimate, values, percentile / 100)


def test_exported_rows_are_subset_of_bronze(spark, data_dir):
    exported = samples.export_bronze_head(spark, data_dir).toArrow()
    assert exported.num_rows == 100
    assert_sampled_from(exported, data_dir, "bronze_posts")


def test_sample_per_video(spark, data_dir):
    sample_df = samples.sample_per_video(spark, data_dir)
    assert_sampled_from(sample_df.select(POST_COLUMNS), data_dir, "posts")
    slots_sql = """SELECT video_id, unnest(range(1, least(count(*), 50) + 1))::INT AS slot,
                      count(*) AS video_rows FROM posts GROUP BY video_id"""
    assert_matches_sql(
        sample_df.select("video_id", "slot", "video_rows"), data_dir, slots_sql
    )


def test_fixed_size_sample(spark, data_dir):
    sample = samples.sample_fixed_size(spark, data_dir).toArrow()
    assert_sampled_from(sample.select(POST_COLUMNS), data_dir, "posts")
    landing_times = run_sql(data_dir, "SELECT epoch_us(landed_at) FROM posts")[
        0
    ].to_pandas()
    expected_slots = [(slot, len(landing_times)) for slot in range(1, 65)]
    assert to_sorted_rows(sample.select(["slot", "total_rows"])) == expected_slots
    percentile_ranks = dict(
        zip(landing_times, landing_times.rank(pct=True), strict=True)
    )
    sampled_times = pd.Series(sample["landed_at"].cast("int64"))
    assert abs(sampled_times.map(percentile_ranks).mean() - 0.5) < 0.18


def test_sample_profile_is_within_tolerance(spark, data_dir):
    exact_sql = """SELECT video_id, count(*), least(count(*), 50), avg((lang = 'en' IS TRUE)::INT),
                      avg((post_id || author_id || text || ts IS NULL)::INT)
               FROM posts GROUP BY video_id"""
    profiles = to_sorted_rows(samples.sample_profile(spark, data_dir))
    outlier_count = 0
    for profile, expected in zip(profiles, sql_rows(data_dir, exact_sql), strict=True):
        error = max(abs(profile[3] - expected[3]), abs(profile[4] - expected[4]))
        assert profile[:3] == expected[:3] and error <= (
            0.45 if expected[1] > 50 else 1e-12
        )
        outlier_count += error > 0.22
    assert outlier_count <= 1


def test_distinct_author_estimates(spark, data_dir):
    rows = to_sorted_rows(audits.unique_authors_audit(spark, data_dir))
    exact_sql = (
        "SELECT video_id, count(DISTINCT author_id) FROM bronze_posts GROUP BY video_id"
    )
    assert [row[:2] for row in rows] == sql_rows(data_dir, exact_sql)
    assert_estimates_within_tolerance(
        (estimate, exact) for _, exact, estimate, _ in rows
    )
    for _, exact, estimate, error in rows:
        assert error == (pytest.approx((estimate - exact) / exact) if exact else None)


def test_rolling_authors(spark, data_dir):
    expected = sql_rows(data_dir, summaries.ROLLING_AUTHORS_SQL)
    assert_rows_match_with_estimates(
        summaries.rolling_unique_authors(spark, data_dir), expected, 2
    )


def test_approximate_deduplication_has_no_false_negatives(spark, data_dir):
    exact_sql = """SELECT post_id, count(*), EXISTS (
                   FROM bronze_posts AS b
                   WHERE b.post_id = posts.post_id AND ingest_date >= DATE '2025-03-13')
               FROM posts WHERE post_id IS NOT NULL GROUP BY post_id"""
    rows = to_sorted_rows(summaries.drop_seen_approx(spark, data_dir))
    assert [row[:3] for row in rows] == sql_rows(data_dir, exact_sql)
    assert all(maybe_seen for *_, seen, maybe_seen in rows if seen)
    false_positive_flags = [maybe_seen for *_, seen, maybe_seen in rows if not seen]
    assert sum(false_positive_flags) <= 5 + 0.015 * len(false_positive_flags)


def test_filter_size_and_false_positives_track_configured_rate(spark, archive):
    rows = sorted(to_sorted_rows(what_if.filter_rate_tuning(spark, archive)))
    [(unseen,)] = sql_rows(
        archive,
        """SELECT count(DISTINCT post_id) FROM posts
           ANTI JOIN (FROM bronze_posts WHERE ingest_date >= DATE '2025-03-13') USING (post_id)""",
    )
    assert rows[0][1] > rows[1][1] > rows[2][1]
    for rate, _, new_posts, false_positives in rows:
        assert (
            new_posts == unseen
            and 0.5 * rate * unseen - 5 <= false_positives <= 1.2 * rate * unseen + 5
        )


def test_filter_lookups_have_no_false_negatives(spark, data_dir):
    exact_sql = f"""SELECT lookup_id, origin, present FROM ({dashboard.LOOKUP_VIDEOS_EXACT_SQL})
                WHERE as_of = DATE '2025-03-20'"""
    rows = to_sorted_rows(summaries.lookup_videos_approx(spark, data_dir))
    pairs = list(zip(rows, sql_rows(data_dir, exact_sql), strict=True))
    assert all(
        actual[:2] == expected[:2] and actual[2] >= expected[2]
        for actual, expected in pairs
    )
    false_positive_flags = [actual[2] for actual, expected in pairs if not expected[2]]
    assert sum(false_positive_flags) <= 5 + 0.02 * len(false_positive_flags)


def test_daily_filters_find_every_stored_post(spark, data_dir):
    actual = to_sorted_rows(summaries.daily_filters_locate_posts(spark, data_dir))
    exact_sql = (
        "SELECT post_id, ingest_date FROM bronze_posts SEMI JOIN posts USING (post_id)"
    )
    expected = set(sql_rows(data_dir, exact_sql))
    [(pair_count,)] = sql_rows(
        data_dir,
        """SELECT count(DISTINCT post_id) * (SELECT count(DISTINCT ingest_date) FROM bronze_posts)
           FROM posts""",
    )
    assert len(actual) == len(set(actual)) and expected <= set(actual)
    assert len(actual) - len(expected) <= 20 + 0.02 * (pair_count - len(expected))


def test_heavy_hitter_videos(spark, data_dir):
    exact_sql = "SELECT video_id, count(*) FROM posts WHERE video_id IS NOT NULL GROUP BY video_id"
    exact_counts = dict(sql_rows(data_dir, exact_sql))
    total = sum(exact_counts.values())
    rows = to_sorted_rows(streams.stream_heavy_videos(spark, data_dir))
    assert {video for video, n in exact_counts.items() if n > 0.002 * total} <= {
        row[0] for row in rows
    }
    for video, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[video] >= 0.001 * total
        assert abs(estimate - exact_counts[video]) <= 0.001 * total


def test_approximate_pareto_front_covers_all_results(spark, data_dir):
    results = sql_rows(data_dir, MEASURED_RESULTS)
    front = to_sorted_rows(pareto.model_pareto_approx(spark, data_dir))

    def weakly_dominates(a, b, epsilon):
        return a[3] >= b[3] - epsilon and a[4] <= b[4] and a[5] <= b[5]

    assert set(front) <= set(results)
    assert all(
        any(weakly_dominates(point, result, 0.01) for point in front)
        for result in results
    )
    assert not any(weakly_dominates(a, b, 0) for a in front for b in front if a != b)
    for feat_count, size in Counter(row[5] for row in front).items():
        auc_values = [row[3] for row in results if row[5] == feat_count]
        assert size <= 2 + 100 * (max(auc_values) - min(auc_values))
