"""Tests for plans that train full-size models, comparing holdout metrics to baseline rankings."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from clippulse.plans import end_to_end, gold, models, silver, streams
from tests.helpers import (
    assert_estimates_within_tolerance,
    assert_top_decile_labels,
    dominator_counts,
    pr_area,
    to_sorted_rows,
    run_sql,
)

PLANS = (
    end_to_end.live_refresh_loop,
    end_to_end.landing_to_predictions,
    models.feature_subset_front,
    models.train_and_select_models,
    models.compare_models_holdout,
    models.model_predictions_append,
    models.model_latency_benchmark,
    models.cross_validated_tuning,
    models.logistic_fit_converged,
    models.stream_model_scores,
    models.next_day_top_forecast,
    models.text_label_model,
)
INPUTS = ["engagement_24h", "uniq_authors_est"]


@pytest.fixture(scope="module")
def result(spark, archive):
    """Yield a lookup for plan results. Plans run concurrently as boosting uses only one core."""
    with ThreadPoolExecutor(7) as pool:
        futures = {
            plan: pool.submit(lambda p=plan: p(spark, archive).toArrow())
            for plan in PLANS
        }
        yield lambda plan: futures[plan].result()


@pytest.fixture(scope="module")
def videos(archive):
    pdf = (
        run_sql(archive, "FROM video_features")
        .to_pandas()
        .fillna({"uniq_authors_est": 0})
    )
    pdf["digit"] = [
        int(hashlib.md5(v.encode()).hexdigest()[0], 16) for v in pdf.video_id
    ]
    return pdf.set_index("video_id")


@pytest.fixture(scope="module")
def held_out(videos):
    return videos[videos.digit < 4]


def compute_aucpr(pdf, score_col="engagement_24h"):
    return pr_area(pdf[score_col], pdf.label)


def build_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf[INPUTS]])


def log_loss(weights, videos):
    log_odds = build_design_matrix(videos) @ np.asarray(weights, float)
    return np.mean(np.logaddexp(0, log_odds) - videos.label * log_odds)


def min_log_loss(videos):
    """Return the minimum logistic regression log loss, found with Newton's method."""
    design_matrix = build_design_matrix(videos)
    weights = np.zeros(3)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (videos.label.to_numpy() - probs)
        )
    return log_loss(weights, videos)


def assert_front_is_marked(pdf):
    costs = list(zip(-pdf.aucpr, pdf.latency_ms, pdf.feat_count, strict=True))
    assert list(pdf.on_front) == [count == 0 for count in dominator_counts(costs)]
    assert (pdf.latency_ms > 0).all() and (pdf.aucpr <= 1).all()


def test_train_and_select(result, videos):
    pdf = result(models.train_and_select_models).to_pandas()
    assert sorted(pdf.name) == ["gbt", "lr", "rf"] and (pdf.feat_count == 2).all()
    assert (pdf.aucpr >= 0.9 * compute_aucpr(videos)).all()
    assert_front_is_marked(pdf)


def test_feature_subsets(result, held_out):
    pdf = result(models.feature_subset_front).to_pandas()
    assert len(pdf) == len(pdf.groupby(["name", "feature_set"])) == 9
    for row in pdf.itertuples():
        assert row.feat_count == (2 if row.feature_set == "both" else 1)
        assert row.aucpr >= 0.8 * compute_aucpr(
            held_out, INPUTS[row.feature_set == "authors"]
        )
    assert_front_is_marked(pdf)


def test_holdout_predictions(result, held_out):
    pdf = result(models.compare_models_holdout).to_pandas()
    assert pdf.name.nunique() == 3 and pdf.probability.between(0, 1).all()
    for _, group in pdf.groupby("name"):
        assert (
            dict(zip(group.video_id, group.label, strict=True))
            == held_out.label.to_dict()
        )
        assert compute_aucpr(group, "probability") >= 0.75 * compute_aucpr(held_out)
        by_features = group.join(held_out[INPUTS], "video_id").groupby(INPUTS)
        assert by_features.probability.nunique().max() == 1


def test_promoted_model_scores(result, videos, held_out):
    pdf = result(models.model_predictions_append).to_pandas().set_index("video_id")
    assert sorted(pdf.index) == sorted(videos.index) and pdf.model_name.nunique() == 1
    assert compute_aucpr(held_out.join(pdf), "score") >= 0.85 * compute_aucpr(held_out)


def test_cross_validation(result, videos):
    pdf = result(models.cross_validated_tuning).to_pandas()
    folds = dict(list(videos.groupby(videos.digit % 4)))
    for row in pdf.itertuples():
        fold = folds[row.fold]
        assert (row.test_videos, row.test_positives) == (len(fold), fold.label.sum())
    mean_aucpr = pdf.groupby("max_depth").aucpr.mean()
    assert list(mean_aucpr.index) == [2, 5, 10]
    assert list(pdf[pdf.chosen].max_depth) == [mean_aucpr.idxmax()] * 4
    assert mean_aucpr.max() >= 0.8 * np.mean(
        [compute_aucpr(fold) for fold in folds.values()]
    )


def test_logistic_fit_converges(result, videos):
    [(count, positives, *weights, loss)] = to_sorted_rows(
        result(models.logistic_fit_converged)
    )
    assert (count, positives) == (len(videos), videos.label.sum())
    assert loss == pytest.approx(log_loss(weights, videos), abs=1e-12)
    assert loss == pytest.approx(min_log_loss(videos), abs=1e-9)


def test_streaming_model_scores(result, archive, videos):
    table = result(models.stream_model_scores)
    query = f"""SELECT video_id, engagement_24h, coalesce(uniq_authors_est, 0)
                 FROM ({streams.STREAM_RUNNING_SCORES_SQL})"""
    assert to_sorted_rows(table.select(["video_id", *INPUTS])) == to_sorted_rows(
        run_sql(archive, query)
    )
    pdf = table.to_pandas()
    weights = np.linalg.lstsq(build_design_matrix(pdf), pdf.log_odds)[0]
    assert np.allclose(build_design_matrix(pdf) @ weights, pdf.log_odds)
    assert np.allclose(pdf.probability, 1 / (1 + np.exp(-pdf.log_odds)))
    assert log_loss(weights, videos) == pytest.approx(min_log_loss(videos), abs=1e-6)


def test_forecast(result, archive):
    table = result(models.next_day_top_forecast)
    query = f"""
        WITH days AS ({gold.DAILY_TOP_TENTH_LABELS_SQL})
        SELECT today.event_date, today.video_id, today.post_count, coalesce(next.label, 0)
        FROM days AS today LEFT JOIN days AS next
          ON next.video_id = today.video_id AND next.event_date = today.event_date + 1
        WHERE today.event_date BETWEEN DATE '2025-03-15' AND DATE '2025-03-18'"""
    assert to_sorted_rows(table.drop_columns("probability")) == to_sorted_rows(
        run_sql(archive, query)
    )
    pdf = table.to_pandas()
    assert compute_aucpr(pdf, "probability") > compute_aucpr(pdf, "post_count")


def test_text_model(result, archive, held_out):
    pdf = result(models.text_label_model).to_pandas()
    query = """SELECT video_id, count(DISTINCT text) FROM posts
               WHERE lang = 'en' AND text IS NOT NULL GROUP BY video_id"""
    counts = to_sorted_rows(run_sql(archive, query))
    expected = {
        video_id: count for video_id, count in counts if video_id in held_out.index
    }
    assert dict(zip(pdf.video_id, pdf.texts, strict=True)) == expected
    assert compute_aucpr(pdf, "probability") > pdf.label.mean() + 0.3


def test_latency_benchmark(result, videos):
    pdf = result(models.model_latency_benchmark).to_pandas()
    assert (len(pdf), pdf.batch_rows.nunique(), pdf.batch_rows.max()) == (
        9,
        3,
        len(videos),
    )
    assert np.allclose(pdf.rows_per_second * pdf.latency_ms, 1000 * pdf.batch_rows)


def test_landing_to_predictions(result, archive):
    table = result(end_to_end.landing_to_predictions)
    query = f"""
        WITH closed AS ({silver.CLOSED_WINDOWS_SQL})
        FROM (SELECT video_id, sum(post_count)::BIGINT FROM closed GROUP BY video_id)
        LEFT JOIN (SELECT video_id, count(DISTINCT author_id) FROM posts GROUP BY video_id)
        USING (video_id)
    """
    pairs = list(
        zip(to_sorted_rows(table), to_sorted_rows(run_sql(archive, query)), strict=True)
    )
    assert all(actual[:2] == expected[:2] for actual, expected in pairs)
    assert_estimates_within_tolerance(
        (actual[2], expected[2]) for actual, expected in pairs
    )
    assert_top_decile_labels(table)
    assert_formula_scores(table)


def test_live_refresh_loop(result, archive):
    first, second = (
        result(end_to_end.live_refresh_loop).sort_by("event_time").to_pylist()
    )
    initial_sql = "FROM posts WHERE landed_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'"
    incremental_sql = f"FROM (FROM posts EXCEPT ALL {initial_sql}) ANTI JOIN ({initial_sql}) USING (post_id)"
    assert first["rows_appended"] == run_sql(archive, initial_sql).num_rows
    assert second["rows_appended"] == run_sql(archive, incremental_sql).num_rows
    assert (
        0 < first["recent_videos"] <= first["videos_scored"] < second["videos_scored"]
    )
    assert first["models_on_front"] and second["models_on_front"]


def test_daily_refreshes(spark, data_dir):
    table = end_to_end.daily_refreshes(spark, data_dir).toArrow()
    expected_rows = to_sorted_rows(
        run_sql(data_dir, end_to_end.DAILY_ENGAGEMENT_AND_AUTHORS_SQL)
    )
    pairs = list(zip(to_sorted_rows(table), expected_rows, strict=True))
    assert all(actual[:3] == expected[:3] for actual, expected in pairs)
    assert_estimates_within_tolerance(
        (actual[3], expected[3]) for actual, expected in pairs
    )
    assert_formula_scores(table)


def assert_formula_scores(table):
    pdf = table.to_pandas()
    raw_score = pdf.engagement_24h + 0.1 * pdf.uniq_authors_est
    assert np.allclose(
        pdf.score, (raw_score / (raw_score + 1)).where(raw_score != -1), equal_nan=True
    )
