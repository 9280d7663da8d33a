"""Tests for model training, evaluation and serving, using small ensembles on synthetic data."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, lit, when

from clippulse import schemas
from clippulse.functions.hashing import assign_fold, is_held_out
from clippulse.jobs import training
from clippulse.models.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    fit,
    with_probability,
)
from clippulse.models.examples import (
    INPUTS,
    TARGET,
    SingleClassError,
    prepare_examples,
    split_holdout,
)
from clippulse.models.forecast import build_forecast_examples
from clippulse.models.logistic import fit_summary
from clippulse.models.selection import area_under_pr
from clippulse.models.text import score_holdout_by_text, telling_words
from clippulse.models.tuning import FoldScore, select_best_depth
from clippulse.sources.archive import load
from clippulse.support.literals import create_literal_df
from tests.helpers import T0, assert_rows, pr_area, to_sorted_rows

SMALL_CANDIDATES = (
    LOGISTIC,
    FOREST.with_params(numTrees=5, maxDepth=3),
    BOOSTED.with_params(maxIter=2, maxDepth=3),
)


@pytest.fixture(scope="module")
def videos():
    """Return mostly positive rows, to catch models that treat the minority class as positive."""
    rng = random.Random(0)
    engagements = [rng.randrange(100) for _ in range(400)]
    return [
        (f"v{n}", value, rng.choice([None, 1, 2]), int(value + rng.gauss(0, 10) > 30))
        for n, value in enumerate(engagements)
    ]


@pytest.fixture
def features(frame, videos):
    return frame(schemas.FEATURES, videos)


def test_holdout_and_folds_are_assigned_by_first_md5_digit(frame):
    ids = ["", "é", *map(str, range(40))]
    digits = [int(hashlib.md5(key.encode()).hexdigest()[0], 16) for key in ids]
    df = frame("video_id string", [(key,) for key in ids])
    expected = [
        (key, digit < 4, digit % 4) for key, digit in zip(ids, digits, strict=True)
    ]
    assert_rows(df.select("video_id", is_held_out(), assign_fold()), expected)


def test_fit_on_aggregated_rows_matches_fit_on_all_rows(features):
    examples = prepare_examples(features)
    aggregated_model = fit(examples, LOGISTIC).stages[-1]
    assembled_df = VectorAssembler(
        inputCols=list(INPUTS), outputCol="features"
    ).transform(examples)
    baseline_model = LogisticRegression(labelCol=TARGET, maxIter=50).fit(assembled_df)
    assert np.allclose(
        aggregated_model.coefficients, baseline_model.coefficients, atol=1e-3
    )


@pytest.mark.parametrize(
    "candidate",
    [
        FOREST.with_params(numTrees=40, maxDepth=6),
        BOOSTED.with_params(maxIter=8, maxDepth=4),
    ],
    ids=["forest", "boosted"],
)
def test_trees_fit_on_aggregated_rows_match_baseline_holdout_aucpr(spark, candidate):
    videos = spark.range(0, 12_000, 1, 2).selectExpr(
        "string(id) AS video_id",
        "bigint(exp(4 + randn(1))) AS engagement_24h",
        "bigint(exp(2 + randn(2))) AS uniq_authors_est",
    )
    label_expr = "int(ln(1 + engagement_24h) + ln(1 + uniq_authors_est) / 2 + randn(3) / 2 > 6.5)"
    train, holdout = split_holdout(
        prepare_examples(videos.withColumn("label", expr(label_expr)))
    )
    assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="features")
    baseline = Pipeline(
        stages=[assembler, candidate.estimator(labelCol=TARGET, **candidate.params)]
    )
    aucprs = [
        area_under_pr(model, holdout)
        for model in (fit(train, candidate), baseline.fit(train))
    ]
    assert aucprs[0] > max(aucprs[1] - 0.02, 0.7)


def test_holdout_labels_do_not_leak_and_aucpr_is_exact(warehouse, features):
    def train_and_score(features_df):
        warehouse.features.overwrite(features_df)
        trials, holdout = training.compare_on_holdout(warehouse, SMALL_CANDIDATES)
        scored_dfs = (with_probability(trial.model, holdout) for trial in trials)
        return trials, [
            to_sorted_rows(df.select("video_id", "probability", "label"))
            for df in scored_dfs
        ]

    trials, original_scores = train_and_score(features)
    flipped_label = when(is_held_out(), 1 - col("label")).otherwise(col("label"))
    _, flipped_scores = train_and_score(
        features.withColumn("label", flipped_label).repartition(3)
    )
    for trial, rows, flipped_rows in zip(
        trials, original_scores, flipped_scores, strict=True
    ):
        _, probabilities, labels = zip(*rows, strict=True)
        assert probabilities == tuple(row[1] for row in flipped_rows)
        assert trial.aucpr == pytest.approx(pr_area(probabilities, labels))
        assert trial.aucpr > 0.95 and trial.latency_ms > 0


def test_single_class_fails_training_and_yields_null_coefficients(warehouse, features):
    warehouse.features.overwrite(features.withColumn("label", lit(1)))
    with pytest.raises(SingleClassError, match="400 of 400 rows have label 1"):
        training.train_and_select(warehouse, SMALL_CANDIDATES)
    summary = fit_summary(prepare_examples(warehouse.features.read()))
    assert_rows(summary, [(400, 400, None, None, None, None)])


def test_separable_classes_reach_near_zero_log_loss(features):
    separable_df = features.withColumn("label", expr("int(engagement_24h >= 90)"))
    assert 0 <= fit_summary(prepare_examples(separable_df)).first().log_loss < 0.001


def test_promoted_model_is_saved_and_its_scores_are_logged(warehouse, features):
    warehouse.features.overwrite(features)
    name = training.promote_best_model(warehouse, SMALL_CANDIDATES)
    aucprs = dict(
        to_sorted_rows(
            warehouse.table(training.MODEL_RESULTS).read().select("name", "aucpr")
        )
    )
    assert set(aucprs) == {"lr", "rf", "gbt"} and aucprs[name] == max(aucprs.values())
    scores = training.append_model_scores(warehouse, T0)
    assert_rows(scores.select("model_name"), [(name,)] * 400)
    assert_rows(warehouse.predictions.read(), to_sorted_rows(scores.drop("model_name")))


def test_tuning_skips_folds_without_positives_and_saves_the_best_forest(
    warehouse, features
):
    warehouse.features.overwrite(
        features.filter((assign_fold() != 3) | (col("label") == 0))
    )
    scores = training.tune_forest(warehouse, (1, 3), SMALL_CANDIDATES[1]).collect()
    assert [score.fold for score in scores if score.aucpr is None] == [3, 3]
    _, model = training.load_model(warehouse, training.TUNED_FOREST)
    saved_depth = model.stages[-1].getMaxDepth()
    assert [score.max_depth for score in scores if score.chosen] == [saved_depth] * 4
    assert with_probability(model, prepare_examples(features)).count() == 400


def test_select_best_depth_breaks_ties_by_smaller_depth():
    scores = [(5, 0.5), (5, None), (2, 0.75), (2, 0.25), (1, 0.4)]
    assert (
        select_best_depth([FoldScore(depth, 0, 1, 1, aucpr) for depth, aucpr in scores])
        == 2
    )


def test_scoring_works_in_a_session_with_observed_metrics(spark, videos):
    df = create_literal_df(spark.newSession(), videos, schemas.FEATURES)
    df.observe(Observation(), count("*")).collect()
    for candidate in SMALL_CANDIDATES[:2]:
        model = fit(prepare_examples(df), candidate)
        assert (
            len(with_probability(model, prepare_examples(df).repartition(2)).collect())
            == 400
        )


@pytest.fixture
def worded(frame):
    """Return synthetic posts and labels. Each class and one outlier video has a unique word."""
    labels = {f"v{n}": int(n % 4 == 0) for n in range(120)}
    posts = [
        (video_id, "en", text)
        for video_id, label in labels.items()
        for text in ("the clip", "Wow, wow! 😂" if label else "meh", "")
    ]
    outlier_posts = [("v0", "en", f"pet{' ' * n}") for n in range(500)]
    ignored = [
        ("v1", "ko", "wow"),
        ("v1", "en", None),
        (None, "en", "wow"),
        ("new", "en", "wow"),
    ]
    return (
        frame(
            "video_id string, lang string, text string",
            posts * 2 + outlier_posts + ignored,
        ),
        frame("video_id string, label int", labels.items()),
    )


def test_word_feature_selection_weights_videos_equally(worded):
    vocab = {row.word: row for row in telling_words(*worded).collect()}
    assert set(vocab) == {"wow", "😂", "meh"}
    base_rate = 31 / 122
    weighted_count = 29 / 3 + 1 / 503
    assert vocab["wow"].weight == pytest.approx(
        math.log(weighted_count / base_rate + 1)
    )
    assert vocab["wow"].evidence == pytest.approx(
        math.sqrt(weighted_count * (1 - base_rate) / base_rate)
    )
    assert vocab["meh"].position == 3 and vocab["meh"].weight < 0


def test_text_model_learns_from_words_without_holdout_label_leakage(worded):
    posts, labels = worded
    flipped_label = when(is_held_out(), 1 - col("label")).otherwise(col("label"))
    original_rows = to_sorted_rows(score_holdout_by_text(posts, labels))
    flipped_rows = to_sorted_rows(
        score_holdout_by_text(posts, labels.withColumn("label", flipped_label))
    )
    assert [row[3] for row in original_rows] == pytest.approx(
        [row[3] for row in flipped_rows]
    )
    non_outliers = [row for row in original_rows if row[0] != "v0"]
    assert all(
        (num_texts, label) == (3, prob > 0.5)
        for _, num_texts, label, prob in non_outliers
    )


def test_trees_find_a_split_threshold_inside_a_quantile_bin(spark):
    videos = spark.range(3000).selectExpr(
        "string(id) AS video_id", "id AS engagement_24h", "0 AS uniq_authors_est"
    )
    examples = prepare_examples(
        videos.withColumn("label", expr("int(engagement_24h >= 2701)"))
    )
    for candidate in (
        SMALL_CANDIDATES[1].with_params(featureSubsetStrategy="all"),
        SMALL_CANDIDATES[2],
    ):
        scored_df = with_probability(fit(examples, candidate), examples)
        assert scored_df.filter("(probability > 0.5) != (label = 1)").isEmpty()


def test_forecast_features_do_not_leak_future_data(spark, small_archive):
    posts = load(spark, small_archive, "posts").dropDuplicates(["post_id"]).checkpoint()

    def collect_features(df):
        examples = build_forecast_examples(df).filter("event_date < DATE '2025-03-12'")
        return to_sorted_rows(examples.drop("label", TARGET))

    posts_before_cutoff = posts.filter(
        "ts < unix_millis(TIMESTAMP '2025-03-12 00:00:00Z')"
    )
    assert collect_features(posts) == collect_features(posts_before_cutoff) != []
