"""Tests for dominance counts and skylines, checked against brute-force pairwise comparison."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clippulse import schemas
from clippulse.models.classifiers import CANDIDATES
from clippulse.models.selection import Trial, trial_results
from clippulse.operators.dominance import with_dominated_by
from clippulse.operators.dominance_kernel import (
    compute_pareto_layers,
    sum_dominator_weights,
)
from clippulse.operators.skyline import skyline, skyline_layers
from clippulse.reports.model_history import compute_dominance_by_run
from tests.helpers import assert_rows, dominator_counts

# Each row is a group key followed by one to four objective values, with many ties.
grouped_points = st.integers(1, 4).flatmap(
    lambda num_objectives: st.lists(
        st.tuples(st.sampled_from([None, 0, 1]), *[st.integers(0, 5)] * num_objectives),
        min_size=1,
        max_size=60,
    )
)


def count_dominators_by_group(rows):
    """Count each row's dominators within its group.

    Adding the group key and its negation as objectives makes different groups incomparable.
    """
    groups = [-1 if row[0] is None else row[0] for row in rows]
    return dominator_counts(
        [(g, -g, *row[1:]) for g, row in zip(groups, rows, strict=True)]
    )


def brute_force_skyline_layers(rows, depth):
    for layer in range(1, depth + 1):
        rows_with_counts = list(zip(rows, count_dominators_by_group(rows), strict=True))
        yield from ((*row, layer) for row, count in rows_with_counts if count == 0)
        rows = [row for row, count in rows_with_counts if count > 0]


def as_table(rows):
    names = ["g", *"wxyz"[: len(rows[0]) - 1]]
    columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
    return pa.table(columns, names), dict.fromkeys(names[1:], "min")


def make_anticorrelated_rows(size):
    """Generate points near a plane so that most are on the Pareto front.

    The group key is skewed: most points belong to a single group.
    """
    choice = random.Random(size).choice
    pairs = [(choice(range(25)), choice(range(25))) for _ in range(size)]
    groups = (choice([None, 0, 0, 0, 0, choice(range(30))]) for _ in pairs)
    return [
        (g, x, y, choice(range(3)) - x - y)
        for g, (x, y) in zip(groups, pairs, strict=True)
    ]


@given(grouped_points)
@settings(deadline=None, database=None)
def test_sum_dominator_weights_matches_brute_force(rows):
    distinct_rows = list(set(rows))
    table, objectives = as_table(distinct_rows)
    weighted_table = table.append_column(
        "n", pa.array([rows.count(row) for row in distinct_rows])
    )
    result = sum_dominator_weights(
        weighted_table, objectives, ["g"], "n", "beaten"
    ).drop_columns("n")
    assert_rows(
        result,
        {(*r, n) for r, n in zip(rows, count_dominators_by_group(rows), strict=True)},
    )


@given(grouped_points, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_compute_pareto_layers_matches_brute_force(rows, depth):
    table, objectives = as_table(rows)
    assert_rows(
        compute_pareto_layers(table, objectives, ["g"], depth),
        set(brute_force_skyline_layers(rows, depth)),
    )


def test_skyline_keeps_ties_and_excludes_null_and_nan(frame):
    front = [(1.0, 3.0), (2.0, 2.0), (2.0, 2.0), (3.0, 1.0)]
    df = frame("x double, y double", [*front, (1.0, 1.0), (None, 9.0), (math.nan, 9.0)])
    assert_rows(skyline(df, {"x": "max", "y": "max"}), front)
    assert_rows(skyline(df, {"x": "min", "y": "min"}), [(1.0, 1.0)])
    assert_rows(skyline(df, {"x": "max", "y": "min"}), [(3.0, 1.0)])


def test_skyline_compares_values_without_precision_loss(frame):
    rows = [(2**62, 0.0), (2**62 + 1, 0.0), (2**62 + 1, -0.0)]
    assert_rows(
        skyline(frame("x bigint, y double", rows), {"x": "max", "y": "max"}), rows[1:]
    )


def test_skyline_rejects_unknown_direction(frame):
    with pytest.raises(ValueError, match="'max' or 'min'"):
        skyline(frame("x int", []), {"x": "up"})


@pytest.mark.parametrize("points_per_task", [90, 10_000])
def test_dominance_counts_are_independent_of_task_size(frame, points_per_task):
    rows = make_anticorrelated_rows(500)
    negated_x_df = frame(
        "g int, x int, y int, z int", [(g, -x, y, z) for g, x, y, z in rows]
    )
    objectives = {"x": "max", "y": "min", "z": "min"}
    result_df = with_dominated_by(negated_x_df, objectives, ["g"], points_per_task)
    expected = [
        (*row, n) for row, n in zip(rows, count_dominators_by_group(rows), strict=True)
    ]
    assert_rows(result_df.selectExpr("g", "-x", "y", "z", "dominated_by"), expected)


@pytest.mark.parametrize("points_per_task", [150, 10_000])
def test_skyline_layers_are_unchanged_when_front_exceeds_task_size(
    frame, points_per_task
):
    rows = make_anticorrelated_rows(400)
    df = frame("g int, x int, y int, z int", rows)
    objectives = dict.fromkeys("xyz", "min")
    assert_rows(
        skyline_layers(df, objectives, 2, ["g"], points_per_task),
        brute_force_skyline_layers(rows, 2),
    )


def test_dominated_model_is_not_on_pareto_front(spark, frame):
    model_metrics = {"lr": (0.90, 5.0), "rf": (0.95, 20.0), "gbt": (0.93, 30.0)}
    results = [
        (n, 1, name, *metrics, 2)
        for n, (name, metrics) in enumerate(model_metrics.items())
    ]
    dominance_df = compute_dominance_by_run(frame(schemas.MODEL_RESULT, results)).drop(
        "result_id", "run_id"
    )
    assert_rows(dominance_df, [("lr", 0, True), ("rf", 0, True), ("gbt", 1, False)])
    trials = [
        Trial(candidate, None, *model_metrics[candidate.name])
        for candidate in (*CANDIDATES, CANDIDATES[0])
    ]
    trials_df = trial_results(spark, trials).select("name", "on_front")
    assert_rows(trials_df, [("lr", True), ("lr", True), ("rf", True), ("gbt", False)])


def test_small_skyline_is_merged_from_local_skylines(frame):
    randrange = random.Random(0).randrange
    rows = [(randrange(2), randrange(500), randrange(500)) for _ in range(1200)]
    skyline_df = skyline(
        frame("g int, x int, y int", rows), {"x": "min", "y": "min"}, ["g"], 50
    )
    assert_rows(skyline_df, [row[:-1] for row in brute_force_skyline_layers(rows, 1)])
