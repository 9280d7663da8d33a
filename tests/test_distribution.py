"""Tests for quantiles, histograms, running aggregates, precision-recall curves and sketches."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from clippulse.operators.distribution import fixed_histogram, range_histogram
from clippulse.operators.precision_recall import (
    area_under_curve,
    precision_recall_curve,
)
from clippulse.operators.quantiles import (
    approx_quantile,
    count_quantile_by_key,
    exact_quantile,
)
from clippulse.operators.running import (
    SLICE,
    partition_by_range,
    running_sums,
    with_preceding_max,
)
from clippulse.operators.sketches import merge_frequent_items
from tests.helpers import (
    assert_near_quantile,
    assert_rows,
    configured,
    pr_area,
    to_sorted_rows,
)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small inputs still span multiple partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            partition_by_range(spark.range(100), ["id"])
            .select(SLICE)
            .distinct()
            .count()
            == 8
        )
        yield


def column(frame, data_type, values):
    return frame(f"x {data_type}", [(value,) for value in values])


@pytest.mark.parametrize(
    "size, cut", [(0, None), (1, 1), (10, 9), (11, 10), (70, 63), (100, 90)]
)
def test_quantile_uses_nearest_rank_method(spark, size, cut):
    df = spark.range(1, size + 1).withColumn("k", lit("k"))
    assert exact_quantile(df, "id", 0.9) == cut
    assert_rows(count_quantile_by_key(df, "k", "id", 0.9), [("k", cut)] if size else [])


@pytest.mark.parametrize(
    "kind, values",
    [
        ("bigint", [2**63 - 1 - n * n for n in range(300)] + [-(2**63), 0]),
        ("bigint", [-(10**12) - 7 * n for n in range(300)]),
        ("double", [1 + n * 1e-15 for n in range(300)] + [math.inf, -math.inf]),
    ],
)
def test_exact_quantile_with_tightly_clustered_values(frame, kind, values):
    for quantile in ("0.07", "0.9"):
        expected = sorted(values)[math.ceil(Fraction(quantile) * len(values)) - 1]
        df = column(frame, kind, [*values, None])
        assert exact_quantile(df, "x", float(quantile)) == expected


def test_approx_quantile_is_within_rank_error_bound(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr("id * 7919 % 300000 AS x")
    assert_near_quantile(
        df.agg(approx_quantile("x", 0.9)).first()[0], range(300_000), 0.9
    )


def test_fixed_buckets_have_exact_edges(frame):
    extremes = [-(2**63), 2**63 - 1, None]
    df = column(frame, "bigint", [-1, 0, 333, 334, 1000, 9999, 10_000, *extremes])
    expected = [(0, 2), (1, 2), (2, 1), (4, 1), (30, 1), (31, 2), (None, 1)]
    assert_rows(fixed_histogram(df, "x", 0, 10_000, 30), expected)


@pytest.mark.parametrize(
    "kind, values, expected",
    [
        (
            "double",
            [0.0, 5.0, 10.0, None, math.nan],
            [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)],
        ),
        ("bigint", [4, 4, 4], [(0, 4.0, 4.0, 3)]),
        ("bigint", [None], []),
        (
            "bigint",
            [-(2**63), -1, 0, 2**63 - 1],
            [(0, -(2.0**63), 0.0, 2), (1, 0.0, 2.0**63, 2)],
        ),
    ],
)
def test_range_histogram_with_two_bins(frame, kind, values, expected):
    assert_rows(
        range_histogram(column(frame, kind, values), ["x"], 2).drop("measure"), expected
    )


def test_running_aggregates_carry_across_partitions(frame, many_slices):
    rng = random.Random(0)
    sizes = {None: 60, "hot": 300, "small": 2}
    groups = {
        key: [rng.randrange(-5, n + 5) for n in range(sizes[key])] for key in sizes
    }
    rows = [(key, index, x) for key, xs in groups.items() for index, x in enumerate(xs)]
    df = frame("k string, place int, x bigint", rows)
    sums = {key: list(accumulate(xs)) for key, xs in groups.items()}
    assert_rows(
        running_sums(df, ["x"], "place", by=["k"]),
        [(key, index, x, sums[key][index], sums[key][-1]) for key, index, x in rows],
    )
    assert_rows(
        with_preceding_max(df, "x", "place", "before", by=["k"]),
        [
            (key, index, x, max(groups[key][:index], default=None))
            for key, index, x in rows
        ],
    )


def test_global_running_sum_is_distributed_across_partitions(spark, many_slices):
    sums_df = running_sums(spark.range(40_000).withColumn("x", lit(1)), ["x"], "id")
    correct_count = count_if(col("running_x") == col("id") + 1)
    counts = [
        n
        for _, n in to_sorted_rows(
            sums_df.groupBy(spark_partition_id()).agg(correct_count)
        )
    ]
    assert len(counts) == 8 and sum(counts) == 40_000 and max(counts) < 40_000 / 3


def test_pr_curve_sorts_non_finite_and_null_scores_descending(frame):
    scores = [math.nan, math.inf, 0.5, 0.0, -1.0, -math.inf, None]
    scored_df = frame(
        "score double, positive boolean", [(score, True) for score in scores]
    )
    points = precision_recall_curve(scored_df).orderBy("position").collect()
    assert [str(point.threshold) for point in points] == list(map(str, scores))


def test_pr_auc_per_group(frame, many_slices):
    rng = random.Random(0)
    tied_rows = [(n / 40, rng.random() < n / 40) for n in rng.choices(range(40), k=400)]
    groups = {
        "by hand": [(0.9, True), (0.8, False), (0.7, True), (0.1, False)],
        "no positives": [(0.5, False)],
        "tied": tied_rows,
    }
    rows = [(name, *row) for name, scored_rows in groups.items() for row in scored_rows]
    auc_df = area_under_curve(
        frame("k string, score double, positive boolean", rows), ["k"]
    )
    scores, labels = zip(*tied_rows, strict=True)
    assert_rows(
        auc_df,
        [
            ("by hand", 4, 2, 19 / 24),
            ("no positives", 1, 0, None),
            ("tied", 400, sum(labels), pr_area(scores, labels)),
        ],
    )


def test_frequent_items_sketch_is_within_error_bound(frame):
    rng, max_counters = random.Random(0), 9
    sketch, exact_counts = [], Counter()
    for batch in range(4):
        keys = [str(int(rng.paretovariate(0.7)) + batch % 2) for _ in range(400)]
        exact_counts.update(keys)
        sketch_df = frame("x string, count bigint", sketch)
        counts_df = column(frame, "string", keys).groupBy("x").count()
        sketch = to_sorted_rows(
            merge_frequent_items(sketch_df, counts_df, "x", max_counters)
        )
        assert len(sketch) <= max_counters < len(exact_counts)
        undercounts = [
            count - dict(sketch).get(key, 0) for key, count in exact_counts.items()
        ]
        assert all(
            0 <= error <= exact_counts.total() / (max_counters + 1)
            for error in undercounts
        )
