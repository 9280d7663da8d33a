"""Tests for ranking, sampling and sample storage."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc

from clippulse.operators.ranking import first_per_key, top_n_per_group
from clippulse.operators.sampling import sample_fixed, sample_per_key
from clippulse.sources.samples import SampleStore, export_head
from tests.helpers import assert_rows, get_final_plan, to_sorted_rows


def test_first_per_key_returns_full_row_and_sorts_nulls_last(frame):
    rows = [
        ("a", None, 1, "x"),
        ("a", 5, None, "y"),
        ("a", 5, 2, "z"),
        (None, None, None, "w"),
    ]
    first_df = first_per_key(
        frame("k string, p int, q int, rest string", rows * 2), ["k"], ["p", "q"]
    )
    assert_rows(first_df, [rows[2], rows[3]])


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    df = spark.range(0, 8000, 1, 2).selectExpr("nullif(id % 2, 0) AS k", "id")
    expected = [
        (k or None, 7998 + k - 2 * n, n + 1) for k in (0, 1) for n in range(count)
    ]
    assert_rows(top_n_per_group(df, ["k"], [desc("id")], count), expected)


def test_sample_per_key_keeps_small_groups_in_full_and_groups_null_keys(frame):
    df = frame("k string", [("one",)] + [(None,)] * 3 + [("ten",)] * 10)
    expected = [
        ("one", 1),
        *((key, slot) for key in (None, "ten") for slot in (1, 2, 3)),
    ]
    assert_rows(sample_per_key(df, "k", 3, seed=1), expected)


def test_sample_per_key_is_uniform_and_counts_duplicates_separately(spark):
    df = spark.range(0, 30_000, 1, 7).selectExpr(
        "id % 3000 AS k", "least(id div 3000, 7) AS v"
    )
    value_counts = Counter(
        value for _, value, _ in to_sorted_rows(sample_per_key(df, "k", 2, seed=1))
    )
    assert all(abs(value_counts[value] - 600) < 100 for value in range(7))
    assert abs(value_counts[7] - 1800) < 150


def test_sampling_by_identity_is_independent_of_partitioning(spark):
    def draw_samples(num_partitions, seed):
        df = spark.range(0, 500, 1, num_partitions).selectExpr("id % 5 AS k", "id")
        per_key_df = sample_per_key(df, "k", 4, seed, identity="id")
        return to_sorted_rows(per_key_df), to_sorted_rows(
            sample_fixed(df, 9, seed, identity="id")
        )

    assert draw_samples(1, seed=3) == draw_samples(6, seed=3) != draw_samples(6, seed=4)


def test_sample_store_reads_exact_key_with_partition_pruning(spark, tmp_path, frame):
    schema = "k string, n int"
    rows = [(key, n) for n, key in enumerate([None, "", "007", "7", "a/b=c%", " x"])]
    store = SampleStore(spark, str(tmp_path), "k")
    store.append(frame(schema, rows))
    assert_rows(store.read(schema), rows)
    for row in rows:
        assert_rows(store.read_key(schema, row[0]), [row])
    assert "PartitionFilters: [isnotnull(key_bucket" in get_final_plan(
        store.read_key(schema, "7")
    )


@pytest.mark.parametrize("file_format", ["json", "parquet", "csv"])
def test_export_to_existing_path_requires_overwrite_or_append_mode(
    spark, tmp_path, file_format
):
    df = spark.range(50)
    export_path = str(tmp_path / "export")
    export_head(df, export_path, 9, file_format)
    with pytest.raises(AnalysisException, match="already exists"):
        export_head(df, export_path, 9, file_format)
    export_head(df, export_path, 2, file_format, "overwrite", order_by=[desc("id")])
    export_head(df, export_path, 1, file_format, "append", order_by=["id"])
    exported_df = spark.read.load(export_path, file_format, "id bigint", header=True)
    assert_rows(exported_df, [(0,), (48,), (49,)])
