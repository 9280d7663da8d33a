"""Tests for the physical plan properties needed to handle large and skewed data."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from clippulse import schemas
from clippulse.jobs.bronze import read_recent_posts
from clippulse.operators.bloom import BloomFilter
from clippulse.operators.cleaning import deduplicate_posts
from clippulse.operators.joins import (
    join_many_to_one,
    join_salted,
    prefilter_by_batch_keys,
)
from clippulse.operators.membership import (
    drop_seen,
    drop_seen_from_batch,
    with_presence,
)
from clippulse.operators.sampling import sample_per_key
from clippulse.plans import dashboard, gold, pareto, predictions, samples, silver
from clippulse.reports.dashboard import get_recent_windows
from clippulse.sources.archive import load
from clippulse.support.scratch import cached, get_shared_folder
from tests.helpers import (
    assert_matches_sql,
    configured,
    get_final_plan,
    to_sorted_rows,
    window,
)

# Lower Spark's thresholds so that the test data is treated as large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
}


def skewed(spark, hot_key):
    """Return a DataFrame where a third of the rows have the key ``hot_key`` (a SQL literal)."""
    df = spark.range(0, 60_000, 1, 8)
    return df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id)) AS k", "md5(string(id)) AS payload"
    )


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seen_df: drop_seen(df, seen_df, "k"),
        lambda df, seen_df: with_presence(df, seen_df, "k"),
        lambda df, seen_df: BloomFilter.build(seen_df, "k").probe(df, "k", "maybe", 0),
    ],
    ids=["drop_seen", "with_presence", "bloom_probe"],
)
def test_hot_key_triggers_skew_join(spark, operator, hot):
    seen_df = spark.range(5000).selectExpr("string(id) AS k")
    with configured(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(operator(skewed(spark, hot), seen_df))


@pytest.mark.parametrize("hot", ["'7'", "'unknown'", "NULL"])
def test_duplicate_rows_are_balanced_across_tasks_without_aqe(spark, hot):
    df = spark.range(0, 300_000, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id)) AS k"
    )
    seen_df = spark.range(5000).selectExpr("string(id) AS k")
    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        by_partition = with_presence(df, seen_df, "k").groupBy(spark_partition_id())
        row_counts = [
            n
            for _, n, _ in to_sorted_rows(
                by_partition.agg(count("*"), F.max("present"))
            )
        ]
    assert sum(row_counts) == 300_000 and max(row_counts) < 25_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS k"
    )
    df = spark.range(0, 60_000, 1, 5).selectExpr(key_expr, "id % 4 AS payload")
    lookup_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS k", "id AS partner")
    salted_df = join_salted(df, lookup_df, ["k"], how, hot_rows=3000)
    assert "_salt" in get_final_plan(salted_df)
    assert to_sorted_rows(salted_df) == to_sorted_rows(
        join_many_to_one(df, lookup_df, ["k"], how)
    )


def test_write_splits_only_skewed_partitions_across_tasks(spark, warehouse):
    table = warehouse.table("skewed", "part string")
    df = skewed(spark, "'hot'").selectExpr(
        "*", "if(k = 'hot', k, string(hash(k) % 5)) AS part"
    )
    partition_size_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}
    with configured(spark, LARGE_SCALE_CONF | partition_size_conf):
        table.append(df)
    files = table.read().inputFiles()
    assert sum("part=hot" in file for file in files) > 1 and len(files) < 20


def test_small_cached_result_is_written_as_single_file(spark, warehouse):
    counts_df = spark.range(1000).selectExpr("string(id) AS k").groupBy("k").count()
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}), cached(counts_df):
        assert (
            len(warehouse.table("counts").overwrite(counts_df).read().inputFiles()) == 1
        )


@pytest.mark.parametrize(
    "plan, sql",
    [
        (gold.top_tenth_videos, gold.TOP_TENTH_VIDEOS_SQL),
        (pareto.model_pareto_front, pareto.MODEL_PARETO_FRONT_SQL),
        (predictions.precision_recall_curve, predictions.PRECISION_RECALL_CURVE_SQL),
    ],
    ids=["labels", "skyline", "running_sums"],
)
def test_result_survives_executor_loss(spark, small_archive, plan, sql):
    result_df = plan(spark, small_archive)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result_df, small_archive, sql)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_group_limit_is_applied_before_shuffle(spark):
    plan = get_final_plan(sample_per_key(skewed(spark, "'hot'"), "k", 50, seed=1))
    assert "row_number(), 50, Partial" in plan.split("Exchange")[-1]


def test_deduplication_aggregates_before_shuffle_and_prunes_text_column(
    spark, small_archive
):
    plan = get_final_plan(deduplicate_posts(load(spark, small_archive, "posts")))
    before_shuffle = plan.split("Exchange")[-1]
    assert "partial_min" in before_shuffle and "text#" not in before_shuffle
    assert (
        "PushedFilters: [IsNotNull(post_id), EqualNullSafe(lang,en)]" in before_shuffle
    )


def test_batch_keys_are_broadcast_only_within_size_limit(spark):
    table_df = spark.range(100)
    batch_df = spark.range(10)
    assert prefilter_by_batch_keys(table_df, batch_df, "id").count() == 10
    assert prefilter_by_batch_keys(table_df, batch_df, "id", max_bytes=100) is table_df


def test_small_batch_avoids_shuffling_full_history(spark, frame):
    history_df = spark.range(50_000).selectExpr("string(id) AS k")
    batch_df = frame("k string", [("7",), ("new",), ("new",), (None,)])
    expected = [("new",), ("new",), (None,)]
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(drop_seen_from_batch(batch_df, history_df, "k"))
        assert (
            to_sorted_rows(drop_seen_from_batch(batch_df, history_df, "k")) == expected
        )
        assert (
            to_sorted_rows(
                drop_seen_from_batch(batch_df, history_df, "k", max_broadcast_bytes=0)
            )
            == expected
        )
    [after_shuffle, before_shuffle] = plan.split("Exchange hashpartitioning")
    assert (
        "LeftSemi" in before_shuffle
        and "Range" in before_shuffle
        and "Range" not in after_shuffle
    )


def test_lookbacks_read_only_recent_partitions(warehouse, frame):
    day = date(2024, 1, 8)
    warehouse.bronze.append(frame(schemas.BRONZE, [(*[None] * 6, day, "feed")]))
    warehouse.silver.append(frame(schemas.SILVER, [window("v", 0, 1)]))
    bronze_plan = get_final_plan(read_recent_posts(warehouse.bronze.read(), day))
    silver_plan = get_final_plan(get_recent_windows(warehouse.silver.read(), day))
    assert "PartitionFilters: [isnotnull(ingest_date" in bronze_plan
    assert "PartitionFilters: [isnotnull(window_date" in silver_plan


@pytest.mark.parametrize(
    "plan",
    [dashboard.top_videos, dashboard.latest_predictions, samples.sample_fixed_size],
)
def test_top_n_avoids_global_sort(spark, archive, plan):
    physical_plan = get_final_plan(plan(spark, archive))
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "rangepartitioning" not in physical_plan
    )


def test_sliding_windows_are_exploded_after_last_shuffle(spark, small_archive):
    plan = get_final_plan(silver.window_metrics_exact(spark, small_archive))
    after_shuffles = plan.split("Exchange")[0]
    assert "posexplode" in after_shuffles
