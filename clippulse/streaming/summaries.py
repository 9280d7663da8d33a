"""Stream summaries updated by merging in each micro-batch. Arrival order does not matter."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from clippulse.functions.hashing import hash_priority
from clippulse.operators.joins import join_many_to_one, prefilter_by_batch_keys
from clippulse.operators.ranking import top_n_per_group
from clippulse.operators.sketches import merge_frequent_items
from clippulse.operators.skyline import skyline
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.table import StreamBatch
from clippulse.sources.upsert import upsert
from clippulse.streaming.runtime import StreamJob, write_batches
from clippulse.support.scratch import cached
from clippulse.warehouse import Warehouse

STANDING_SAMPLE = "standing_sample"
MODEL_FRONT = "model_front"
FREQUENT_VIDEOS = "frequent_videos"

# Heavy-hitter threshold as a fraction of all posts. The sketch's error is always less than this.
HEAVY_HITTER_SHARE = 0.001


def start_standing_sample(
    warehouse: Warehouse, posts: DataFrame, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain a bottom-k sample per video: the ``sample_size`` distinct posts with lowest id hash.

    This is a uniform sample of all posts so far. Each video's sample is stored as one row and is
    merged only when the video appears in a batch.
    """
    table = warehouse.table(STANDING_SAMPLE)
    sample_size = settings.sample_size

    def merge_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        batch_samples = _sample_bottom_k(batch_df, sample_size, settings.seed)
        if table.exists():
            with cached(batch_samples):
                stored = prefilter_by_batch_keys(
                    table.read(), batch_samples, "video_id"
                )
                upsert(
                    table,
                    "video_id",
                    _merge_changed_samples(batch_samples, stored, sample_size),
                    batch,
                )
        else:
            upsert(table, "video_id", batch_samples, batch)

    posts_with_id = posts.filter("post_id IS NOT NULL").select("video_id", "post_id")
    checkpoint = warehouse.checkpoint(STANDING_SAMPLE)
    return write_batches(posts_with_id, table, merge_batch, checkpoint, settings)


def _sample_bottom_k(posts: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each video's ``k`` lowest-priority distinct posts as a sorted array."""
    candidates = posts.distinct().withColumn("priority", hash_priority("post_id", seed))
    bottom_k = top_n_per_group(candidates, ["video_id"], ["priority", "post_id"], k)
    sorted_posts = sort_array(collect_list(struct("priority", "post_id")))
    return bottom_k.groupBy("video_id").agg(sorted_posts.alias("posts"))


def _merge_changed_samples(
    batch_samples: DataFrame, stored: DataFrame, k: int
) -> DataFrame:
    """Merge ``batch_samples`` with the stored samples and return only the new or changed ones."""
    joined = join_many_to_one(
        batch_samples, stored.withColumnRenamed("posts", "stored"), ["video_id"], "left"
    )
    candidates = array_union("posts", coalesce("stored", array()))
    merged = F.slice(sort_array(candidates), 1, k)
    return (
        joined.withColumn("posts", merged).filter("NOT posts <=> stored").drop("stored")
    )


def standing_sample(warehouse: Warehouse) -> DataFrame:
    """Read the stored sample as ``video_id, position, post_id, priority``."""
    stored = warehouse.table(STANDING_SAMPLE).read()
    return stored.selectExpr(
        "video_id", "posexplode(posts) AS (place, post)"
    ).selectExpr("video_id", "place + 1 AS position", "post.post_id", "post.priority")


def start_model_front(
    warehouse: Warehouse, results: DataFrame, settings: Settings = DEFAULTS
) -> StreamJob:
    """Maintain the Pareto front of quality and latency per feature count in ``MODEL_FRONT``.

    A dominated result can never rejoin the front, so only the front needs to be stored.
    """
    table = warehouse.table(MODEL_FRONT)

    def merge_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        candidates = batch_df.unionByName(table.read_or_empty(batch_df.schema))
        pareto_front = skyline(
            candidates, {"aucpr": "max", "latency_ms": "min"}, ["feat_count"]
        )
        table.overwrite(pareto_front, batch=batch)

    return write_batches(
        results, table, merge_batch, warehouse.checkpoint(MODEL_FRONT), settings
    )


def start_frequent_videos(
    warehouse: Warehouse,
    posts: DataFrame,
    settings: Settings = DEFAULTS,
    min_share: float = HEAVY_HITTER_SHARE,
) -> StreamJob:
    """Estimate posts per video with ``2 / min_share`` counters, regardless of video cardinality."""
    table = warehouse.table(FREQUENT_VIDEOS)

    def merge_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with cached(batch_df.groupBy("video_id").count()) as counts:
            [batch_row_count] = counts.agg(zeroifnull(F.sum("count"))).first()
            total_rows = table.mark("total_rows", 0) + batch_row_count
            stored = table.read_or_empty("video_id string, count bigint")
            sketch = merge_frequent_items(
                stored, counts, "video_id", math.ceil(2 / min_share)
            )
            table.overwrite(sketch, batch=batch, marks={"total_rows": total_rows})

    videos = posts.select("video_id").filter("video_id IS NOT NULL")
    return write_batches(
        videos, table, merge_batch, warehouse.checkpoint(FREQUENT_VIDEOS), settings
    )


def heavy_videos(
    warehouse: Warehouse, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the heavy-hitter videos as ``video_id, posts_est, total_rows``.

    Includes every video whose share of posts exceeds ``1.5 * min_share``, and none whose share is
    below ``min_share``.
    """
    sketch, marks = warehouse.table(FREQUENT_VIDEOS).read_with_marks()
    total_rows = lit(marks["total_rows"]).cast("bigint").alias("total_rows")
    estimates = sketch.select("video_id", col("count").alias("posts_est"), total_rows)
    return estimates.filter(col("posts_est") > col("total_rows") * min_share)
