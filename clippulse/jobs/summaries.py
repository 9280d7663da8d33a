"""Stored Bloom filters and sketches that answer queries without scanning bronze or silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from clippulse.jobs.bronze import read_recent_posts
from clippulse.operators.bloom import (
    BloomFilter,
    build_daily_filters,
    probe_daily_filters,
)
from clippulse.operators.sketches import build_daily_sketches, estimate_rolling_distinct
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.dated_table import DatedTable
from clippulse.sources.table import Table
from clippulse.warehouse import Warehouse


def store_bloom_filter(table: Table, bloom: BloomFilter) -> BloomFilter:
    """Overwrite the table with a Bloom filter and return the stored copy."""
    table.overwrite(bloom.blocks, marks={"size": bloom.size})
    return load_bloom_filter(table)


def load_bloom_filter(table: Table) -> BloomFilter:
    """Load a Bloom filter written by ``store_bloom_filter``."""
    blocks, marks = table.read_with_marks()
    return BloomFilter(blocks, marks["size"])


def filter_unseen_posts(
    warehouse: Warehouse,
    incoming: DataFrame,
    run_date: date,
    settings: Settings = DEFAULTS,
) -> BloomFilter:
    """Write to ``screened_posts`` the rows not found in a Bloom filter of recent bronze post ids.

    All seen posts are dropped, along with up to 1% of new posts as false positives. Returns the
    stored filter.
    """
    recent_posts = read_recent_posts(
        warehouse.bronze.read(), run_date, settings.lookback_days
    )
    bloom = store_bloom_filter(
        warehouse.table("recent_post_filter"),
        BloomFilter.build(recent_posts, "post_id"),
    )
    warehouse.table("screened_posts").overwrite(
        bloom.drop_possibly_seen(incoming, "post_id")
    )
    return bloom


def build_known_videos_filter(
    warehouse: Warehouse, known_videos: DataFrame
) -> BloomFilter:
    """Build, store and return a Bloom filter of the video ids available for lookup."""
    return store_bloom_filter(
        warehouse.table("known_video_filter"),
        BloomFilter.build(known_videos, "video_id"),
    )


def update_daily_filters(
    warehouse: Warehouse, ingest_dates: Sequence[date] = ()
) -> None:
    """Rebuild the post id Bloom filters for ``ingest_dates`` only, or for all dates if empty."""
    filters = build_daily_filters(
        _read_bronze(warehouse, ingest_dates), "post_id", "ingest_date"
    )
    _daily_filters_table(warehouse).replace_dates(filters)


def expire_daily_filters(warehouse: Warehouse, before: date) -> None:
    """Delete the Bloom filters for ingest dates earlier than ``before``."""
    filters = _daily_filters_table(warehouse)
    expired = filters.read().filter(col("ingest_date") < lit(before))
    [expired_dates] = expired.agg(
        collect_set(col("ingest_date").cast("string"))
    ).first()
    filters.replace_dates(expired.limit(0), expired_dates)


def find_candidate_partitions(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Return ``post_id, ingest_date`` for every bronze partition that may contain each post."""
    return probe_daily_filters(
        posts, _daily_filters_table(warehouse).read(), "post_id", "ingest_date"
    )


def update_author_sketches(
    warehouse: Warehouse, ingest_dates: Sequence[date] = ()
) -> None:
    """Rebuild per-video author sketches for ``ingest_dates`` only, or for all dates if empty."""
    posts = _read_bronze(warehouse, ingest_dates).filter("video_id IS NOT NULL")
    sketches = build_daily_sketches(posts, "video_id", "ingest_date", "author_id")
    _author_sketches_table(warehouse).replace_dates(sketches)


def rolling_authors(warehouse: Warehouse) -> DataFrame:
    """Estimate 7-day and cumulative distinct authors per video and ingest date, with row counts."""
    sketches = _author_sketches_table(warehouse).read()
    keys = ("video_id", "ingest_date")
    estimates = estimate_rolling_distinct(
        sketches.select(*keys, *sketches.drop(*keys).columns), *keys, 7
    )
    return estimates.withColumnsRenamed(
        {"rolling": "authors_7d_est", "to_date": "authors_to_date_est"}
    )


def _read_bronze(warehouse: Warehouse, ingest_dates: Sequence[date]) -> DataFrame:
    bronze = warehouse.bronze.read()
    return (
        bronze.filter(col("ingest_date").isin(list(ingest_dates)))
        if ingest_dates
        else bronze
    )


def _daily_filters_table(warehouse: Warehouse) -> DatedTable:
    return warehouse.dated_table("daily_post_filters", "ingest_date")


def _author_sketches_table(warehouse: Warehouse) -> DatedTable:
    return warehouse.dated_table("author_sketches", "ingest_date")
