"""Filtering and deduplication rules for raw posts, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from clippulse.functions.clock import event_time
from clippulse.operators.ranking import first_per_key
from clippulse.settings import DEFAULTS

# Breaks ties between duplicates of a post with the same arrival time.
TIE_BREAK_COLUMNS = ("ts", "video_id", "author_id")


def is_countable(language: str = DEFAULTS.language) -> Column:
    """Return whether a row has a post id and exactly matches the language tag. Never null."""
    return isnotnull("post_id") & col("lang").eqNullSafe(language)


def clean_posts(posts_df: DataFrame, language: str = DEFAULTS.language) -> DataFrame:
    """Filter to countable rows and add ``event_time``. Duplicates and null timestamps are kept."""
    return posts_df.filter(is_countable(language)).withColumn(
        "event_time", event_time()
    )


def deduplicate_posts(
    posts_df: DataFrame,
    arrival_col: str = "landed_at",
    language: str = DEFAULTS.language,
) -> DataFrame:
    """Keep the first countable row per post, ordered by ``arrival_col`` then ``TIE_BREAK_COLUMNS``.

    Returns ``post_id``, ``arrival_col``, the tie-break columns and ``event_time``. The post text is
    not read.
    """
    order_cols = [arrival_col, *TIE_BREAK_COLUMNS]
    countable_df = posts_df.filter(is_countable(language)).select(
        "post_id", *order_cols
    )
    return first_per_key(countable_df, ["post_id"], order_cols).withColumn(
        "event_time", event_time()
    )
