"""What-if reports for tuning settings. Each evaluates all candidate values in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from clippulse.functions.clock import get_ingest_dates, utc_date
from clippulse.operators.bloom import BloomFilter
from clippulse.operators.cleaning import is_countable
from clippulse.operators.distribution import cumulative_counts, is_quantile
from clippulse.operators.joins import join_salted
from clippulse.operators.membership import drop_seen
from clippulse.operators.running import with_preceding_max
from clippulse.settings import DEFAULTS
from clippulse.support.scratch import materialize

_Candidate = TypeVar("_Candidate")

DELAY_MINUTES = (0, 1, 5, 10, 30, 60, 360, 1440)
LOOKBACK_DAYS = (0, 1, 3, 7, 14, 30)
FILTER_RATES = (0.1, 0.01, 0.001)
QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)


def losses_by_delay(
    landed_posts: DataFrame,
    minutes: Sequence[int] = DELAY_MINUTES,
    language: str = DEFAULTS.language,
) -> DataFrame:
    """Count the late rows and lost posts that each watermark delay would cause.

    A row is late if it lags the max event time of previously landed rows by at least the delay.
    A post is lost if all its rows are late.
    """
    events = (
        landed_posts.filter(is_countable(language))
        .filter("ts IS NOT NULL")
        .selectExpr("post_id", "landed_at", "ts div 1000 AS second")
    )
    max_event_times = events.groupBy("landed_at").agg(F.max("second").alias("newest"))
    preceding_max = with_preceding_max(
        max_event_times, "newest", "landed_at", "newest_before"
    ).drop("newest")
    lag = col("newest_before") - col("second")
    per_post = (
        join_salted(events, preceding_max, ["landed_at"])
        .groupBy("post_id")
        .agg(
            count("*").alias("copies"),
            *(count_if(lag >= 60 * delay).alias(f"late_{delay}") for delay in minutes),
        )
    )

    def build_metrics(delay: int) -> dict[str, Column]:
        late_count = col(f"late_{delay}")
        return {
            "delay_minutes": lit(delay),
            "total_rows": zeroifnull(F.sum("copies")),
            "late_rows": zeroifnull(F.sum(late_count)),
            "lost_posts": count_if(late_count == col("copies")),
        }

    return _aggregate_by_candidate(per_post, minutes, build_metrics)


def duplicates_by_lookback(
    landed_posts: DataFrame, days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """For each lookback, count the posts daily runs would re-ingest and the duplicates written."""
    landing_dates = collect_set(utc_date("landed_at")).alias("days")
    per_post = (
        landed_posts.filter("post_id IS NOT NULL").groupBy("post_id").agg(landing_dates)
    )
    duplicate_counts = {
        f"again_{lookback}": when(
            size("days") > 1, size(get_ingest_dates("days", lookback)) - 1
        )
        for lookback in days
    }

    def build_metrics(lookback: int) -> dict[str, Column]:
        duplicate_count = col(f"again_{lookback}")
        return {
            "lookback_days": lit(lookback),
            "posts": count("*"),
            "posts_stored_again": count_if(duplicate_count > 0),
            "times_stored_again": zeroifnull(F.sum(duplicate_count)),
        }

    return _aggregate_by_candidate(
        per_post.withColumns(duplicate_counts), days, build_metrics
    )


def losses_by_filter_rate(
    landed_posts: DataFrame, history: DataFrame, rates: Sequence[float] = FILTER_RATES
) -> DataFrame:
    """For each false-positive rate, report a full Bloom filter's size and new posts dropped."""
    seen_ids = materialize(history.select("post_id").dropna().distinct())
    filters = [BloomFilter.build(seen_ids, "post_id", 0, rate) for rate in rates]
    new_posts = drop_seen(
        landed_posts.select("post_id").dropna(), seen_ids, "post_id"
    ).distinct()
    for index, bloom in enumerate(filters):
        new_posts = bloom.probe(new_posts, "post_id", f"lost_{index}")

    def build_metrics(index: int) -> dict[str, Column]:
        return {
            "target_rate": lit(float(rates[index])),
            "filter_bytes": lit(filters[index].bytes).cast("bigint"),
            "new_posts": count("*"),
            "lost_posts": count_if(f"lost_{index}"),
        }

    return _aggregate_by_candidate(new_posts, range(len(rates)), build_metrics)


def labels_by_quantile(
    features: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Return each quantile's exact threshold and positive label count, which ties can inflate."""
    matching_quantiles = array_compact(
        array(*(when(is_quantile(q), float(q)) for q in quantiles))
    )
    return (
        cumulative_counts(features, "engagement_24h")
        .withColumn("quantile", explode(matching_quantiles))
        .withColumn("positives", expr("total_count - running_count + count"))
        .selectExpr(
            "quantile",
            "engagement_24h AS cut",
            "positives",
            "positives / total_count AS positive_share",
        )
    )


def _aggregate_by_candidate(
    df: DataFrame,
    candidates: Sequence[_Candidate],
    build_metrics: Callable[[_Candidate], dict[str, Column]],
) -> DataFrame:
    """Return one row per candidate with the aggregates defined by ``build_metrics``."""
    metric_structs = (
        struct(*(value.alias(name) for name, value in build_metrics(candidate).items()))
        for candidate in candidates
    )
    return df.agg(array(*metric_structs).alias("outcomes")).select(inline("outcomes"))
