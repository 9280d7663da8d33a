"""Aggregation of identical examples into weighted rows (pooling) to reduce training cost.

MLlib scans its input once per iteration or tree level: about 500 times for the boosted model.
The features are counts with many duplicate values, and trees only split on quantile bin edges.
Examples that are identical to a model are therefore aggregated once, and only the weighted rows
are scanned repeatedly. Every example still contributes; there is no downsampling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from clippulse.models.examples import INPUTS, TARGET, WEIGHT, SingleClassError
from clippulse.operators.quantiles import Bucket, build_log_histogram
from clippulse.support.scratch import materialize

# The default ``maxBins`` of MLlib's tree learners.
_TREE_BINS = 32
_ROWS_PER_TASK = 100_000


def aggregate_examples(
    examples: DataFrame, input_cols: Sequence[str] = INPUTS, num_shards: int = 1
) -> DataFrame:
    """Group examples by inputs and target in a single pass, with the row count as ``WEIGHT``.

    Identical examples are spread over up to ``num_shards`` rows, so that bootstrap sampling has
    enough rows to resample.
    """
    shard = pmod(xxhash64("video_id"), lit(num_shards)) if num_shards > 1 else lit(0)
    keyed_df = examples.select(*input_cols, TARGET, shard.alias("shard"))
    return materialize(
        keyed_df.groupBy(*keyed_df.columns).agg(count("*").alias(WEIGHT))
    )


def pool_examples(
    aggregated_df: DataFrame, input_cols: Sequence[str], num_shards: int = 1
) -> DataFrame:
    """Roll up aggregated examples to ``input_cols``; ``num_shards`` must divide their shard count.

    Partitioning and row order are deterministic, which makes a seeded fit reproducible.
    """
    # Clear the metadata so that trees treat bin indices as ordinal rather than categorical.
    keys = [col(name).cast("double").alias(name, metadata={}) for name in input_cols]
    if num_shards > 1:
        keys.append(pmod("shard", lit(num_shards)).alias("shard"))
    keyed_df = aggregated_df.select(*keys, TARGET, WEIGHT)
    pooled_df = materialize(
        keyed_df.groupBy(*keyed_df.columns[:-1]).agg(F.sum(WEIGHT).alias(WEIGHT))
    )
    num_partitions = math.ceil(pooled_df.count() / _ROWS_PER_TASK)
    if not num_partitions:
        raise SingleClassError("there are no rows to train on")
    return pooled_df.repartition(
        num_partitions, *pooled_df.columns
    ).sortWithinPartitions(*pooled_df.columns)


def compute_bin_edges(aggregated_df: DataFrame, column: str) -> list[float]:
    """Compute a feature's bin edges, taking half from the quantiles of each class.

    Global quantiles would put the minority class into only a few bins. Per-class quantiles also put
    an edge at each class's minimum, so a tree learns a simple threshold label in its first split.
    """
    lower_bounds = set()
    for target in (0, 1):
        buckets = build_log_histogram(
            aggregated_df.filter(col(TARGET) == target), column, weight=WEIGHT
        )
        lower_bounds.update(_quantile_lower_bounds(buckets, _TREE_BINS // 2))
    return [-math.inf, *sorted(lower_bounds or {0.0}), math.inf]


def _quantile_lower_bounds(buckets: Sequence[Bucket], num_bins: int) -> list[float]:
    """Return the lower bounds of up to ``num_bins`` bins. A frequent value takes only one bin."""
    lower_bounds = []
    remaining = sum(bucket.size for bucket in buckets)
    bin_size = 0
    for bucket in buckets:
        if bin_size and bin_size + bucket.size / 2 > remaining / num_bins:
            remaining = remaining - bin_size
            num_bins = num_bins - 1
            bin_size = 0
        if not bin_size:
            lower_bounds.append(float(bucket.least))
        bin_size += bucket.size
    return lower_bounds
