"""Distributed Bloom filters, stored as DataFrames so they can exceed a single machine's memory.

These are blocked Bloom filters (Putze, Sanders and Singler, 2007). A key hashes to one block of
eight 64-bit words and sets one bit in each. Each block is one row: building is a ``groupBy`` with
``bit_or``, and probing is an equi-join on the block index followed by eight bit tests. At a 1%
false-positive rate, a filter uses about 1.5 bytes per key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_estimate,
    isnotnull,
    lit,
    log2,
    pmod,
    xxhash64,
)

from clippulse.functions.measures import distinct_sketch
from clippulse.operators.joins import MAX_BROADCAST_BYTES, join_salted

CAPACITY = 100_000
FALSE_POSITIVE_RATE = 0.01

_WORDS_PER_BLOCK = 8

# Estimated size of one block in a broadcast hash table.
_BLOCK_BYTES = 128

# Each word uses a separate six bits of the key's ``_bits`` hash to select which bit to set.
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * i}) & 63))"
    for i in range(_WORDS_PER_BLOCK)
]
_SET_BITS_EXPRS = [
    f"bit_or({mask}) AS word_{i}" for i, mask in enumerate(_BIT_MASK_EXPRS)
]
_HAS_BITS_EXPR = " AND ".join(
    f"(word_{i} & {mask}) != 0" for i, mask in enumerate(_BIT_MASK_EXPRS)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks. Only non-empty blocks are stored in ``blocks``."""

    blocks: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        capacity: int = CAPACITY,
        false_positive_rate: float = FALSE_POSITIVE_RATE,
    ) -> BloomFilter:
        """Build a filter from the non-null keys.

        It is sized for ``capacity`` or the estimated distinct key count, whichever is larger.
        """
        keys_df = df.select(key).filter(isnotnull(key))
        expected_keys = max(
            capacity, keys_df.agg(_distinct_count_upper_bound(key)).first()[0], 1
        )
        num_blocks = math.ceil(expected_keys / keys_per_block(false_positive_rate))
        keys_by_block = _with_block_and_hash(keys_df, key, lit(num_blocks)).groupBy(
            "_block"
        )
        return cls(keys_by_block.agg(*map(expr, _SET_BITS_EXPRS)), num_blocks)

    @property
    def bytes(self) -> int:
        """The size of the filter's bit array in bytes."""
        return self.size * _WORDS_PER_BLOCK * 8

    def probe(
        self,
        df: DataFrame,
        key: str,
        output_col: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``output_col``: true if the key may be present, false if null or definitely absent."""
        hashed_df = _with_block_and_hash(df, key, lit(self.size))
        if self.size * _BLOCK_BYTES <= max_broadcast_bytes:
            joined_df = hashed_df.join(broadcast(self.blocks), "_block", "left")
        else:
            joined_df = join_salted(hashed_df, self.blocks, ["_block"], "left")
        might_contain = isnotnull(key) & coalesce(expr(_HAS_BITS_EXPR), lit(False))
        return joined_df.select(*df.columns, might_contain.alias(output_col))

    def prefilter(self, df: DataFrame, key: str) -> DataFrame:
        """Drop most non-matching rows ahead of an exact join, if the filter can be broadcast."""
        if self.size * _BLOCK_BYTES > MAX_BROADCAST_BYTES:
            return df
        return self.probe(df, key, "_maybe").filter("_maybe").drop("_maybe")

    def drop_possibly_seen(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is null or definitely new. False positives are dropped."""
        return self.probe(df, key, "_seen").filter("NOT _seen").drop("_seen")


def build_daily_filters(
    df: DataFrame,
    key: str,
    date_col: str,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Build one filter per date, sized for that date's keys, and return the blocks.

    Sizes are rounded up to powers of two, so there are few distinct sizes for any number of dates.
    """
    keys_df = df.select(date_col, key).dropna()
    min_blocks = greatest(
        _distinct_count_upper_bound(key) / keys_per_block(false_positive_rate), lit(1)
    )
    sizes_df = keys_df.groupBy(date_col).agg(
        F.pow(2, ceil(log2(min_blocks))).cast("bigint").alias("_size")
    )
    # Safe to broadcast: one 16-byte row per filter, regardless of the key count.
    sized_df = keys_df.join(broadcast(sizes_df), date_col)
    keys_by_block = _with_block_and_hash(sized_df, key, col("_size")).groupBy(
        date_col, "_size", "_block"
    )
    return keys_by_block.agg(*map(expr, _SET_BITS_EXPRS))


def probe_daily_filters(
    df: DataFrame,
    filters_df: DataFrame,
    key: str,
    date_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``key, date_col`` for each distinct non-null key and date whose filter may contain it.

    A key maps to the same block in all filters of a given size, so it is replicated once per size
    rather than once per date.
    """
    sizes, num_blocks = filters_df.agg(collect_set("_size"), count("*")).first()
    keys_df = df.select(key).dropna().distinct()
    sized_df = keys_df.withColumn("_size", explode(lit(sizes).cast("array<bigint>")))
    blocks_df = (
        broadcast(filters_df)
        if num_blocks * _BLOCK_BYTES <= max_broadcast_bytes
        else filters_df
    )
    joined_df = _with_block_and_hash(sized_df, key, col("_size")).join(
        blocks_df, ["_size", "_block"]
    )
    return joined_df.filter(_HAS_BITS_EXPR).select(key, date_col)


def keys_per_block(false_positive_rate: float) -> float:
    """Return the mean keys per block that gives the target rate, assuming Poisson block loads."""
    if not 0 < false_positive_rate < 1:
        raise ValueError("the false-positive rate must lie between 0 and 1")

    def estimate_false_positive_rate(load: float) -> float:
        return sum(
            math.exp(num_keys * math.log(load) - load - math.lgamma(num_keys + 1))
            * (1 - (63 / 64) ** num_keys) ** _WORDS_PER_BLOCK
            for num_keys in range(1, int(2 * load) + 50)
        )

    low, high = 0.0, 256.0
    while high - low > 0.001 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if estimate_false_positive_rate(mid) <= false_positive_rate
            else (low, mid)
        )
    return low


def _distinct_count_upper_bound(key: str) -> Column:
    """Return an aggregate for the approximate distinct key count plus three standard errors."""
    return ceil(1.05 * hll_sketch_estimate(distinct_sketch(key)))


def _with_block_and_hash(df: DataFrame, key: str, num_blocks: Column) -> DataFrame:
    """Add each key's block index and bit-selection hash. Keys are always hashed as strings."""
    key_str = col(key).cast("string")
    block_index = pmod(xxhash64(key_str), num_blocks)
    return df.withColumns({"_block": block_index, "_bits": xxhash64(lit(1), key_str)})
