"""Literal, case-sensitive substring search for a single term or a DataFrame of terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    left,
    length,
    lit,
    position,
    sequence,
    substr,
)

from clippulse.operators.bloom import BloomFilter
from clippulse.operators.joins import join_many_to_one
from clippulse.support.conf import get_parallelism

# Search terms up to this length are matched directly. Longer terms are first matched on a prefix of
# this length, then compared in full.
_PREFIX_LENGTH = 16


def filter_contains(df: DataFrame, column: str, term: str | None) -> DataFrame:
    """Keep rows whose ``column`` contains ``term``. An empty term keeps all rows, even nulls."""
    return df.filter(col(column).contains(term)) if term else df


def explode_candidate_substrings(
    df: DataFrame, column: str, searches_df: DataFrame, term_col: str
) -> DataFrame:
    """Explode each row into the distinct substrings of ``column`` that may match a search term.

    Substrings are returned in ``term_col``. They include every non-empty ``searches_df[term_col]``
    that the value contains, regardless of length, plus some false positives. An equi-join with
    ``searches_df``, ideally after aggregation, then gives exact results without a cross join.
    """
    terms_df = searches_df.select(term_col).filter(length(term_col) > 0)
    [lengths] = terms_df.agg(
        collect_set(least(length(term_col), lit(_PREFIX_LENGTH + 1)))
    ).first()
    # Each row explodes into dozens of substrings, which input split sizing does not account for.
    df = df.repartition(get_parallelism(df.sparkSession))
    substrings_df = _explode_short_substrings(
        df, column, term_col, sorted(n for n in lengths if n <= _PREFIX_LENGTH)
    )
    if _PREFIX_LENGTH + 1 in lengths:
        substrings_df = substrings_df.unionByName(
            _explode_long_substrings(df, column, term_col, terms_df)
        )
    deduplicated_df = substrings_df.filter(
        position(term_col, column) == col("_start")
    ).drop("_start")
    return BloomFilter.build(terms_df, term_col, capacity=0).prefilter(
        deduplicated_df, term_col
    )


def _explode_short_substrings(
    df: DataFrame, column: str, output_col: str, lengths: list[int]
) -> DataFrame:
    """Explode all substrings of the given lengths into ``output_col``, with their ``_start``."""
    last_start = length(column) - col("_length") + 1
    return (
        df.withColumn("_length", explode(lit(lengths).cast("array<int>")))
        .filter(last_start >= 1)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .withColumn(output_col, substr(column, "_start", "_length"))
        .drop("_length")
    )


def _explode_long_substrings(
    df: DataFrame, column: str, term_col: str, terms_df: DataFrame
) -> DataFrame:
    """Explode substrings that match a long term's prefix and length, with their ``_start``."""
    prefixes_df = (
        terms_df.filter(length(term_col) > _PREFIX_LENGTH)
        .groupBy(left(term_col, lit(_PREFIX_LENGTH)).alias("_anchor"))
        .agg(collect_set(length(term_col)).alias("_lengths"))
    )
    return (
        join_many_to_one(
            _explode_short_substrings(df, column, "_anchor", [_PREFIX_LENGTH]),
            prefixes_df,
            ["_anchor"],
        )
        .withColumn("_length", explode("_lengths"))
        .filter(col("_start") + col("_length") - 1 <= length(column))
        .withColumn(term_col, substr(column, "_start", "_length"))
        .drop("_anchor", "_lengths", "_length")
    )
