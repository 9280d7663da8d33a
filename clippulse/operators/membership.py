"""Exact membership checks against an id set that may be as large as the input data.

The set is deduplicated before the join, and hot keys on the probe side are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull, isnull, lit

from clippulse.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, join_salted


def drop_seen(rows: DataFrame, history_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is in ``history_df``. Null keys and duplicates of new keys are kept."""
    return join_salted(rows, _distinct_keys(history_df, key), [key], "left_anti")


def drop_seen_from_batch(
    batch: DataFrame,
    history_df: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    *,
    key_bytes: int | None = None,
    keep_nulls: bool = True,
) -> DataFrame:
    """Like ``drop_seen``, for a stored or cached batch that may be far smaller than the history.

    If the batch's keys fit in ``max_broadcast_bytes``, a broadcast semi-join finds them in the
    history. The matched keys cannot outnumber the batch's, so they are broadcast for the anti-join.
    Only the matches are shuffled.

    Passing ``key_bytes``, the sum of ``estimate_hash_entry_bytes`` over the non-null keys, saves
    one scan of the batch. Setting ``keep_nulls=False`` drops rows with a null key and saves another.
    """
    non_null_df = batch.filter(isnotnull(key))
    if not fits_broadcast(non_null_df, key, max_broadcast_bytes, key_bytes):
        unseen_df = drop_seen(non_null_df, history_df, key)
        return (
            unseen_df.unionByName(batch.filter(isnull(key)))
            if keep_nulls
            else unseen_df
        )
    seen_keys_df = (
        history_df.select(key)
        .join(broadcast(non_null_df.select(key)), key, "left_semi")
        .distinct()
    )
    probe_df = batch if keep_nulls else non_null_df
    return probe_df.join(broadcast(seen_keys_df), key, "left_anti").select(
        *batch.columns
    )


def with_presence(
    rows: DataFrame, reference_df: DataFrame, key: str, name: str = "present"
) -> DataFrame:
    """Flag whether each row's key is in ``reference_df``. A null key gives false, never null."""
    lookup_df = _distinct_keys(reference_df, key).withColumn(name, lit(True))
    return join_salted(rows, lookup_df, [key], "left").fillna(False, name)


def _distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key).filter(isnotnull(key)).distinct()
