"""Upsert rows into a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clippulse.operators.joins import fits_broadcast, join_many_to_one
from clippulse.sources.table import StreamBatch, Table
from clippulse.support.scratch import cached


def upsert(
    table: Table, key: str, changes: DataFrame, batch: StreamBatch | None = None
) -> None:
    """Atomically insert or replace rows. ``changes`` must have at most one row per key.

    The whole table is rewritten (copy-on-write), so readers have nothing to merge. Existing rows
    are copied without a shuffle if the changed keys are small enough to broadcast.
    """
    version = table.version()
    if not version:
        table.overwrite(changes, batch=batch, if_version=version)
        return
    with cached(changes):
        keys = changes.select(key)
        changed_keys = broadcast(keys) if fits_broadcast(keys, key) else keys
        unchanged_rows = join_many_to_one(
            table.read(), changed_keys, [key], "left_anti"
        )
        table.overwrite(
            changes.unionByName(unchanged_rows), batch=batch, if_version=version
        )
