"""Ingestion and repair plans for the bronze layer."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from clippulse.jobs.bronze import compact, ingest, rebuild
from clippulse.plans.inputs import (
    DELIVERY_CUTOFFS,
    replay_lines,
    replay_posts,
    restore_warehouse,
    run_replay,
)
from clippulse.plans.sql_parts import DELIVERY_NUMBER, LINE_POSTS
from clippulse.sources.archive import AS_OF, load
from clippulse.sources.table import Table, TableWrite
from clippulse.streaming.bronze import ingest_new_files, start_bronze
from clippulse.support.threads import parallel_map
from clippulse.warehouse import Warehouse

_APPEND_UNSEEN_SQL = """
SELECT * FROM bronze_posts
UNION ALL
SELECT post_id, video_id, author_id, text, lang, ts, DATE '2025-03-20', 'mock_api'
FROM incoming ANTI JOIN (FROM bronze_posts WHERE ingest_date >= DATE '2025-03-13') USING (post_id)
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after batch-ingesting landing lines, skipping posts seen in the last week."""
    warehouse = restore_warehouse(spark, data_dir, changing=["bronze"])
    load(spark, data_dir, "landing_lines").select("line").write.text(warehouse.landing)
    ingest(warehouse, AS_OF.date())
    return warehouse.bronze.read()


BRONZE_INGEST_SQL = f"WITH incoming AS ({LINE_POSTS}) {_APPEND_UNSEEN_SQL}"


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after three incremental ingests, each reading only newly landed files."""
    with replay_posts(spark, data_dir, DELIVERY_CUTOFFS) as replay:
        warehouse = Warehouse.scratch(spark, landing=replay.folder)
        for _ in range(replay.count):
            replay.deliver()
            ingest_new_files(warehouse, AS_OF.date())
    return warehouse.bronze.read()


BRONZE_INCREMENTAL_INGEST_SQL = f"""
SELECT post_id, video_id, author_id, text, lang, ts,
       DATE '2025-03-20' AS ingest_date, 'mock_api' AS source
FROM (SELECT *, {DELIVERY_NUMBER} AS delivery FROM posts)
QUALIFY post_id IS NULL OR delivery = min(delivery) OVER (PARTITION BY post_id)
"""


class _PrePublishHookTable(Table):
    """A separate handle to a table that calls ``hook`` between staging and publishing a write."""

    def __init__(self, table: Table, hook: Callable[[], object]) -> None:
        super().__init__(table.spark, table.path, table.partitions.toDDL())
        self._hold = hook

    def stage(self, rows: DataFrame, cluster: bool = True) -> TableWrite:
        staged_write = super().stage(rows, cluster)
        self._hold()
        return staged_write


def ingest_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after a worst-case race between two ingests that share only storage.

    The second ingest starts, with additional files, after the first has read bronze. The first
    publishes only after the second has also read bronze, so the second must detect the write
    conflict and deduplicate its posts again.
    """
    first_staged = Event()
    second_staged = Event()
    first_done = Event()

    def run_ingest(
        can_start: Event | None, staged: Event, can_publish: Event, done: Event
    ) -> None:
        warehouse = Warehouse(
            spark, shared_warehouse.root, landing=shared_warehouse.landing
        )
        warehouse.bronze = _PrePublishHookTable(
            warehouse.bronze, lambda: (staged.set(), can_publish.wait())
        )
        try:
            if can_start:
                can_start.wait()
            replay.deliver()
            ingest(warehouse, AS_OF.date())
        finally:
            staged.set()
            done.set()

    with replay_posts(spark, data_dir, DELIVERY_CUTOFFS[-1:]) as replay:
        shared_warehouse = restore_warehouse(
            spark, data_dir, changing=["bronze"], landing=replay.folder
        )
        first_job = partial(run_ingest, None, first_staged, second_staged, first_done)
        second_job = partial(
            run_ingest, first_staged, second_staged, first_done, Event()
        )
        parallel_map(spark, lambda job: job(), [first_job, second_job])
    return shared_warehouse.bronze.read()


INGEST_OVERLAP_SQL = f"""
WITH early AS (FROM posts WHERE landed_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'),
incoming AS (FROM early UNION ALL FROM posts ANTI JOIN early USING (post_id))
{_APPEND_UNSEEN_SQL}
"""


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after streaming landing lines into it, restarting the query midway."""
    replay = replay_lines(spark, data_dir, DELIVERY_CUTOFFS[:1])
    warehouse = restore_warehouse(
        spark, data_dir, changing=["bronze"], landing=replay.folder
    )
    run_replay(replay, lambda: start_bronze(warehouse, day=AS_OF.date()), runs=(1, 1))
    return warehouse.bronze.read()


STREAM_BRONZE_INGEST_SQL = f"""
WITH incoming AS (
    FROM ({LINE_POSTS})
    QUALIFY post_id IS NULL
         OR row_number() OVER (PARTITION BY post_id ORDER BY landed_at, file_id, line_no) = 1)
{_APPEND_UNSEEN_SQL}
"""


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after compacting it to one row per post."""
    bronze = restore_warehouse(spark, data_dir, changing=["bronze"]).bronze
    compact(bronze)
    return bronze.read()


BRONZE_COMPACT_SQL = """
FROM bronze_posts
QUALIFY post_id IS NULL OR row_number() OVER (
    PARTITION BY post_id ORDER BY ingest_date, ts, video_id, author_id, text, lang, source) = 1
"""


def bronze_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rebuilt from landed posts, as if ingested daily with a seven-day lookback."""
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse, load(spark, data_dir, "posts"))
    return warehouse.bronze.read()


BRONZE_DAILY_REPLAY_SQL = """
WITH RECURSIVE dated AS (
    SELECT post_id, video_id, author_id, text, lang, ts,
           make_timestamp(epoch_us(landed_at))::DATE AS ingest_date, 'mock_api' AS source
    FROM posts),
stored (post_id, ingest_date) AS (
    SELECT post_id, min(ingest_date) FROM dated GROUP BY post_id
    UNION
    SELECT post_id, min(dated.ingest_date) FROM dated JOIN stored USING (post_id)
    WHERE dated.ingest_date > stored.ingest_date + 7 GROUP BY post_id)
FROM dated SEMI JOIN stored USING (post_id, ingest_date)
UNION ALL
FROM dated WHERE post_id IS NULL
"""
