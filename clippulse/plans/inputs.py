"""Helpers that restore archived tables into a warehouse or replay them as incoming files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from clippulse.functions.clock import utc_midnight
from clippulse.sources.archive import load, table_path
from clippulse.sources.replay import Replay
from clippulse.streaming.runtime import StreamJob
from clippulse.support.conf import get_parallelism
from clippulse.warehouse import Warehouse

# Timestamps that split an archive replay into three deliveries.
DELIVERY_CUTOFFS = (utc_midnight(date(2025, 3, 10)), utc_midnight(date(2025, 3, 16)))

# Maps warehouse table names to archive table names.
_ARCHIVE_TABLE_NAMES = {
    "bronze": "bronze_posts",
    "silver": "window_metrics",
    "features": "video_features",
    "predictions": "prediction_log",
}


def restore_warehouse(
    spark: SparkSession,
    data_dir: str,
    *read_only: str,
    changing: Sequence[str] = (),
    **paths: str,
) -> Warehouse:
    """Create a scratch warehouse with the given tables initialized from the archive.

    Tables in ``read_only`` are read in place. Tables in ``changing`` are copied so that the plan
    can modify them.
    """
    archived = {
        table: table_path(data_dir, _ARCHIVE_TABLE_NAMES[table]) for table in read_only
    }
    warehouse = Warehouse.scratch(spark, **archived, **paths)
    for table in changing:
        warehouse.table(table).append(
            load(spark, data_dir, _ARCHIVE_TABLE_NAMES[table])
        )
    return warehouse


def replay_posts(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ()
) -> Replay:
    """Create a JSON Lines replay of the archived posts, split into deliveries by ``landed_at``."""
    return Replay.by_time(load(spark, data_dir, "posts"), "landed_at", cutoffs)


def replay_lines(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ()
) -> Replay:
    """Create a text replay of the archived raw lines in arrival order, split by ``landed_at``."""
    return Replay.by_time(
        load(spark, data_dir, "landing_lines"),
        "landed_at",
        cutoffs,
        file_format="text",
        order=("landed_at", "file_id", "line_no"),
        columns=("line",),
    )


def restore_landing_files(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the archived landing files, partitioned by ``file_id``."""
    warehouse = Warehouse.scratch(spark)
    lines = load(spark, data_dir, "landing_lines").repartition(
        get_parallelism(spark), "file_id"
    )
    sorted_lines = lines.sortWithinPartitions("file_id", "line_no").select(
        "file_id", "line"
    )
    sorted_lines.write.partitionBy("file_id").text(warehouse.landing)
    return warehouse


def run_replay(
    replay: Replay, start: Callable[[], StreamJob], runs: Sequence[int] = ()
) -> None:
    """Run a streaming job with one delivery per micro-batch, then clean up the replay.

    ``runs`` lists how many deliveries each run processes before the job is stopped. Each later run
    resumes from the checkpoint. By default, a single run processes all deliveries.
    """
    with replay:
        for num_deliveries in runs or [replay.count]:
            with start() as job:
                for _ in range(num_deliveries):
                    replay.deliver()
                    job.catch_up()
