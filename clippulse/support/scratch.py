"""Storage for intermediate results that tolerates executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clippulse.support.conf import is_local_mode, session_defaults
from clippulse.support.folder import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this, a cached result keeps all shuffle partitions and writes a small file for each.
_COALESCED_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="clippulse-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so a lazy plan can reuse them without recomputing."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def spilled(rows: DataFrame) -> Iterator[DataFrame]:
    """Spill ``rows`` to temporary Parquet files in the shared folder for repeated reads.

    Unlike caching, this uses no executor storage, regardless of data size.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    try:
        rows.write.parquet(f"{folder.path}/rows", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` across several actions and unpersist on exit. Lost blocks are recomputed."""
    with session_defaults(rows.sparkSession, _COALESCED_CACHE):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
