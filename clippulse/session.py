"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTINGS = {
    # Only affects how timestamps are displayed; all date arithmetic is in UTC regardless.
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets long-running jobs clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimizes skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session() -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("clippulse").config(map=_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()
