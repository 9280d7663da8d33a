"""Read archives: point-in-time exports stored as a folder with one Parquet dataset per table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clippulse import schemas

# Fixed timestamp that plans use as "now", so their results do not depend on when they are run.
AS_OF = datetime(2025, 3, 20, 12, tzinfo=timezone.utc)

TABLES = {
    "posts": schemas.LANDED_POST,
    "landing_lines": schemas.LANDING_LINE,
    "bronze_posts": schemas.BRONZE,
    "window_metrics": schemas.SILVER,
    "video_features": schemas.FEATURES,
    "prediction_log": schemas.PREDICTION,
    "model_results": schemas.MODEL_RESULT,
    "lookup_requests": schemas.LOOKUP_REQUEST,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an archived table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
