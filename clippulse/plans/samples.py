"""Plans for sampling and exporting data for manual inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from clippulse import schemas
from clippulse.jobs.samples import store_sample
from clippulse.operators.sampling import sample_fixed
from clippulse.reports.audits import profile_by_sample
from clippulse.settings import DEFAULTS
from clippulse.sources.archive import load
from clippulse.sources.samples import export_head
from clippulse.support.scratch import create_scratch_folder

FIXED_SAMPLE_SIZE = 64


def export_bronze_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 100 arbitrary bronze rows as JSON and read them back."""
    export_dir = f"{create_scratch_folder(spark)}/export"
    export_head(load(spark, data_dir, "bronze_posts"), export_dir, mode="overwrite")
    return spark.read.json(export_dir, schemas.BRONZE)


def sample_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a uniform sample of up to 50 posts per video and read it back."""
    sample = store_sample(load(spark, data_dir, "posts"), create_scratch_folder(spark))
    return sample.withColumnRenamed("key_rows", "video_rows")


def sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of exactly 64 posts, with the total input row count."""
    posts = load(spark, data_dir, "posts")
    total_rows = posts.agg(count("*")).scalar().alias("total_rows")
    sample = sample_fixed(posts, FIXED_SAMPLE_SIZE, DEFAULTS.seed)
    return sample.select("slot", total_rows, *posts.columns)


def sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's proportions of English and incomplete posts from a 50-post sample."""
    return profile_by_sample(load(spark, data_dir, "posts"))
