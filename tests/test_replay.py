"""Tests for the file layout of replayed batches. All posts are synthetic."""

from pathlib import Path

from pyspark.sql.functions import concat, lit

from clippulse.sources.landing import read_posts
from clippulse.sources.replay import Replay
from tests.helpers import assert_rows


def test_replay_round_trips_posts_through_compact_files_for_parallel_reads(spark):
    num_posts = 60_000
    text = 'a "fine" clip \N{CLAPPER BOARD}\n'
    posts = spark.range(0, num_posts, 1, 1).select(
        concat(lit("p"), "id").alias("post_id"), lit(text).alias("text")
    )
    with Replay(posts, lit(0), 1) as replay:
        replay.deliver()
        file_sizes = [
            file.stat().st_size for file in Path(replay.folder).rglob("part-*")
        ]
        assert len(file_sizes) == 3 and sum(file_sizes) < 10 * num_posts
        landed_df = read_posts(spark, replay.folder).select("post_id", "text")
        assert_rows(landed_df, [(f"p{number}", text) for number in range(num_posts)])
