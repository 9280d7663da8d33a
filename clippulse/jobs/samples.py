"""Store post samples for manual inspection or lightweight profiling of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clippulse.operators.sampling import sample_per_key, with_group_size
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.samples import SampleStore


def store_sample(
    posts: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a uniform sample per key to the ``SampleStore`` in ``folder`` and return its contents.

    The key, sample size and seed come from ``settings``. ``slot`` numbers the sampled rows within
    each key. ``key_rows`` is the key's total row count, for extrapolating from the sample.
    """
    key = settings.sample_key
    sampled_posts = sample_per_key(posts, key, settings.sample_size, settings.seed)
    columns = (key, "slot", "key_rows", *posts.drop(key).columns)
    sample = with_group_size(sampled_posts, posts, key, "key_rows").select(*columns)
    store = SampleStore(posts.sparkSession, folder, key, settings.sample_buckets)
    store.append(sample)
    return store.read(sample.schema)
