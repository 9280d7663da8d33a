"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from clippulse.llm.frames import sanitized_text


def sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct ids by hash and return ``doc_id, label, priority``.

    ``labels`` must have a ``doc_id`` and a ``label`` of 0 or 1. Rows with a null id or an invalid
    label are ignored. An id with conflicting labels resolves to 1.
    """
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("label").cast("int").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    return (
        deduplicated.withColumn("priority", xxhash64("doc_id"))
        .orderBy("priority")
        .limit(size)
    )


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to sampled labels, broadcasting the sample to avoid shuffling the corpus."""
    return docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
