"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the archive directory. The
cheapest filter runs first. PII is redacted only after deduplication and benchmark decontamination,
because both need the original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clippulse.llm.decontamination import drop_contaminated
from clippulse.llm.frames import Workspace
from clippulse.llm.near_duplicates import drop_near_duplicates
from clippulse.llm.pii import CREDENTIALS_BOOTSTRAP, redact_pii
from clippulse.llm.plans import PIECE_MODEL, load, tokenizer_path
from clippulse.llm.repetition import drop_repetitive
from clippulse.llm.segmentation import load_vocabulary, sample_segmentations

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB for the rest of the session, unless a limit is already set.

    Executors retain the off-heap buffers of their largest batch through all later stages, and no
    stage processes more than 1 MB at a time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    _limit_arrow_batch_size(spark)
    return drop_repetitive(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the archive's benchmark."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and credentials, then recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_pii(docs, bootstrap=CREDENTIALS_BOOTSTRAP)
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document."""
    return sample_segmentations(docs, load_vocabulary(tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return segmentations of the documents that pass every stage.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor
    only reruns tasks of the current stage. An output is released once the next one is complete.
    The first stage drops null and empty texts, and the second drops duplicate rows. Empty input
    produces empty output.
    """
    docs = load(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        with workspace:
            workspace = Workspace(spark)
            docs = workspace.store(stage(spark, docs, sf_dir))
    return docs
