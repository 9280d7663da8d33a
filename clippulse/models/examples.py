"""Preparation of training examples from labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clippulse.functions.hashing import is_held_out

INPUTS = ("engagement_24h", "uniq_authors_est")
TARGET = "target"

# Sample weight column: the number of identical examples that a pooled row represents.
WEIGHT = "alike_examples"

# Declares the number of classes so that MLlib does not scan the examples to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class SingleClassError(ValueError):
    """Raised when the training data does not contain both positive and negative examples."""


def prepare_examples(
    features: DataFrame, input_cols: Sequence[str] = INPUTS
) -> DataFrame:
    """Filter to labelled rows, fill missing inputs with 0 and add ``TARGET``."""
    return with_target(features.filter("label IS NOT NULL").fillna(0, list(input_cols)))


def with_target(df: DataFrame) -> DataFrame:
    """Add ``TARGET``: 1.0 for label 1 and 0.0 for other labels, regardless of class frequency."""
    is_positive = (col("label") == 1).cast("double")
    return df.select("*", is_positive.alias(TARGET, metadata=_BINARY_LABEL_METADATA))


def split_holdout(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split by video into training (75%) and holdout (25%) sets, excluding null video ids."""
    return examples.filter(~is_held_out()), examples.filter(is_held_out())


def get_example_weight(examples: DataFrame) -> Column:
    """Return the sample weight column, or a literal 1 for unweighted examples."""
    return col(WEIGHT) if WEIGHT in examples.columns else lit(1)


def class_counts(examples: DataFrame) -> tuple[int, int]:
    """Return the weighted counts of all examples and of positive examples."""
    weight = get_example_weight(examples)
    num_examples, num_positives = examples.agg(
        F.sum(weight), F.sum(when(col(TARGET) == 1, weight))
    ).first()
    return num_examples or 0, num_positives or 0


def require_both_classes(examples: DataFrame) -> None:
    """Raise ``SingleClassError`` unless both classes are present."""
    num_examples, num_positives = class_counts(examples)
    if num_positives in (0, num_examples):
        raise SingleClassError(
            f"training needs both classes; {num_positives} of {num_examples} rows have label 1"
        )
