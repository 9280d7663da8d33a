"""Language-agnostic document quality classifier based on surface features of the text.

The model is a logistic regression that is piecewise linear in each of about a dozen features, so it
can penalize both low and high values of a feature.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clippulse.llm.arrays import list_column, row_indices, row_sums, run_start_mask
from clippulse.llm.examples import sample_labels, with_texts
from clippulse.llm.frames import apply_arrow_kernel, sanitized_text
from clippulse.llm.logistic import fit_logistic
from clippulse.llm.words import Words, byte_class

SAMPLE_SIZE = 20_000

# Character classes whose relative frequencies are used as features.
_PROSE_MARKS, _EXCLAMATIONS = ".,;:'\"()-", "!?"
_CHARACTER_CLASSES = [
    byte_class(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        "\n",
        _PROSE_MARKS,
        _EXCLAMATIONS,
        "".join(
            char
            for char in string.punctuation
            if char not in _PROSE_MARKS + _EXCLAMATIONS
        ),
    )
]

# Word n-gram sizes for the duplicate n-gram ratio features.
_REPEAT_WIDTHS = (1, 2, 5)
_NUM_FEATURES = 2 + len(_CHARACTER_CLASSES) + len(_REPEAT_WIDTHS)

_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.95, 0.98, 1)
_L2_PENALTY = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. ``prior`` is the fraction of good documents in the training sample."""

    knots: np.ndarray
    weights: np.ndarray
    prior: float

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return the log-likelihood ratio of good versus bad quality for each text."""
        return pa.array(
            _piecewise_linear_basis(_extract_features(texts), self.knots) @ self.weights
        )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityClassifier:
    """Fit on at most ``sample_size`` of the documents in ``labels`` (``doc_id, label``; 1 is good).

    Features are extracted on the executors, so no text is collected to the driver. Null labels are
    ignored and rows are deduplicated. With no training examples, the evidence is always zero.
    """
    features_col = apply_arrow_kernel(
        _extract_feature_column, "array<double>", sanitized_text()
    ).alias("measures")
    sample = with_texts(sample_labels(labels, sample_size), docs)
    deduplicated = sample.select("priority", "label", features_col).distinct()
    table = deduplicated.orderBy("priority", "measures").limit(sample_size).toArrow()
    targets = table["label"].to_numpy()
    features = (
        table["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )

    knots = np.quantile(
        features if len(targets) else np.zeros((1, _NUM_FEATURES)),
        _KNOT_QUANTILES,
        axis=0,
    )
    prior = (targets.sum() + 1) / (len(targets) + 2)
    weights = fit_logistic(
        _piecewise_linear_basis(features, knots),
        targets,
        _L2_PENALTY,
        np.log(prior / (1 - prior)),
    )
    return QualityClassifier(knots, weights, float(prior))


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = Words.normalized(texts)
    n_bytes = np.maximum(np.diff(words.text_bounds), 1)
    n_words = np.maximum(words.counts, 1)
    features = [
        np.log1p(words.counts),
        np.log1p(row_sums(words.lengths, words.bounds) / n_words),
    ]
    for char_class in _CHARACTER_CLASSES:
        features.append(row_sums(words.flags(char_class), words.text_bounds) / n_bytes)
    # Put the row index in the high bits so that one sort orders the n-grams within every text.
    row_prefix = row_indices(words.bounds).view(np.uint64) << 44
    for ngram_size in _REPEAT_WIDTHS:
        ngram_keys = np.sort(row_prefix | words.window_hashes(ngram_size) >> 20)
        features.append(row_sums(~run_start_mask(ngram_keys), words.bounds) / n_words)
    return np.column_stack(features)


def _extract_feature_column(texts: pa.Array) -> pa.Array:
    return list_column(
        _extract_features(texts).ravel(), _NUM_FEATURES * np.arange(len(texts) + 1)
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build a design matrix with an intercept and a 0-to-1 ramp per feature and knot interval."""
    widths = np.diff(knots, axis=0)
    ramps = (
        (features[:, None] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    ).clip(0, 1)
    return np.column_stack(
        [np.ones(len(features)), ramps.reshape(len(features), widths.size)]
    )
