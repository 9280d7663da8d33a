"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or not based on the word, its prefixes and suffix, and its two
neighbours. Token labels for training come from annotated spans or are inferred from document-level
labels. The model is fitted on a bounded sample and is a fixed 4 MB regardless of the training data.
Tagging runs during the scan and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, size, xxhash64

from clippulse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    row_sums,
    iter_slices,
    struct_column,
)
from clippulse.llm.crf import FEATURE_BITS, LinearChainCRF, TokenSequences
from clippulse.llm.examples import sample_labels, with_texts
from clippulse.llm.frames import (
    MEGABYTE,
    SPANS_SCHEMA,
    sanitized_text,
    with_text_fields,
)
from clippulse.llm.logistic import fit_logistic, sigmoid
from clippulse.llm.token_labels import cues, infer_token_labels, tags_from_spans
from clippulse.llm.words import Words

SAMPLE_SIZE = 2000
SAMPLE_BYTES = 8 * MEGABYTE

_TRAINING_BATCH_BYTES = 2**15
_TOP_K_WORDS = 4

# Log-odds that a text is toxic, before seeing any training data.
_PRIOR_LOG_ODDS = -4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF and the logistic regression weights that score a text from its marginals."""

    field: LinearChainCRF
    weights: np.ndarray


def fit_on_spans(
    examples: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit on rows of ``text`` and ``spans``, an array of ``start, end`` code point offsets.

    A word is toxic if it overlaps a span; null spans are treated as empty. Each class (texts with
    and without spans) is capped at ``sample_size`` texts and ``sample_bytes`` in total. Texts are
    never truncated.
    """
    labelled = examples.select(
        sanitized_text().alias("text"),
        "spans",
        coalesce(size("spans") > 0, lit(False)).cast("int").alias("label"),
        xxhash64("text").alias("priority"),
    )
    clean, toxic = (
        labelled.filter(col("label") == label).orderBy("priority").limit(sample_size)
        for label in (0, 1)
    )
    batches = _collect_training_batches(clean.union(toxic), sample_bytes)
    word_batches = [Words.normalized(batch["text"]) for batch in batches]
    spans = (batch["spans"].to_pylist() for batch in batches)
    return _fit(batches, word_batches, list(map(tags_from_spans, word_batches, spans)))


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit on document-level toxicity ``labels`` (``doc_id, label``; 1 is toxic).

    Each class is capped at ``sample_size`` documents and ``sample_bytes`` in total. Documents are
    never truncated, and null labels are ignored. If no word discriminates between the classes, for
    example when one class is missing, the model tags no words and gives all texts the same score.
    """
    clean, toxic = (
        sample_labels(labels.filter(col("label").cast("int") == label), sample_size)
        for label in (0, 1)
    )
    batches = _collect_training_batches(
        with_texts(clean.union(toxic), docs), sample_bytes
    )
    word_batches = [Words.normalized(batch["text"]) for batch in batches]
    is_toxic = [batch["label"].to_numpy() == 1 for batch in batches]
    return _fit(batches, word_batches, infer_token_labels(word_batches, is_toxic))


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``expected_toxic_words`` and ``toxic_spans`` columns.

    Let ``p`` be a word's marginal probability of being toxic. Spans are runs of words with
    ``p >= 0.5``, as code point offsets, and the expected count is the sum of ``p``. The score is a
    logistic regression on the top four ``p`` values, fitted to the sample labels. This lets it
    learn whether one toxic word is enough, and stops small probabilities adding up in long texts.

    Null texts and texts with no words score 0. Duplicate rows are each tagged. Existing columns are
    preserved unless an output column has the same name.
    """
    output_schema = (
        f"score double, expected_toxic_words double, toxic_spans {SPANS_SCHEMA}"
    )
    return with_text_fields(docs, partial(_tag_texts, model), output_schema)


def _collect_training_batches(
    sample: DataFrame, max_bytes: int
) -> list[pa.RecordBatch]:
    """Collect up to ``max_bytes`` of text per class and split it into mixed-class mini-batches."""
    window = Window.partitionBy("label").orderBy("priority")
    cumulative_bytes = F.sum(octet_length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = sample.filter(octet_length("text") <= max_bytes).withColumn(
        "so_far", cumulative_bytes
    )
    table = candidates.filter(col("so_far") <= max_bytes).toArrow().sort_by("priority")
    return [
        batch[row_slice]
        for batch in table.combine_chunks().to_batches()
        for row_slice in iter_slices(batch["text"], _TRAINING_BATCH_BYTES)
    ]


def _fit(
    batches: list[pa.RecordBatch], word_batches: list[Words], tags: list[np.ndarray]
) -> ToxicityModel:
    token_batches = list(map(_build_token_features, word_batches))
    crf = LinearChainCRF.fit(list(zip(token_batches, tags, strict=True)))
    features = [
        row
        for tokens in token_batches
        for row in _build_score_features(crf.marginals(tokens), tokens.bounds)
    ]
    labels = np.array(
        [label for batch in batches for label in batch["label"].to_pylist()]
    )
    weights = fit_logistic(
        np.reshape(features, (-1, 1 + _TOP_K_WORDS)), labels, 1, _PRIOR_LOG_ODDS
    )
    return ToxicityModel(crf, weights)


def _build_score_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an intercept and the square roots of each text's top-k marginals, largest first."""
    top_marginals = np.zeros((len(offsets) - 1, _TOP_K_WORDS))
    for row, doc_marginals in zip(
        top_marginals, np.split(marginals, offsets[1:-1]), strict=True
    ):
        row[: len(doc_marginals)] = np.sort(doc_marginals)[::-1][:_TOP_K_WORDS]
    return np.insert(np.sqrt(top_marginals), 0, 1, axis=1)


def _build_token_features(words: Words) -> TokenSequences:
    cue_hashes = cues(words)
    neighbour_hashes = mix64(words.shifted(cue_hashes[0], -1) + GOLDEN_GAMMA), mix64(
        words.shifted(cue_hashes[0], 1) - GOLDEN_GAMMA
    )
    features = [
        (hashes >> (64 - FEATURE_BITS)).astype(np.int32)
        for hashes in (*cue_hashes, *neighbour_hashes)
    ]
    return TokenSequences(np.stack(features), words.bounds)


def _tag_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    words = Words.normalized(texts)
    # Round off floating-point noise that depends on a text's position in the batch.
    marginals = model.field.marginals(_build_token_features(words)).round(12)
    log_odds = _PRIOR_LOG_ODDS + (
        _build_score_features(marginals, words.bounds) * model.weights
    ).sum(axis=1)
    return struct_column(
        score=sigmoid(log_odds) * (words.counts > 0),
        expected_toxic_words=row_sums(marginals, words.bounds),
        toxic_spans=words.spans(marginals >= 0.5),
    )
