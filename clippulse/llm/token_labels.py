"""Derive word-level training labels from annotated spans or document-level labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from clippulse.llm.arrays import lengths_to_offsets, mix64, row_indices, row_sums
from clippulse.llm.words import Words

# Minimum ratio of positive to negative relative document frequency for a discriminative cue.
_MIN_RATIO = 20

# Maximum expected number of false discoveries among cues of a given frequency.
_MAX_EXPECTED_FALSE_CUES = 0.5

_DUPLICATE_NGRAM_SIZE = 4
_SEARCH_ROUNDS = 4


def cues(words: Words) -> list[np.ndarray]:
    """Return hashes of each word, its 4- and 5-byte prefixes, and its 4-byte suffix."""
    affixes = words.prefixes(4), words.prefixes(5), words.suffixes(4)
    return [
        words.hashes(),
        *(mix64(affix << 8 | kind) for kind, affix in enumerate(affixes, 1)),
    ]


def tags_from_spans(
    words: Words, spans: Sequence[Sequence[dict | None] | None]
) -> np.ndarray:
    """Return a mask of words that overlap a span in their text. Spans with nulls are ignored."""
    word_indices = np.arange(len(words.starts))
    starts, ends = words.offsets(word_indices, word_indices + 1)
    tags = np.zeros(len(word_indices), bool)
    for row, row_spans in enumerate(spans):
        row_slice = slice(words.bounds[row], words.bounds[row + 1])
        for span in row_spans or ():
            if span and None not in (span["start"], span["end"]):
                tags[row_slice] |= (starts[row_slice] < span["end"]) & (
                    ends[row_slice] > span["start"]
                )
    return tags


def infer_token_labels(
    batches: Sequence[Words], positive_masks: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return a mask per batch of the words in positive texts that have a discriminative cue.

    A cue is discriminative if it is far more common in positive than in negative texts, and the
    difference is significant after correcting for multiple comparisons. Duplicates and
    near-duplicates count once; otherwise every rare word in a heavily duplicated text would look
    discriminative. The search is repeated on the positive texts that have no tagged words yet,
    where rarer cues are easier to detect.
    """
    if not batches:
        return []
    is_positive = np.concatenate(positive_masks)
    is_original = _non_duplicate_mask(batches)
    is_negative = is_original & ~is_positive
    offsets = lengths_to_offsets(np.concatenate([words.counts for words in batches]))
    doc_indices = row_indices(offsets)
    tags = np.zeros(offsets[-1], bool)
    positive_words = np.flatnonzero(is_positive[doc_indices])
    cue_counts = [
        _CueCounts(np.concatenate(hashes), doc_indices, positive_words, is_negative)
        for hashes in zip(*map(cues, batches), strict=True)
    ]
    for _ in range(_SEARCH_ROUNDS):
        is_untagged_positive = (
            is_original & is_positive & (row_sums(tags, offsets) == 0)
        )
        if is_untagged_positive.any() and is_negative.any():
            for counts in cue_counts:
                tags[positive_words] |= counts.telling(is_untagged_positive)
    return np.split(
        tags, lengths_to_offsets([len(words.starts) for words in batches])[1:-1]
    )


class _CueCounts:
    """Tracks, for one cue type, the texts containing each cue and how many of them are negative."""

    def __init__(
        self,
        hashes: np.ndarray,
        doc_indices: np.ndarray,
        positive_words: np.ndarray,
        is_negative: np.ndarray,
    ) -> None:
        candidates, self._cue_of_word = np.unique(
            hashes[positive_words], return_inverse=True
        )
        _, first_indices = np.unique(
            hashes + mix64(doc_indices.view(np.uint64)), return_index=True
        )
        first_indices = first_indices[np.isin(hashes[first_indices], candidates)]
        self._cue = np.searchsorted(candidates, hashes[first_indices])
        self._text = doc_indices[first_indices]
        self._misses = np.bincount(
            self._cue[is_negative[self._text]], minlength=len(candidates)
        )
        self._n_others = np.count_nonzero(is_negative)

    def telling(self, is_positive: np.ndarray) -> np.ndarray:
        """Return a mask of the ``positive_words`` whose cue is discriminative for these texts."""
        neg_counts = self._misses
        n_positive = np.count_nonzero(is_positive)
        pos_counts = np.bincount(
            self._cue[is_positive[self._text]], minlength=len(neg_counts)
        )
        doc_counts = pos_counts + neg_counts
        positive_rate = n_positive / (n_positive + self._n_others)
        # Chernoff bound: a split this skewed has probability at most exp(-log_likelihood_ratio).
        log_likelihood_ratio = sum(
            observed
            * np.log(
                np.maximum(observed, 1) / (np.maximum(doc_counts, 1) * expected_rate)
            )
            for observed, expected_rate in (
                (pos_counts, positive_rate),
                (neg_counts, 1 - positive_rate),
            )
        )
        n_comparisons = len(doc_counts) - np.searchsorted(
            np.sort(doc_counts), pos_counts
        )
        meets_min_ratio = (
            pos_counts * self._n_others >= _MIN_RATIO * neg_counts * n_positive
        )
        return (
            meets_min_ratio
            & (log_likelihood_ratio >= np.log(n_comparisons / _MAX_EXPECTED_FALSE_CUES))
        )[self._cue_of_word]


def _non_duplicate_mask(batches: Sequence[Words]) -> np.ndarray:
    """Return a mask of texts that share at most half their sampled n-grams with earlier texts."""
    ngram_hashes = np.concatenate(
        [words.window_hashes(_DUPLICATE_NGRAM_SIZE) for words in batches]
    )
    offsets = lengths_to_offsets(np.concatenate([words.counts for words in batches]))
    # Sample one in eight n-grams by hash, so the same n-grams are selected in every text.
    sampled_indices = np.flatnonzero(ngram_hashes % 8 == 0)
    offsets = np.searchsorted(sampled_indices, offsets)
    _, first_indices, inverse = np.unique(
        ngram_hashes[sampled_indices], return_index=True, return_inverse=True
    )
    doc_indices = row_indices(offsets)
    return 2 * row_sums(
        doc_indices[first_indices][inverse] < doc_indices, offsets
    ) <= np.diff(offsets)
