"""Quality filters for repetitive documents.

Fixed-size n-gram counts miss long repeats and double-count overlapping ones. This module uses a
suffix array over each document's words to find maximal repeats of any length and measure their
union exactly. Documents are evaluated independently during the scan, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clippulse.llm.arrays import row_sums, struct_column
from clippulse.llm.frames import (
    SPANS_SCHEMA,
    apply_arrow_kernel,
    sanitized_text,
    with_text_fields,
)
from clippulse.llm.suffix_array import Repeats, find_maximal_repeats
from clippulse.llm.words import UTF8_CONTINUATION, Words, byte_class

_METRICS_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, n_passages bigint, longest_repeat bigint,
    covered_fraction double, repeated_spans {SPANS_SCHEMA}
"""

# Characters that are typical of markup and spam.
_SYMBOLS = byte_class(b"#*$%&|<>")
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A value equal to its threshold passes.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` of them
    in repeats of three or more words. A *passage* is a repeat of at least ``passage_words`` words.
    Passages may cover up to ``max_covered_fraction`` of the words, and none may be longer than
    ``max_repeat_words``.
    """

    min_words: int = 50
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 250


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document.

    Words are split on ASCII whitespace and compared exactly. Every occurrence of a repeat counts,
    including the first, and occurrences may overlap. The added columns are:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in repeats of three or more words;
    * ``n_passages`` (distinct passages), ``longest_repeat`` (in words; 0 if there is no passage),
      ``covered_fraction``, and ``repeated_spans`` (the union of passages, as code point offsets);
    * ``base_failed``, and ``kept`` (true if both the base rules and the passage rules pass).

    Null or empty text gets all-zero metrics and fails the minimum length rule. Duplicate rows are
    evaluated independently. Input columns are preserved unless an added column has the same name.
    """
    return with_text_fields(docs, partial(_evaluate_batch, rules), _METRICS_SCHEMA)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_repetition``, without adding columns."""
    return docs.filter(
        apply_arrow_kernel(
            partial(_evaluate_batch, rules), _METRICS_SCHEMA, sanitized_text()
        )["kept"]
    )


def _evaluate_batch(rules: RepetitionRules, texts: pa.Array) -> pa.Array:
    words = Words.verbatim(texts)
    repeats = find_maximal_repeats(
        words.ids(), words.bounds, min(_PHRASE_WORDS, rules.passage_words)
    )
    phrases, passages = (
        Repeats(*(field[repeats.length >= min_length] for field in repeats))
        for min_length in (_PHRASE_WORDS, rules.passage_words)
    )
    n_repeat_words = row_sums(_repeat_coverage_mask(phrases, words), words.bounds)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_phrase_percent * words.counts
    )

    passage_mask = _repeat_coverage_mask(passages, words)
    covered_fraction = row_sums(passage_mask, words.bounds) / np.maximum(
        words.counts, 1
    )
    row_ids = np.searchsorted(words.bounds, passages.start, "right") - 1
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, row_ids, passages.length)
    _, unique_indices = np.unique(passages.number, return_index=True)
    passes_passage_rules = (covered_fraction <= rules.max_covered_fraction) & (
        longest_repeat <= rules.max_repeat_words
    )

    return struct_column(
        n_words=words.counts,
        word_chars=row_sums(
            words.inside & ~words.flags(UTF8_CONTINUATION), words.text_bounds
        ),
        n_symbols=row_sums(words.flags(_SYMBOLS), words.text_bounds),
        n_dup_lines=np.array(
            [_count_duplicate_lines(words.text(row)) for row in range(len(texts))]
        ),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & passes_passage_rules,
        n_passages=np.bincount(row_ids[unique_indices], minlength=len(texts)),
        longest_repeat=longest_repeat,
        covered_fraction=covered_fraction,
        repeated_spans=words.spans(passage_mask),
    )


def _repeat_coverage_mask(repeats: Repeats, words: Words) -> np.ndarray:
    """Return a boolean mask of the words covered by any occurrence of a repeat."""
    max_ends = np.zeros(len(words.starts), np.int64)
    np.maximum.at(max_ends, repeats.start, repeats.start + repeats.length)
    return np.maximum.accumulate(max_ends) > np.arange(len(max_ends))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
