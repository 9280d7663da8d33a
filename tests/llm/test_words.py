"""Tests for the array helpers shared by all kernels."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clippulse.llm import varint
from clippulse.llm.arrays import lengths_to_offsets, iter_slices
from clippulse.llm.words import Words
from tests.llm.corpus import normalized_words

TEXTS = st.lists(st.text("aB é😂.\n\x00", max_size=60), min_size=1, max_size=6)


@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
@settings(deadline=None)
def test_tokenizes_sliced_arrays(texts, arrow_type):
    words = Words.normalized(pa.array(["before", *texts, "after"], arrow_type)[1:-1])
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == [word for text in texts for word in normalized_words(text)]
    assert words.counts.tolist() == [len(normalized_words(text)) for text in texts]


def test_word_hashes_are_distinct_and_batch_independent():
    tokens = ["x" * length + suffix for length in range(70) for suffix in "ab"]
    batch_hashes = Words.verbatim(pa.array([" ".join(tokens)])).hashes().tolist()
    individual_hashes = [
        Words.verbatim(pa.array([word])).hashes()[0] for word in tokens
    ]
    assert batch_hashes == individual_hashes and len(set(individual_hashes)) == len(
        tokens
    )


def test_spans_use_code_point_offsets_and_respect_row_boundaries():
    words = Words.verbatim(pa.array(["é😂 ab cd", "", "ef g"]))
    spans = words.spans(np.array([False, True, True, True, False]))
    assert spans.to_pylist() == [[{"start": 3, "end": 8}], [], [{"start": 0, "end": 2}]]


def test_slices_respect_size_limit_except_for_oversized_rows():
    column = pa.array(["aa", "bb", "c" * 9, "", "d"])
    assert list(iter_slices(column, 4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=5), max_size=5))
@settings(deadline=None)
def test_varint_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    unpacked = varint.unpack(varint.pack(values, offsets))
    assert [part.tolist() for part in unpacked] == [values.tolist(), offsets.tolist()]
