"""Tests for suffix-array repetition detection against brute-force and SQL references."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clippulse.llm import plans
from clippulse.llm.arrays import lengths_to_offsets
from clippulse.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
)
from clippulse.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.helpers import assert_rows, get_final_plan, to_sorted_rows, run_sql
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    random_text,
    records,
    with_clashing_columns,
)

SYMBOLS = st.lists(st.integers(1, 3), max_size=30)


def brute_force_repeats(symbols, min_length):
    """Map each maximal repeat to all of its start positions."""
    starts = defaultdict(list)
    for start in range(len(symbols)):
        for end in range(start + min_length, len(symbols) + 1):
            starts[tuple(symbols[start:end])].append(start)
    padded = ["start", *symbols, "end"]
    return {
        repeat: positions
        for repeat, positions in starts.items()
        if len({padded[pos] for pos in positions}) > 1
        and len({padded[pos + len(repeat) + 1] for pos in positions}) > 1
    }


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_array_is_sorted_with_correct_lcp(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for left, right, length in zip(suffix_array, suffix_array[1:], lcp[1:]):
        assert symbols[left : left + length] == symbols[right : right + length]
        assert symbols[left + length] != symbols[right + length]


@given(st.lists(SYMBOLS, min_size=1, max_size=4), st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_maximal_repeats_and_coverage_match_brute_force(rows, min_length):
    symbols = [symbol for row in rows for symbol in row]
    offsets = lengths_to_offsets(list(map(len, rows)))
    repeats = list(
        zip(*find_maximal_repeats(np.array(symbols, np.int32), offsets, min_length))
    )
    for row, start, end in zip(rows, offsets, offsets[1:]):
        expected = brute_force_repeats(row, min_length)
        row_repeats = [
            (pos - start, length, repeat_id)
            for pos, length, repeat_id in repeats
            if start <= pos < end
        ]
        repeats_by_id = {
            repeat_id: tuple(row[pos : pos + length])
            for pos, length, repeat_id in row_repeats
        }
        assert sorted(repeats_by_id.values()) == sorted(expected)
        assert {pos + i for pos, length, _ in row_repeats for i in range(length)} == {
            pos + i
            for repeat in expected
            for pos in expected[repeat]
            for i in range(len(repeat))
        }


def test_metrics_match_worked_example(frame):
    text = "é# b c d\n \né# b c d\n \nb c x<"
    [row] = records(
        evaluate_repetition(frame(DOCS, [(1, text)]), RepetitionRules(passage_words=4))
    )
    assert row == {
        "doc_id": 1,
        "text": text,
        "n_words": 11,
        "word_chars": 14,
        "n_symbols": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 8,
        "base_failed": True,
        "kept": False,
        "n_passages": 1,
        "longest_repeat": 4,
        "covered_fraction": 8 / 11,
        "repeated_spans": [{"start": 0, "end": 19}],
    }


@pytest.mark.parametrize(
    "repeated, other, base_failed, kept",
    [
        (0, 49, True, False),
        (0, 50, False, True),
        (20, 60, False, True),
        (21, 58, False, False),
        (25, 50, False, False),
        (26, 48, True, False),
        (250, 2000, False, True),
        (251, 2000, False, False),
    ],
)
def test_thresholds_are_inclusive(frame, repeated, other, base_failed, kept):
    passage = [f"p{n}" for n in range(repeated)]
    docs = frame(DOCS, [(1, " ".join([*passage, *map(str, range(other)), *passage]))])
    assert_rows(
        evaluate_repetition(docs).select("base_failed", "kept"), [(base_failed, kept)]
    )


def test_long_texts_are_not_truncated(frame):
    rows = [
        (1, "spam " * 300_000),
        (2, f"{random_text(0, 300)} {random_text(1, 300_000)} {random_text(0, 300)}"),
    ]
    result_df = evaluate_repetition(frame(DOCS, [*rows, (3, "x" * 2_000_000)]))
    expected = [(1, 300_000, 299_999), (2, 300_600, 300), (3, 1, 0)]
    assert_rows(result_df.select("doc_id", "n_words", "longest_repeat"), expected)


def test_handles_edge_case_rows_column_collisions_and_empty_input(frame):
    docs = with_clashing_columns(
        frame(DOCS, [*EDGE_CASE_ROWS, *[(9, random_text(0, 60))] * 2])
    )
    result_df = evaluate_repetition(docs)
    assert [row["n_words"] for row in records(result_df)] == [
        0,
        0,
        0,
        5,
        4,
        4,
        2,
        7,
        60,
        60,
    ]
    assert_rows(
        result_df.filter("kept").select("doc_id", "key", "`a.b`"),
        [(9, "extra", "extra")] * 2,
    )
    assert to_sorted_rows(drop_repetitive(docs)) == to_sorted_rows(
        docs.filter("doc_id = 9")
    )
    assert evaluate_repetition(docs.limit(0)).collect() == []


def test_filter_evaluates_udf_once_without_shuffle(spark, small_archive):
    plan = get_final_plan(
        plans.repetition_filter_results(spark, small_archive).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_base_metrics_match_reference_sql(spark, archive):
    expected = run_sql(archive, plans.BASE_QUALITY_MEASURES_SQL, plans.TABLE_SCHEMAS)
    result_df = plans.repetition_filter_results(spark, archive)
    assert_rows(result_df.select(expected.column_names), to_sorted_rows(expected))
