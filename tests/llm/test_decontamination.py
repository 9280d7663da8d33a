"""Test benchmark decontamination against brute-force and SQL reference implementations."""

import re

import pytest

from clippulse.llm import plans
from clippulse.llm.decontamination import (
    build_benchmark_windows,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    probe_windows,
)
from tests.helpers import assert_rows, get_final_plan, to_sorted_rows, run_sql
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    normalized_words,
    random_text,
    records,
    with_clashing_columns,
)

ITEMS = "item_id bigint, text string"


def brute_force_contamination(text, items, window_size):
    words = normalized_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = normalized_words(item_text)
        for window in (
            item_words[pos : pos + window_size]
            for pos in range(max(len(item_words) - window_size, 0) + 1)
            if item_words
        ):
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 1000])
def test_hits_match_brute_force_regardless_of_broadcast_limit(
    frame, max_broadcast_bytes
):
    items = [
        (seed % 9, random_text(seed, 2 + seed % 7, vocabulary=5)) for seed in range(12)
    ]
    items += [
        (None, "same ROW"),
        (20, None),
        (21, "?!"),
        (22, "😂"),
        (23, "Écho"),
        *items[:2],
    ]
    rows = [(seed, random_text(seed, 40, vocabulary=5)) for seed in range(20, 50)]
    rows += [*EDGE_CASE_ROWS, (6, "écho"), (7, "_ÉCHO_")]
    docs = with_clashing_columns(frame(DOCS, rows))
    actual_df = find_contamination(docs, frame(ITEMS, items), 4, max_broadcast_bytes)
    expected = [(*row, *brute_force_contamination(row[1], items, 4)) for row in rows]
    assert_rows(
        actual_df.select("doc_id", "text", "n_words", "hit_words", "item_ids"), expected
    )


def test_removes_only_contaminated_spans_or_documents(frame):
    benchmark_df = frame(ITEMS, [(1, "What is the capital of France?")])
    rows = [
        (10, "  Quiz😂: WHAT is -- the capital\nof France? Paris.\n"),
        (11, "is the capital of"),
        (12, "What is the point of France?"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(frame(DOCS, rows))
    expected_stripped_df = with_clashing_columns(
        frame(DOCS, [(10, "  Quiz😂: Paris.\n"), (11, ""), *rows[2:]])
    )
    assert to_sorted_rows(
        remove_contaminated_spans(docs, benchmark_df, 4)
    ) == to_sorted_rows(expected_stripped_df)
    expected_filtered_df = with_clashing_columns(frame(DOCS, rows[2:]))
    assert to_sorted_rows(drop_contaminated(docs, benchmark_df, 4)) == to_sorted_rows(
        expected_filtered_df
    )


def test_scans_long_documents_without_truncation(frame):
    item_text = random_text(0, 10)
    docs = frame(
        DOCS,
        [(1, f"{random_text(1, 300_000)} {item_text}"), (2, f"{item_text} " * 30_000)],
    )
    actual_rows = records(
        find_contamination(docs, frame(ITEMS, [(1, item_text)])).orderBy("doc_id")
    )
    assert [row["hit_words"] for row in actual_rows] == [
        [*range(300_000, 300_010)],
        [*range(300_000)],
    ]


def test_handles_empty_inputs(frame):
    assert drop_contaminated(
        frame(DOCS, EDGE_CASE_ROWS), frame(ITEMS, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(frame(DOCS, []), frame(ITEMS, [(1, "a")])).collect() == []


def test_scan_uses_single_codegen_stage_without_python_udfs(spark, small_archive):
    windows = build_benchmark_windows(plans.load(spark, small_archive, "benchmark"))
    plan = get_final_plan(
        probe_windows(plans.load(spark, small_archive, "documents"), windows)
    )
    probe_side_plan = plan[: plan.index("FileScan")]
    stages = re.findall(
        r"- (\S*) ?(?:Generate|BroadcastHashJoin|Exchange)", probe_side_plan
    )
    assert len(stages) == 4 and len(set(stages)) == 1 and stages[0].startswith("*(")
    assert "Python" not in plan and probe_side_plan.count("translate(") == 1


def test_plan_matches_reference_sql(spark, archive):
    expected = run_sql(archive, plans.BENCHMARK_OVERLAP_SQL, plans.TABLE_SCHEMAS)
    actual = plans.benchmark_overlap(spark, archive).toArrow()
    assert actual.schema.types == expected.schema.types and any(
        actual["contaminated"].to_pylist()
    )
    assert actual.column_names == expected.column_names
    assert_rows(actual, to_sorted_rows(expected))
