"""Tests for exact membership, Bloom filters and substring search."""

import random
from datetime import date
from pathlib import Path

import pytest

from clippulse import schemas
from clippulse.jobs import summaries
from clippulse.operators.bloom import (
    BloomFilter,
    build_daily_filters,
    probe_daily_filters,
)
from clippulse.operators.membership import drop_seen, with_presence
from clippulse.operators.substring import filter_contains, explode_candidate_substrings
from tests.helpers import assert_rows, get_final_plan, to_sorted_rows


def keys(frame, values, column="k"):
    return frame(f"{column} string", [(value,) for value in values])


def bronze_row(post_id, day):
    return (post_id, "v", "u", None, "en", 0, date(2024, 1, day), "feed")


def test_null_keys_never_match(frame):
    df = keys(frame, ["a", "A", "b", "b", None])
    history_df = keys(frame, ["a", "a", None])
    assert_rows(drop_seen(df, history_df, "k"), [("A",), ("b",), ("b",), (None,)])
    expected = [("a", True), ("A", False), ("b", False), ("b", False), (None, False)]
    assert_rows(with_presence(df, history_df, "k"), expected)
    assert_rows(BloomFilter.build(history_df, "k").probe(df, "k", "maybe"), expected)


@pytest.mark.parametrize(
    "inserted, rate", [(100_000, 0.01), (250_000, 0.01), (100_000, 0.001)]
)
def test_filter_at_capacity_meets_its_false_positive_rate_with_no_false_negatives(
    spark, warehouse, inserted, rate
):
    table = warehouse.table("filter")
    bloom = BloomFilter.build(spark.range(inserted), "id", false_positive_rate=rate)
    ids_df = spark.range(inserted + 200_000)
    probe_df = ids_df.selectExpr("string(id) AS id", f"id < {inserted} AS seen")
    hits = (
        summaries.store_bloom_filter(table, bloom)
        .probe(probe_df, "id", "maybe")
        .filter("maybe")
    )
    counts = dict(to_sorted_rows(hits.groupBy("seen").count()))
    assert counts[True] == inserted
    assert 0.5 * rate < counts[False] / 200_000 < 1.15 * rate
    size_bytes = sum(
        file.stat().st_size for file in Path(table.path).rglob("*") if file.is_file()
    )
    assert size_bytes <= 4 * inserted


def test_probe_results_match_with_and_without_broadcast(spark):
    bloom = BloomFilter.build(spark.range(3000), "id", capacity=1)
    probe_df = spark.range(9000)
    shuffled_df = bloom.probe(probe_df, "id", "maybe", max_broadcast_bytes=0)
    assert (
        "strategy=broadcast"
        not in shuffled_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert to_sorted_rows(shuffled_df) == to_sorted_rows(
        bloom.probe(probe_df, "id", "maybe")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**9])
def test_daily_filters_handle_skewed_sizes(spark, max_broadcast_bytes):
    df = spark.range(1, 30_000).selectExpr(
        "id", "date_from_unix_date(int(log10(id))) AS day"
    )
    filters = build_daily_filters(df, "id", "day")
    hits = probe_daily_filters(
        spark.range(40_000), filters, "id", "day", max_broadcast_bytes
    )
    actual = set(to_sorted_rows(hits))
    expected = set(to_sorted_rows(df))
    assert expected <= actual and len(actual - expected) <= 0.01 * (
        5 * 40_000 - len(expected)
    )


def test_daily_filters_are_added_and_expired_incrementally(warehouse, frame):
    probe_df = keys(frame, ["a", "b"], "post_id")
    table = warehouse.table("daily_post_filters")
    warehouse.bronze.append(
        frame(schemas.BRONZE, [bronze_row("a", 1), bronze_row("a", 2)])
    )
    summaries.update_daily_filters(warehouse)
    second_day_files = {
        file for file in table.read().inputFiles() if "2024-01-02" in file
    }
    warehouse.bronze.append(frame(schemas.BRONZE, [bronze_row("b", 3)]))
    summaries.update_daily_filters(warehouse, [date(2024, 1, 3)])
    summaries.expire_daily_filters(warehouse, before=date(2024, 1, 2))
    expected = [("a", date(2024, 1, 2)), ("b", date(2024, 1, 3))]
    assert_rows(summaries.find_candidate_partitions(warehouse, probe_df), expected)
    assert second_day_files and second_day_files < set(table.read().inputFiles())


def test_filter_unseen_posts_stores_rows_not_seen_in_the_lookback_window(
    warehouse, frame
):
    warehouse.bronze.append(
        frame(schemas.BRONZE, [bronze_row("old", 1), bronze_row("seen", 2)])
    )
    incoming_df = keys(frame, ["old", "seen", "new", "new", None], "post_id")
    summaries.filter_unseen_posts(warehouse, incoming_df, date(2024, 1, 9))
    assert_rows(
        warehouse.table("screened_posts").read(),
        [("new",), ("new",), ("old",), (None,)],
    )


def test_filter_contains_matches_literally_and_empty_term_keeps_all_rows(frame):
    df = keys(frame, ["a%b", "aXb", "A%B", None])
    assert_rows(filter_contains(df, "k", "a%"), [("a%b",)])
    assert filter_contains(df, "k", "").count() == 4


def test_substring_join_matches_brute_force_search(frame):
    rng = random.Random(0)
    values = ["".join(rng.choices("aaab😂", k=rng.randrange(45))) for _ in range(80)]
    terms = [value[rng.randrange(6) :][: rng.randrange(40)] for value in values * 2]
    terms += [f"{term}b" for term in terms]
    terms_df = keys(frame, [*terms, None], "t")
    candidates_df = explode_candidate_substrings(
        keys(frame, [*values, None]), "k", terms_df, "t"
    )
    matches = candidates_df.join(terms_df, "t", "left_semi").select("k", "t")
    assert_rows(
        matches,
        [(value, t) for value in values for t in set(terms) if t and t in value],
    )
    assert "NestedLoop" not in get_final_plan(matches)
