"""Tests for selecting materialized rows by row number."""

import pytest

from clippulse.operators.joins import MAX_BROADCAST_BYTES
from clippulse.operators.picking import numbered, picked
from tests.helpers import assert_rows


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_returns_exactly_the_selected_rows(spark, max_broadcast_bytes):
    with numbered(spark.range(0, 9000, 1, 3)) as df:
        selected_df = df.filter("id % 7 = 0 AND id NOT BETWEEN 1000 AND 2100")
        with picked(
            df, selected_df.union(selected_df), max_broadcast_bytes
        ) as result_df:
            assert_rows(
                result_df, [(n,) for n in range(0, 9000, 7) if not 1000 <= n <= 2100]
            )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_extra_predicate_adds_rows_once_even_in_unselected_partitions(
    spark, max_broadcast_bytes
):
    with numbered(spark.range(0, 9000, 1, 3)) as df:
        selected_df = df.filter("id < 3")
        predicate = df["id"] % 4000 == 0
        with picked(df, selected_df, max_broadcast_bytes, also=predicate) as result_df:
            assert_rows(result_df, [(0,), (1,), (2,), (4000,), (8000,)])
