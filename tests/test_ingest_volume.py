"""Tests for ingest scans, shuffles and storage size. All posts are synthetic."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from clippulse import Settings, Warehouse, schemas
from clippulse.jobs.bronze import IngestReport, ingest, ingest_posts, get_sample_store
from clippulse.operators import membership
from clippulse.operators.joins import fits_broadcast
from clippulse.operators.picking import ROW_NUMBER, numbered
from clippulse.refresh import refresh
from clippulse.sources.samples import SampleStore
from clippulse.sources.table import Table
from tests.helpers import HOUR, T0, assert_rows, configured, get_final_plan, land, post


@pytest.fixture
def shuffled(monkeypatch):
    """Treat every batch as too large to broadcast and record whether each write shuffles."""
    shuffle_flags = []

    def make_spy(stage):
        def stage_spy(target, df, *args, **kwargs):
            shuffle_flags.append("Exchange hashpartitioning" in get_final_plan(df))
            return stage(target, df, *args, **kwargs)

        return stage_spy

    monkeypatch.setattr(membership, "fits_broadcast", lambda *_: False)
    for target in (Table, SampleStore):
        monkeypatch.setattr(target, "stage", make_spy(target.stage))
    return shuffle_flags


@pytest.fixture(params=[2**20, -1], ids=["small", "large"])
def any_batch_size(request, monkeypatch):
    """Run the test with the batch's IDs both under and over the broadcast threshold."""

    def patched_fits_broadcast(df, key, _, *args):
        return fits_broadcast(df, key, request.param, *args)

    monkeypatch.setattr(membership, "fits_broadcast", patched_fits_broadcast)


def with_read_counter(df, column, counter):
    """Return the same rows, incrementing the ``counter`` accumulator each time one is read."""

    def increment(_):
        counter.add(1)
        return True

    return df.filter(udf(increment, "boolean").asNondeterministic()(column))


@pytest.fixture
def batch_reads(spark, monkeypatch):
    """Count the rows that ingest runs read from their materialized batches."""
    counter = spark.sparkContext.accumulator(0)

    @contextmanager
    def numbered_spy(posts):
        with numbered(posts) as numbered_df:
            yield with_read_counter(numbered_df, ROW_NUMBER, counter)

    monkeypatch.setattr("clippulse.jobs.bronze.numbered", numbered_spy)
    return counter


def test_batch_sizing_needs_no_extra_scan(warehouse, any_batch_size, batch_reads):
    land(warehouse.landing, [post("a"), post(None)])
    assert ingest(warehouse, T0.date()) == IngestReport(2, 2)
    # Sampling scans the batch twice and the append scans it once.
    assert batch_reads.value == 3 * 2
    land(warehouse.landing, [post("b")])
    assert ingest(warehouse, T0.date()) == IngestReport(3, 2)
    # Deduplicating against bronze adds two more scans.
    assert batch_reads.value == 3 * 2 + 5 * 3


def test_counts_are_exact_for_empty_batches_duplicates_and_null_ids(
    warehouse, any_batch_size
):
    land(warehouse.landing, [])
    assert [ingest(warehouse, T0.date()) for _ in range(2)] == [IngestReport(0, 0)] * 2
    land(warehouse.landing, [post("a"), post("a"), post(""), " "])
    assert ingest(warehouse, T0.date()) == IngestReport(3, 3)
    assert ingest(warehouse, T0.date()) == IngestReport(3, 0)
    # The malformed line is synthetic.
    land(warehouse.landing, [post(None), post(None), "{broken"])
    assert ingest(warehouse, T0.date()) == IngestReport(6, 3)
    bronze_df = warehouse.bronze.read().select("post_id")
    assert_rows(bronze_df, [("a",), ("a",), ("",), *[(None,)] * 3])


def test_partitioned_write_needs_no_sort(warehouse, monkeypatch):
    plans, stage = [], warehouse.bronze.stage

    def stage_spy(df, cluster):
        plans.append(get_final_plan(df.sortWithinPartitions("ingest_date", "source")))
        return stage(df, cluster)

    monkeypatch.setattr(warehouse.bronze, "stage", stage_spy)
    for post_id in "ab":
        land(warehouse.landing, [post(post_id)])
        ingest(warehouse, T0.date())
    assert ["Sort [" in plan for plan in plans] == [False, False]


def test_sample_and_bronze_writes_do_not_shuffle_text(warehouse, shuffled):
    land(warehouse.landing, [post("a", text="old"), post(None, text="no id")])
    assert ingest(warehouse, T0.date()) == IngestReport(2, 2)
    land(warehouse.landing, [post("a", text="seen"), *[post("b", text="new")] * 2])
    assert ingest(warehouse, T0.date()) == IngestReport(5, 3)
    bronze_df = warehouse.bronze.read().select("post_id", "text")
    assert_rows(bronze_df, [("a", "old"), *[("b", "new"), (None, "no id")] * 2])
    assert shuffled == [False] * 4


def test_write_conflict_retry_deduplicates_without_shuffling_text(
    warehouse, frame, shuffled, monkeypatch
):
    other_writers = [Warehouse(warehouse.spark, warehouse.root)]
    stage = warehouse.bronze.stage

    def stage_with_concurrent_write(df, cluster):
        staged = stage(df, cluster)
        if other_writers:
            concurrent_df = frame(schemas.POST, [("a", "v", "u", "faster", "en", 0)])
            ingest_posts(other_writers.pop(), concurrent_df, T0.date())
        return staged

    monkeypatch.setattr(warehouse.bronze, "stage", stage_with_concurrent_write)
    land(warehouse.landing, [post("a", text="slower"), post("b", text="slower")])
    assert ingest(warehouse, T0.date()) == IngestReport(2, 1)
    bronze_df = warehouse.bronze.read().select("post_id", "text")
    assert_rows(bronze_df, [("a", "faster"), ("b", "slower")])
    assert get_sample_store(warehouse).read(schemas.BRONZE).count() == 3
    assert shuffled == [False] * 5


@pytest.mark.parametrize(
    "write, whole_reads, appended",
    [
        (Table.append, 1, ["new", "new", None]),
        (Table.overwrite, 2, ["old", "new", "new", None]),
    ],
    ids=["append", "overwrite"],
)
def test_write_conflict_retry_rescans_all_of_bronze_only_after_overwrite(
    warehouse, frame, any_batch_size, monkeypatch, write, whole_reads, appended
):
    def make_bronze_df(*post_ids, day=T0.date()):
        return frame(
            schemas.BRONZE,
            [(post_id, *[None] * 5, day, "feed") for post_id in post_ids],
        )

    bronze, read_calls = warehouse.bronze, []
    bronze.append(make_bronze_df("old"))
    writers = [Warehouse(warehouse.spark, warehouse.root)]
    stage = bronze.stage
    read = bronze.read

    def stage_with_concurrent_write(df, cluster):
        staged = stage(df, cluster)
        if writers:
            outside_lookback_df = make_bronze_df("new", day=(T0 - 8 * 24 * HOUR).date())
            write(
                writers.pop().bronze,
                make_bronze_df("both", None).union(outside_lookback_df),
            )
        return staged

    monkeypatch.setattr(bronze, "stage", stage_with_concurrent_write)
    monkeypatch.setattr(bronze, "read", lambda: read_calls.append(1) or read())
    land(warehouse.landing, map(post, ["old", "both", "new", "new", None]))
    assert ingest(warehouse, T0.date(), Settings(sample_size=0)) == IngestReport(
        5, len(appended)
    )
    assert_rows(
        read().filter("source != 'feed'").select("post_id"),
        [(key,) for key in appended],
    )
    assert len(read_calls) == whole_reads


def test_each_refresh_stores_a_full_sample_compactly(warehouse):
    def directory_size(path):
        return sum(
            file.stat().st_size for file in Path(path).rglob("*") if file.is_file()
        )

    land(
        warehouse.landing,
        [post(f"p{number}", text="a fine clip") for number in range(60)],
    )
    appended = [
        refresh(warehouse, T0 + 24 * day * HOUR).rows_appended for day in range(3)
    ]
    assert appended == [60, 0, 0]
    sample_df = get_sample_store(warehouse).read_key(schemas.BRONZE, "v").distinct()
    assert_rows(sample_df.groupBy("ingest_date").count().select("count"), [(50,)] * 3)
    assert directory_size(warehouse.samples) < directory_size(warehouse.landing) / 2


def test_bronze_uses_zstd_unless_the_session_sets_a_codec(warehouse):
    land(warehouse.landing, [post("a")])
    ingest(warehouse, T0.date())
    land(warehouse.landing, [post("b")])
    with configured(warehouse.spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        ingest(warehouse, T0.date())
    footers = map(
        pq.read_metadata, sorted(Path(warehouse.bronze.path).rglob("*.parquet"))
    )
    codecs = [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ]
    assert codecs == ["ZSTD", "SNAPPY"]
    assert_rows(warehouse.bronze.read().select("post_id"), [("a",), ("b",)])
