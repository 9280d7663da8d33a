"""Tests for atomic writes, partitions, schema evolution, upserts, streaming and scratch space."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from clippulse import Warehouse
from clippulse.sources.table import (
    ConcurrentWriteError,
    TableNotFoundError,
    StreamBatch,
    Table,
)
from clippulse.sources.upsert import upsert
from clippulse.streaming.following import stream_appends
from clippulse.streaming.runtime import append_stream
from clippulse.support.scratch import create_scratch_folder
from tests.helpers import assert_rows, stopping_at_rename

PAIR = "n bigint, k string"
DATED = "n bigint, day date"
MON, TUE, WED, THU = (date(2024, 1, day) for day in (1, 2, 3, 4))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def by_key(spark, tmp_path):
    return Table(spark, str(tmp_path / "by_key"), "k string")


def reopen_table(table, **options):
    """Return a new instance of the same table to simulate a separate job run."""
    return type(table)(table.spark, table.path, table.partitions.toDDL(), **options)


def test_reading_missing_table_raises_not_found(table):
    assert not table.exists()
    with pytest.raises(TableNotFoundError, match="no data yet"):
        table.read()
    assert table.read_or_empty(PAIR).dtypes == [("n", "bigint"), ("k", "string")]


def test_appends_accumulate_and_are_readable_as_plain_parquet(spark, by_key, frame):
    assert by_key.append(frame(PAIR, [])).row_count == 0
    assert reopen_table(by_key).read().dtypes == [("n", "bigint"), ("k", "string")]
    assert by_key.append(frame(PAIR, [(1, "a"), (2, "b")])).row_count == 2
    assert by_key.append(frame(PAIR, [(1, "a")]), marks={"reach": 1}).row_count == 1
    by_key.stage(frame(PAIR, [(9, "staged")]))
    expected = [(1, "a"), (1, "a"), (2, "b")]
    assert_rows(reopen_table(by_key).read(), expected)
    assert_rows(spark.read.parquet(by_key.published_folder()).drop("write"), expected)


def test_overwrite_can_read_same_table_and_preserves_reader_snapshot(
    spark, table, frame
):
    table.append(frame(PAIR, [(1, "a")]))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", col("n") + 1), marks={"reach": 7})
    assert_rows(spark.read.parquet(table.published_folder()).drop("write"), [(2, "a")])
    assert_rows(snapshot_df, [(1, "a")])
    assert table.mark("reach") == 7 and len(table.unused_folders()) == 1


def test_overwrite_expires_only_snapshots_from_current_run(spark, table):
    reopen_table(table).overwrite(spark.range(1))
    previous_run_path = table.published_folder()
    for size in range(2, 8):
        table.overwrite(spark.range(size))
    assert (
        len(table.unused_folders()) == 2
        and spark.read.parquet(previous_run_path).count() == 1
    )


def test_write_failing_in_last_task_leaves_no_visible_data(spark, table):
    failing_df = spark.range(0, 1000, 1, 4).filter("assert_true(id < 999) IS NULL")
    with pytest.raises(PySparkException):
        table.append(failing_df)
    table.stage(spark.range(5))
    assert not table.exists()
    table.append(spark.range(3))
    assert table.read().count() == 3


def test_concurrent_appends_are_serialized(spark, table):
    writers = [reopen_table(table) for _ in range(6)]
    staged_writes = [
        writer.stage(spark.range(n, n + 1, 1, 1)) for n, writer in enumerate(writers)
    ]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(Table.append, writers, staged_writes))
    assert_rows(table.read(), [(n,) for n in range(6)])


def test_stale_lock_does_not_block_append(spark, table):
    table.append(spark.range(1))
    Path(table.path, "_lock").touch()
    os.utime(Path(table.path, "_lock"), (0, 0))
    assert table.append(spark.range(1)).row_count == 1


def test_overwrite_is_rejected_on_version_conflict(table, frame):
    table.append(frame(PAIR, [(1, "a")]))
    version, df = table.version(), table.read()
    reopen_table(table).append(frame(PAIR, [(2, "b")]))
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(df, if_version=version)
    assert table.read().count() == 2 and not table.unused_folders()


def test_batch_retry_does_not_publish_rejected_rows(table, frame):
    table.append(frame(PAIR, [(1, "rival")]))
    with pytest.raises(ConcurrentWriteError):
        table.append(
            frame(PAIR, [(1, "stale")]), batch=StreamBatch("job", 0), if_version=0
        )
    table.append(frame(PAIR, [(1, "retry")]), batch=StreamBatch("job", 0), if_version=1)
    assert_rows(table.read(), [(1, "retry"), (1, "rival")])


def test_schema_evolution_null_fills_new_columns_and_rejects_type_changes(table, frame):
    table.append(frame(PAIR, [(1, "a")]))
    old_files = set(table.read().inputFiles())
    extra_column_df = frame(f"extra int, {PAIR}", [(9, 2, "b")])
    with pytest.raises(TypeError, match="extra"):
        table.append(extra_column_df)
    evolving_table = reopen_table(table, evolving=True)
    evolving_table.append(extra_column_df)
    for reader in (evolving_table, reopen_table(table, evolving=True)):
        assert_rows(reader.read(), [(1, "a", None), (2, "b", 9)])
    assert old_files < set(evolving_table.read().inputFiles())
    with pytest.raises(TypeError, match="n:string"):
        evolving_table.append(frame("n string", [("x",)]))


def test_partition_values_round_trip(by_key, frame):
    rows = [(0, ""), (1, "007"), (2, "a/b=c%"), (3, " x ")]
    by_key.append(frame(PAIR, rows))
    assert_rows(reopen_table(by_key).read(), rows)


def test_externally_written_files_are_read_only(table, frame):
    frame(PAIR, [(1, "a")]).write.parquet(table.path)
    original_files = set(Path(table.path).rglob("*"))
    with pytest.raises(FileExistsError):
        table.overwrite(frame(PAIR, []))
    assert_rows(table.read(), [(1, "a")])
    assert set(Path(table.path).rglob("*")) == original_files


@pytest.fixture
def copy_by_following(spark, tmp_path):
    """Provide a function that streams a table's pending appends to a sink and reads the sink."""

    def stream_to_sink(source, schema):
        sink = Table(spark, str(tmp_path / "copy"))
        checkpoint = str(tmp_path / "progress")
        append_stream(
            stream_appends(source, schema, checkpoint), sink, checkpoint
        ).finish()
        return sink.read()

    return stream_to_sink


def test_stream_reads_only_published_rows_exactly_once(table, frame, copy_by_following):
    table.append(frame(PAIR, [(0, "replaced")]))
    table.overwrite(frame(PAIR, [(0, "adopted")]))
    for batch_id in (0, 1, 1, 0):
        table.append(
            frame(PAIR, [(batch_id, "batch")]), batch=StreamBatch("job", batch_id)
        )
    copy_by_following(table, PAIR)
    table.append(frame(PAIR, [(2, "not streamed")]))
    table.stage(frame(PAIR, [(3, "staged")]))
    expected = [(0, "adopted"), (0, "batch"), (1, "batch"), (2, "not streamed")]
    assert_rows(table.read(), expected)
    assert_rows(copy_by_following(table, PAIR), expected)


def test_upsert_keeps_latest_row_per_key(spark, table, frame):
    for changes in (
        [(1, "a"), (1, "b"), (1, None)],
        [(2, "a"), (2, None)],
        [(3, "c"), (0, "a")],
    ):
        upsert(table, "k", frame(PAIR, changes))
    with stopping_at_rename(1):
        upsert(table, "k", frame(PAIR, [(9, "a"), (9, "z")]))
    parquet_df = spark.read.parquet(table.published_folder()).drop("write")
    assert_rows(parquet_df, [(0, "a"), (1, "b"), (3, "c"), (2, None)])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = Path(create_scratch_folder(spark))
    second = Path(create_scratch_folder(spark))
    assert first != second and first.is_dir()
    assert first.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_warehouse_paths_can_be_overridden(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), gold=f"{tmp_path}/elsewhere")
    assert warehouse.table("features").path == f"{tmp_path}/elsewhere/features"
    with pytest.raises(ValueError, match="platinum"):
        Warehouse(spark, str(tmp_path), platinum="x")
