"""Lifecycle management for streaming queries with exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.table import StreamBatch, Table
from clippulse.support.conf import (
    SHUFFLE_PARTITIONS,
    is_local_mode,
    session_defaults,
    get_parallelism,
)

# Default query configuration. Values set on the session take precedence.
_STREAM_DEFAULTS = {
    # Keep state off-heap and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid the conversion on read and write that Spark's default timestamp encoding requires.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_LOCAL_MODE_DEFAULTS = {
    # On a local file system, the default manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob:
    """A chain of streaming queries, upstream first. As a context manager, it stops them on exit."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def catch_up(self) -> None:
        """Block until all currently available input has been processed by every query."""
        for query in self.queries:
            # The first call may return based on a source poll that started before the call.
            query.processAllAvailable()
            query.processAllAvailable()

    def finish(self) -> None:
        """Drain the input and stop. If input never pauses, this returns only with ``once`` set."""
        with self:
            self.catch_up()

    def wait(self) -> None:
        """Block until any query stops or fails, then stop the others."""
        with self:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass

    def check(self) -> None:
        """Raise the exception of the first failed query, if any."""
        for query in self.queries:
            if error := query.exception():
                raise error

    def stop(self) -> None:
        """Stop all queries. Any in-flight batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_) -> None:
        self.stop()


def write_batches(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, StreamBatch], object],
    checkpoint: str,
    settings: Settings = DEFAULTS,
    output_mode: str = "append",
) -> StreamJob:
    """Start a query that calls ``write_batch`` for each micro-batch not yet committed to ``table``.

    ``write_batch`` must commit the batch to ``table`` as its final step.
    """
    spark = stream.sparkSession

    def write_if_uncommitted(rows: DataFrame, batch_id: int) -> None:
        batch = StreamBatch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if table.holds(batch):
            # A replayed batch must still be evaluated to update the state store.
            rows.write.format("noop").mode("overwrite").save()
        else:
            write_batch(rows, batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        write_if_uncommitted
    )
    if settings.once:
        writer = writer.trigger(availableNow=True)
    else:
        interval_ms = settings.trigger_interval // timedelta(milliseconds=1)
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    # A query copies the session configuration on start, so the defaults can be unset afterwards.
    with session_defaults(spark, _stream_defaults(spark)):
        return StreamJob(writer.start(checkpointLocation=checkpoint))


def append_stream(
    stream: DataFrame, table: Table, checkpoint: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Start a query that appends each of the stream's rows to ``table`` exactly once."""
    return write_batches(
        stream, table, partial(append_batch, table), checkpoint, settings
    )


def append_batch(table: Table, rows: DataFrame, batch: StreamBatch) -> None:
    """Append a micro-batch. Empty batches are skipped unless the table does not exist yet."""
    staged = table.stage(rows, cluster=False)
    if not table.exists() or staged.row_count:
        table.append(staged, batch=batch)
    else:
        table.discard(staged)


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    # Each shuffle partition has a state store to commit per batch; partitions are never coalesced.
    defaults = _STREAM_DEFAULTS | {SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
    return defaults | _LOCAL_MODE_DEFAULTS if is_local_mode(spark) else defaults
