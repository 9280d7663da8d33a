"""Bronze layer: raw ingested posts, partitioned by ingest date and source."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from clippulse.functions.clock import get_ingest_dates, utc_date
from clippulse.operators.joins import (
    MAX_BROADCAST_BYTES,
    estimate_hash_entry_bytes,
    fits_broadcast,
    join_many_to_one,
    join_salted,
)
from clippulse.operators.membership import drop_seen_from_batch
from clippulse.operators.picking import ROW_NUMBER, numbered, picked
from clippulse.operators.ranking import first_per_key
from clippulse.operators.sampling import sample_per_key
from clippulse.schemas import POST_FIELDS
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.landing import read_posts
from clippulse.sources.samples import SampleStore
from clippulse.sources.table import ConcurrentWriteError, StreamBatch, Table, TableWrite
from clippulse.support.scratch import materialize
from clippulse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Compaction keeps the earliest duplicate of a post; the remaining columns break ties, ascending.
_DEDUP_ORDER = ("ingest_date", "ts", "video_id", "author_id", "text", "lang", "source")

# Commit metadata key that identifies the latest run's sample.
_SAMPLE = "sample"

# Maximum number of append attempts on concurrent write conflicts, including the first.
_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class IngestReport:
    """Row counts for one ingest run."""

    rows_read: int
    rows_appended: int


def ingest(
    warehouse: Warehouse, day: date, settings: Settings = DEFAULTS
) -> IngestReport:
    """Ingest the whole landing folder. Use ``streaming.bronze`` to read each file only once."""
    return ingest_posts(
        warehouse, read_posts(warehouse.spark, warehouse.landing), day, settings
    )


def ingest_posts(
    warehouse: Warehouse,
    posts_df: DataFrame,
    day: date,
    settings: Settings = DEFAULTS,
    batch: StreamBatch | None = None,
) -> IngestReport:
    """Store a sample of the posts and append those not in bronze within the lookback window.

    The append is atomic and the sample is published only after it commits, so a failed run is safe
    to retry. If a concurrent run commits first, the result is as if this run had started after it.
    """
    store = get_sample_store(warehouse, settings)
    marks = {}
    # The previous run may have stopped after its append but before publishing its sample.
    if previous_sample := warehouse.bronze.mark(_SAMPLE):
        store.publish(previous_sample)
    id_bytes = zeroifnull(
        F.sum(when(isnotnull("post_id"), estimate_hash_entry_bytes("post_id")))
    )
    observation = Observation()
    observed_df = posts_df.observe(
        observation, count("*").alias("rows"), id_bytes.alias("id_bytes")
    )
    with numbered(observed_df) as numbered_df:
        metrics = observation.get
        if settings.sample_size:
            incoming_df = add_ingest_metadata(
                numbered_df, day, settings.source, carry=[ROW_NUMBER]
            )
            keys_df = incoming_df.select(store.key, ROW_NUMBER)
            sample_keys_df = sample_per_key(
                keys_df, store.key, settings.sample_size, settings.seed
            )
            with picked(incoming_df, sample_keys_df) as sample_df:
                marks[_SAMPLE] = store.stage(sample_df, ["ingest_date"])
        append_result = append_new_posts(
            warehouse.bronze,
            numbered_df,
            day,
            settings,
            batch,
            marks,
            metrics["id_bytes"],
        )
        if marks:
            store.publish(marks[_SAMPLE])
        report = IngestReport(metrics["rows"], append_result.row_count)
    log.info(
        "bronze: appended %d of %d landed rows", report.rows_appended, report.rows_read
    )
    return report


def append_new_posts(
    bronze: Table,
    incoming_df: DataFrame,
    day: date,
    settings: Settings = DEFAULTS,
    batch: StreamBatch | None = None,
    marks: Mapping[str, str] | None = None,
    id_bytes: int | None = None,
) -> TableWrite:
    """Append the ``numbered`` posts not in bronze within the lookback window, with ingest metadata.

    After a concurrent append, the retry deduplicates the new posts against only the appended rows.
    After a concurrent overwrite, it deduplicates all incoming posts against bronze again.
    ``id_bytes`` is the sum of ``estimate_hash_entry_bytes`` over the non-null ids, if known.
    """

    def drop_seen(
        existing_df: DataFrame, posts_df: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        recent_df = read_recent_posts(existing_df, day, settings.lookback_days)
        ids_df = posts_df.select("post_id", ROW_NUMBER)
        new_ids_df = drop_seen_from_batch(
            ids_df, recent_df, "post_id", key_bytes=id_bytes, keep_nulls=False
        )
        return picked(incoming_df, new_ids_df, also=isnull("post_id"), keep_number=True)

    version, unseen_df = 0, incoming_df
    with ExitStack() as stack:
        for _ in range(_MAX_ATTEMPTS):
            prev_version, version = version, bronze.version()
            if (
                prev_version
                and (appended_df := bronze.appended_since(prev_version)) is not None
            ):
                unseen_df = stack.enter_context(drop_seen(appended_df, unseen_df))
            elif bronze.exists():
                unseen_df = stack.enter_context(drop_seen(bronze.read(), incoming_df))
            staged = _stage_posts(bronze, unseen_df, day, settings.source)
            try:
                return bronze.append(
                    staged, batch=batch, marks=marks, if_version=version
                )
            except ConcurrentWriteError:
                log.warning("bronze: another job wrote first")
    raise ConcurrentWriteError(bronze.path)


def _stage_posts(
    bronze: Table, posts_df: DataFrame, day: date, source: str
) -> TableWrite:
    """Stage posts, counting rows during the write to avoid rereading the files."""
    observation = Observation()
    observed_df = posts_df.observe(observation, count("*").alias("rows"))
    # Add the partition columns last: the writer sorts by them unless it can tell they are constant.
    staged = bronze.stage(add_ingest_metadata(observed_df, day, source), cluster=False)
    staged.row_count = observation.get["rows"]
    return staged


def get_sample_store(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> SampleStore:
    """Return the store for ingest samples, which use the bronze schema."""
    key = settings.sample_key
    num_buckets = settings.sample_buckets
    return SampleStore(warehouse.spark, warehouse.samples, key, num_buckets)


def add_ingest_metadata(
    posts_df: DataFrame,
    day: date,
    source: str = DEFAULTS.source,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select the post fields and ``carry`` columns, and add ``ingest_date`` and ``source``."""
    metadata_cols = {"ingest_date": lit(day), "source": lit(source)}
    return posts_df.select(*POST_FIELDS, *carry).withColumns(metadata_cols)


def read_recent_posts(
    bronze_df: DataFrame, day: date, lookback_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Return rows ingested on or after ``day - lookback_days``, pruning older partitions."""
    return bronze_df.filter(
        col("ingest_date") >= lit(day - timedelta(days=lookback_days))
    )


def compact(bronze: Table) -> int:
    """Deduplicate bronze by post id and return the number of rows removed.

    Rows with a null id are all kept. Readers see the old table until the overwrite commits. Stop
    ingestion first: a concurrent append makes this job fail with ``ConcurrentWriteError``.
    """
    version = bronze.version()
    bronze_df = bronze.read()
    deduped_df = first_per_key(
        bronze_df.filter("post_id IS NOT NULL"), ["post_id"], _DEDUP_ORDER
    )
    compacted_df = deduped_df.unionByName(bronze_df.filter("post_id IS NULL"))
    rows_removed = (
        bronze_df.count() - bronze.overwrite(compacted_df, if_version=version).row_count
    )
    log.info("bronze: compaction removed %d rows", rows_removed)
    return rows_removed


def rebuild(
    warehouse: Warehouse, landed_df: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Overwrite bronze by replaying daily ingest runs over ``landed_df``."""
    bronze = warehouse.bronze
    result = bronze.overwrite(
        replay_daily_runs(landed_df, settings), if_version=bronze.version()
    )
    log.info("bronze: rebuilt with %d rows", result.row_count)


def replay_daily_runs(
    landed_df: DataFrame,
    settings: Settings = DEFAULTS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the bronze rows that one ingest run per landing date would have stored.

    Whether a post is stored depends only on its landing dates, so all runs are computed together
    by iterating over each post's distinct dates, of which there is at most one per calendar day.
    """
    posts_df = landed_df.select(
        *POST_FIELDS,
        utc_date("landed_at").alias("ingest_date"),
        lit(settings.source).alias("source"),
    )
    skipped_dates = array_except(
        "days", get_ingest_dates("days", settings.lookback_days)
    )
    duplicates_df = materialize(
        posts_df.filter("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(collect_set("ingest_date").alias("days"))
        .filter("size(days) > 1")
        .select("post_id", explode(skipped_dates).alias("ingest_date"))
    )
    if fits_broadcast(duplicates_df, "post_id", max_broadcast_bytes):
        return join_many_to_one(
            posts_df, broadcast(duplicates_df), duplicates_df.columns, "left_anti"
        )
    return join_salted(posts_df, duplicates_df, duplicates_df.columns, "left_anti")
