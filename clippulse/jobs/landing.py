"""Write fetched posts to the landing folder, validate landed lines and quarantine invalid ones."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clippulse.operators.line_checks import validate_lines, discover_schema
from clippulse.operators.sampling import sample_fixed
from clippulse.schemas import POST_FIELDS
from clippulse.settings import DEFAULTS, Settings
from clippulse.sources.landing import read_values, write_records
from clippulse.sources.table import Table
from clippulse.warehouse import Warehouse

log = logging.getLogger(__name__)

FETCH_SAMPLE_SIZE = 16


def land_posts(
    fetched_posts: DataFrame,
    folder: str,
    sample_folder: str,
    sample_size: int = FETCH_SAMPLE_SIZE,
    seed: int = DEFAULTS.seed,
    mode: str = "error",
) -> None:
    """Write each row's post fields as JSON Lines, plus a uniform sample to ``sample_folder``.

    ``mode`` is the Spark save mode; ``"overwrite"`` replaces the contents of both folders.
    """
    posts = fetched_posts.select(*POST_FIELDS)
    write_records(posts, folder, mode)
    write_records(
        sample_fixed(posts, sample_size, seed).drop("slot"), sample_folder, mode
    )


def land_fetched_batch(
    warehouse: Warehouse,
    fetched_posts: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
) -> None:
    """Write a batch of posts to a new landing subfolder whose name sorts chronologically."""
    batch_id = f"{now.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{warehouse.landing}/{batch_id}"
    land_posts(
        fetched_posts,
        folder,
        f"{warehouse.root}/fetch_samples/{batch_id}",
        seed=settings.seed,
    )
    log.info("landing: added %s", folder)


def quarantine(warehouse: Warehouse, lines: DataFrame) -> dict[str, int]:
    """Validate and store all lines, and return counts by status; see ``validate_lines``.

    Results go to one table partitioned by status, so each line is parsed and written once, and
    valid and invalid lines are replaced atomically. Valid lines are stored as typed posts, and all
    others as raw text.
    """
    is_valid = col("status") == "ok"
    post_columns = {
        name: when(is_valid, col(name)) for name in POST_FIELDS if name != "post_id"
    }
    validated = validate_lines(lines).withColumns(
        {**post_columns, "line": when(~is_valid, col("line"))}
    )
    table = _checked_lines_table(warehouse)
    stored = table.overwrite(table.stage(validated, cluster=False)).read()
    counts = dict(sorted(stored.groupBy("status").count().collect()))
    log.info("landing lines by status: %s", counts)
    return counts


def valid_posts(warehouse: Warehouse) -> DataFrame:
    """Read the posts that passed the latest validation run."""
    return (
        _checked_lines_table(warehouse)
        .read()
        .filter("status = 'ok'")
        .select(*POST_FIELDS)
    )


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the latest run's invalid lines, with location and status, for repair and reingestion."""
    invalid_lines = (
        _checked_lines_table(warehouse).read().filter("status NOT IN ('ok', 'blank')")
    )
    return invalid_lines.select("file_id", "line_no", "status", "line")


def read_line_statuses(warehouse: Warehouse) -> DataFrame:
    """Read each line's status from the latest validation run, with its post id if parseable."""
    return (
        _checked_lines_table(warehouse)
        .read()
        .select("file_id", "line_no", "status", "post_id")
    )


def discover_fields(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """List fields in valid files; write the others' first invalid lines to ``rejected_files``."""
    inventory = discover_schema(lines)
    _report_rejected(warehouse, inventory.rejected)
    return inventory.fields


def load_values(warehouse: Warehouse) -> DataFrame:
    """Load all values from valid landing files; write the others' errors to ``rejected_files``."""
    return read_values(
        warehouse.spark, warehouse.landing, partial(_report_rejected, warehouse)
    )


def _report_rejected(warehouse: Warehouse, rejected: DataFrame) -> None:
    table = warehouse.table("rejected_files")
    count = table.overwrite(rejected).row_count
    log.info("landing: %d files were rejected; see %s", count, table.published_folder())


def _checked_lines_table(warehouse: Warehouse) -> Table:
    return warehouse.table("checked_lines", "status string")
