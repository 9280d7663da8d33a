"""Read and write the landing folder: immutable JSON Lines files, nested at any depth."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    when,
)

from clippulse.functions.json_lines import (
    STRICT_JSON_OPTIONS,
    may_be_reformatted,
    quote_numbers,
    with_parsed_json,
    written_integer,
    written_text,
)
from clippulse.operators.joins import fits_broadcast, join_many_to_one
from clippulse.operators.line_checks import (
    find_first_malformed_lines,
    extract_record_values,
)
from clippulse.schemas import POST_FIELDS
from clippulse.support.folder import Folder
from clippulse.support.scratch import materialize

# Write explicit nulls and microsecond timestamps so that rows round-trip unchanged.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Sorts the lines of a micro-batch by file name and position in the file; see ``with_line_order``.
LINE_ORDER = ("file", "split_start", "line_index")

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS split_start",
)


class MalformedFileError(ValueError):
    """Raised when a strict read finds a line that is neither blank nor exactly one JSON object."""


def write_records(records: DataFrame, folder: str, mode: str = "error") -> None:
    """Write rows as UTF-8 JSON Lines, one object per row, including null fields."""
    records.write.options(**JSON_WRITE_OPTIONS).json(folder, mode=mode)


def refuse(faults: DataFrame) -> None:
    """Raise ``MalformedFileError`` if the ``find_first_malformed_lines`` result has any rows."""
    if malformed_line := faults.orderBy("file_id").first():
        raise MalformedFileError(
            f"line {malformed_line.line_no} of {malformed_line.file_id} is malformed"
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines with an inferred schema, skipping blank lines; see ``MalformedFileError``."""
    refuse(find_first_malformed_lines(read_lines(spark, folder)))
    reader = spark.read.options(**STRICT_JSON_OPTIONS, recursiveFileLookup=True)
    return reader.json(folder, mode="FAILFAST")


def read_values(
    spark: SparkSession, folder: str, on_faults: Callable[[DataFrame], None] = refuse
) -> DataFrame:
    """Like ``read_records``, but return one row per raw value; see ``extract_record_values``.

    ``on_faults`` receives the first malformed line of each invalid file. If it does not raise,
    those files are skipped.
    """
    lines = read_lines(spark, folder)
    malformed_lines = materialize(find_first_malformed_lines(lines))
    on_faults(malformed_lines)
    invalid_files = malformed_lines.select("file_id")
    invalid_files = (
        broadcast(invalid_files)
        if fits_broadcast(invalid_files, "file_id")
        else invalid_files
    )
    return extract_record_values(
        join_many_to_one(lines, invalid_files, ["file_id"], "left_anti")
    )


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read the folder's current files with the declared post schema; see ``parse_posts``."""
    return parse_posts(
        _drop_blank_lines(spark.read.options(**_TEXT_OPTIONS).text(folder))
    )


def read_landed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_posts``, but include each post's arrival time.

    ``landed_at`` comes from the record if the fetcher wrote it, else the file modification time.
    """
    lines = spark.read.options(**_TEXT_OPTIONS).text(folder)
    return _parse_landed_posts(lines, POST_FIELDS).select(*POST_FIELDS, "landed_at")


def stream_posts(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] = POST_FIELDS,
    max_batch_bytes: int = 0,
) -> DataFrame:
    """Stream new files from a folder and parse the requested post ``fields``.

    Each row also includes ``landed_at``, ``file`` and ``split_start``.
    """
    Folder(spark, folder).create()
    reader = spark.readStream.options(**_TEXT_OPTIONS)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return _parse_landed_posts(reader.text(folder), fields)


def with_line_order(batch: DataFrame) -> DataFrame:
    """Add ``line_index`` for ``LINE_ORDER`` to an unshuffled ``stream_posts`` micro-batch."""
    return batch.withColumn("line_index", monotonically_increasing_id())


def parse_posts(lines: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Replace the ``value`` column with the post fields parsed from it.

    A line that is not exactly one JSON object yields nulls. A non-string value in a text field
    becomes its JSON text, a ``ts`` that is not a 64-bit integer becomes null, and unknown fields
    are ignored. Spark's JSON source is not used because it accepts trailing garbage and explodes
    a top-level array into multiple rows.

    Quoting a line's numbers costs about as much as parsing it, so it is only used as a fallback
    when the initial parse fails or may have reformatted a value.
    """
    passthrough_columns = [name for name in lines.columns if name != "value"]
    plain, quoted = col("_plain"), col("_quoted")
    reformat_checks = (
        may_be_reformatted(plain[name]) for name in fields if name != "ts"
    )
    parsed = with_parsed_json(lines, col("value"), fields, "_plain", integers=["ts"])
    parsed = parsed.withColumn(
        "_in_doubt", reduce(or_, reformat_checks, plain.isNull())
    )
    needs_reparse = col("_in_doubt")
    parsed = with_parsed_json(
        parsed, when(needs_reparse, quote_numbers(col("value"))), fields, "_quoted"
    )
    decoders = {name: written_text for name in fields} | {"ts": written_integer}
    values = [
        when(needs_reparse, decoders[name](quoted[name]))
        .otherwise(plain[name])
        .alias(name)
        for name in fields
    ]
    return parsed.select(*values, *passthrough_columns)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's raw lines as ``file_id`` (the path), 1-based ``line_no`` and ``line``.

    Large files are still read in parallel: lines are numbered within each split, then offset by
    the line counts of the preceding splits.
    """
    text = spark.read.options(**_TEXT_OPTIONS).text(folder)
    lines = materialize(
        with_line_order(text.selectExpr("value AS line", *_FILE_METADATA_COLUMNS))
    )
    cumulative_window = Window.partitionBy("file").orderBy("split_start")
    split_offsets = (
        lines.groupBy("file", "split_start")
        .agg(count("*").alias("lines"), F.max("line_index").alias("last_index"))
        .withColumn("shift", F.sum("lines").over(cumulative_window) - col("last_index"))
    )
    return lines.join(split_offsets, ["file", "split_start"]).selectExpr(
        "file AS file_id", "line_index + shift AS line_no", "line"
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines. The prefix check skips the regex for most lines."""
    return lines.filter(col("value").startswith("{") | col("value").rlike(r"\S"))


def _parse_landed_posts(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    with_metadata = lines.selectExpr(
        "value",
        *_FILE_METADATA_COLUMNS,
        "_metadata.file_modification_time AS file_time",
    )
    posts = parse_posts(_drop_blank_lines(with_metadata), [*fields, "landed_at"])
    landed_at = coalesce(col("landed_at").try_cast("timestamp"), col("file_time"))
    return posts.withColumn("landed_at", landed_at).drop("file_time")
