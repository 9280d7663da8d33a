"""Validation and schema discovery for a feed's raw lines: ``file_id, line_no, line``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    col,
    count,
    inline,
    inline_outer,
    isnull,
    lit,
    map_entries,
    map_keys,
    size,
    when,
)

from clippulse.functions.json_lines import (
    tag_strings,
    extract_tagged_integer,
    get_tagged_type,
    extract_tagged_string,
    with_parsed_json,
)
from clippulse.operators.joins import join_many_to_one
from clippulse.operators.json_values import extract_leaf_values
from clippulse.operators.ranking import first_per_key
from clippulse.schemas import POST_FIELDS, POST_TEXT_FIELDS
from clippulse.support.scratch import materialize


@dataclass(frozen=True)
class FeedInventory:
    """Schema discovery result: field statistics for valid files, and the rejected files.

    ``fields`` has ``field_name, kind, records, files``. ``rejected`` has ``file_id`` and the
    ``line_no`` and ``line`` of each file's first malformed line.
    """

    fields: DataFrame
    rejected: DataFrame


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's validation ``status`` and its correctly typed post fields.

    The status is the first match among ``blank``, ``malformed`` (not exactly one JSON object),
    ``wrong_type``, ``no_post_id``, ``no_ts`` and ``ok``. Unknown fields are allowed.
    """
    tagged_names = [f" {name}" for name in POST_FIELDS]
    parsed_df = with_parsed_json(
        lines_df, tag_strings(col("line")), tagged_names, "record"
    )
    raw_fields = {name: col("record")[f" {name}"] for name in POST_FIELDS}
    typed_fields = {
        name: extract_tagged_string(raw_fields[name]) for name in POST_TEXT_FIELDS
    }
    typed_fields["ts"] = extract_tagged_integer(raw_fields["ts"])
    has_wrong_type = reduce(
        or_, (raw_fields[name].isNotNull() & isnull(name) for name in POST_FIELDS)
    )
    status = (
        when(_is_blank(), "blank")
        .when(isnull("record"), "malformed")
        .when(has_wrong_type, "wrong_type")
        .when(isnull("post_id"), "no_post_id")
        .when(isnull("ts"), "no_ts")
        .otherwise("ok")
    )
    return parsed_df.withColumns(typed_fields).select(
        "file_id", "line_no", "line", status.alias("status"), *POST_FIELDS
    )


def discover_schema(lines_df: DataFrame) -> FeedInventory:
    """Infer the top-level fields and their value types without a declared schema.

    An entire file is rejected if any line is neither blank nor exactly one JSON object. Each line
    is parsed once, and only per-file statistics are materialized to identify the rejected files.
    """
    file_stats_df = materialize(_aggregate_file_stats(lines_df))
    malformed_df = file_stats_df.selectExpr(
        "file_id", "line_no", "bad_line AS line"
    ).filter("line IS NOT NULL")
    rejected_df = first_per_key(malformed_df, ["file_id"], ["line_no"])
    fields_df = (
        join_many_to_one(file_stats_df, rejected_df, ["file_id"], "left_anti")
        .filter("field_name IS NOT NULL")
        .groupBy("field_name", "kind")
        .agg(F.sum("records").alias("records"), count("*").alias("files"))
    )
    return FeedInventory(fields_df, rejected_df)


def find_first_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id, line_no, line`` for the first malformed line in each file.

    A line is malformed if it is neither blank nor exactly one JSON object.
    """
    parsed_df = with_parsed_json(
        lines_df.filter(~_is_blank()), col("line"), None, "record"
    )
    malformed_df = parsed_df.filter("record IS NULL").select(
        "file_id", "line_no", "line"
    )
    return first_per_key(malformed_df, ["file_id"], ["line_no"])


def extract_record_values(lines_df: DataFrame) -> DataFrame:
    """Flatten well-formed lines to ``file_id, post_id, path, value``; see ``extract_leaf_values``."""
    records_df = lines_df.filter(~_is_blank()).select(
        "file_id", inline(array(extract_leaf_values("line")))
    )
    return records_df.select("file_id", "post_id", inline("leaves"))


def _aggregate_file_stats(lines_df: DataFrame) -> DataFrame:
    """Return the count and first line number of each field/type pair and ``bad_line`` per file."""
    non_blank_df = lines_df.filter(~_is_blank())
    parsed_df = with_parsed_json(non_blank_df, tag_strings(col("line")), None, "record")
    fields_df = parsed_df.select(
        "file_id",
        "line_no",
        when(isnull("record"), col("line")).alias("bad_line"),
        inline_outer(_deduplicate_fields(col("record"))),
    )
    return (
        fields_df.groupBy(
            "file_id", "bad_line", "key", get_tagged_type(col("value")).alias("kind")
        )
        .agg(count("*").alias("records"), F.min("line_no").alias("line_no"))
        .withColumn("field_name", extract_tagged_string(col("key")))
        .drop("key")
    )


def _deduplicate_fields(record: Column) -> Column:
    """Return a parsed object's entries, keeping only the last occurrence of each key."""
    keys = map_keys(record)
    entries = map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _is_blank() -> Column:
    return btrim("line", lit(" \t")) == ""
