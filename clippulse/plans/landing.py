"""Plans for writing, reading and validating landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from clippulse.jobs.landing import (
    discover_fields,
    land_posts,
    read_line_statuses,
    load_values,
    quarantine,
)
from clippulse.plans.inputs import restore_landing_files
from clippulse.plans.sql_parts import LINE_RECORDS
from clippulse.sources.archive import load
from clippulse.sources.landing import read_lines, read_posts
from clippulse.warehouse import Warehouse


def land_fetched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posts to the landing folder as JSON Lines, save a sample, and read them all back."""
    warehouse = Warehouse.scratch(spark)
    posts = load(spark, data_dir, "posts")
    land_posts(posts, warehouse.landing, warehouse.samples, mode="overwrite")
    return read_posts(spark, warehouse.landing)


LAND_FETCHED_POSTS_SQL = (
    "SELECT post_id, video_id, author_id, text, lang, ts FROM posts"
)


def landing_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the feed's field names and value types, excluding malformed files."""
    warehouse = restore_landing_files(spark, data_dir)
    return discover_fields(warehouse, read_lines(spark, warehouse.landing))


LANDING_SCHEMA_DISCOVERY_SQL = f"""
WITH filled AS (SELECT * FROM ({LINE_RECORDS}) WHERE trim(line, ' ' || chr(9)) != ''),
fields AS (
    SELECT file_id, record, unnest(list_distinct(json_keys(record))) AS field_name FROM filled
    WHERE file_id NOT IN (SELECT file_id FROM filled WHERE record IS NULL))
SELECT field_name,
       CASE json_type(record, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           ELSE lower(json_type(record, '/' || field_name)) END AS kind,
       count(*) AS records, count(DISTINCT file_id) AS files
FROM fields GROUP BY ALL
"""


def landing_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed landing files into JSON paths and values, without a declared schema."""
    values = load_values(restore_landing_files(spark, data_dir))
    file_id = regexp_extract("file_id", r"file_id=(-?\d+)/[^/]+$", 1)
    return values.withColumn("file_id", file_id.cast("bigint"))


# DuckDB reformats decimals, so results match only if the input writes them in their shortest form.
LANDING_STRICT_LOAD_SQL = f"""
WITH RECURSIVE filled AS (SELECT * FROM ({LINE_RECORDS}) WHERE trim(line, ' ' || chr(9)) != ''),
nodes (file_id, line_no, path, node) AS (
    SELECT file_id, line_no, NULL::VARCHAR, record::JSON FROM filled
    WHERE file_id NOT IN (SELECT file_id FROM filled WHERE record IS NULL)
    UNION ALL
    SELECT file_id, line_no, concat_ws('.', path, name), json_extract(node, '/' || name)
    FROM (SELECT *, unnest(if(json_type(node) = 'ARRAY',
                              range(json_array_length(node)::BIGINT)::VARCHAR[],
                              list_distinct(json_keys(node)))) AS name FROM nodes)),
leaves AS (
    SELECT *, node ->> '$' AS value FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL'))
SELECT file_id,
       max(value) FILTER (path = 'post_id') OVER (PARTITION BY file_id, line_no) AS post_id,
       path, value
FROM leaves
"""


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid posts, quarantine invalid lines, and return the status of every line."""
    warehouse = Warehouse.scratch(spark)
    quarantine(warehouse, load(spark, data_dir, "landing_lines"))
    return read_line_statuses(warehouse)


LANDING_QUARANTINE_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN record IS NULL THEN 'malformed'
            WHEN len(list_filter(
                     json_type(record, ['post_id', 'video_id', 'author_id', 'text', 'lang']),
                     lambda kind: kind NOT IN ('VARCHAR', 'NULL'))) > 0
              OR json_type(record, 'ts') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'wrong_type'
            WHEN (record ->> 'post_id') IS NULL THEN 'no_post_id'
            WHEN (record ->> 'ts') IS NULL THEN 'no_ts'
            ELSE 'ok' END AS status,
       CASE WHEN json_type(record, 'post_id') = 'VARCHAR' THEN record ->> 'post_id' END AS post_id
FROM ({LINE_RECORDS})
"""
