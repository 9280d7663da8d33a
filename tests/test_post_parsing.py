"""Tests for when JSON numbers need quoting. All lines are synthetic and some are malformed."""

import json

from pyspark.sql.functions import col, raise_error

from clippulse.functions.json_lines import (
    quote_numbers,
    with_parsed_json,
    written_integer,
    written_text,
)
from clippulse.sources import landing
from tests.helpers import T0_MILLIS, assert_rows, land, post, to_sorted_rows

NUMBERS = [
    "0",
    "-0",
    "7",
    "-7",
    "007",
    "1.50",
    "-0.0",
    "1e2",
    "1E-7",
    "1e999",
    "-1e999",
    "1e-999",
]
LONG_NUMBERS = [str(2**63 - 1), str(2**63), str(-(2**63)), "0." + "123" * 9, "9" * 1200]
OTHER_LITERALS = [
    "null",
    "true",
    "NaN",
    "[]",
    "[1.50]",
    '{"a": -0}',
    '""',
    '"7"',
    '"1.50"',
    '"[x"',
    "1.",
]


def test_typical_lines_are_parsed_without_quoting_numbers(warehouse, monkeypatch):
    monkeypatch.setattr(
        landing, "quote_numbers", lambda line: raise_error(line).cast("string")
    )
    typical_post = post(
        "123", video="007", text="2.50 for this", landed_at="2024-01-01T00:00:00Z"
    )
    land(warehouse.landing, [typical_post, json.dumps({"post_id": 45, "rating": 1.5})])
    expected = [
        ("123", "007", "u", "2.50 for this", "en", T0_MILLIS),
        ("45", *[None] * 5),
    ]
    assert_rows(warehouse.landed_posts().drop("landed_at"), expected)


def test_parse_posts_matches_parsing_with_all_numbers_quoted(frame):
    values = NUMBERS + LONG_NUMBERS + OTHER_LITERALS
    templates = (
        '{"post_id":%s,"ts":%s}',
        '{"ts":%s,"ts":%s}',
        '{"other":%s,"post_id":%s}',
    )
    lines = [
        template % (a, b) for template in templates for a in values for b in values
    ]
    lines_df = frame(
        "value string, line string", [(line, line) for line in lines + values]
    )
    quoted_df = with_parsed_json(
        lines_df, quote_numbers(col("value")), ["post_id", "ts"], "post"
    )
    fields = written_text(col("post.post_id")), written_integer(col("post.ts"))
    expected = to_sorted_rows(quoted_df.select(*fields, "line"))
    assert_rows(landing.parse_posts(lines_df, ["post_id", "ts"]), expected)
