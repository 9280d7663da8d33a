"""Tests for reading and validating landing lines. The corrupted lines are synthetic."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest

from clippulse import schemas
from clippulse.jobs.landing import (
    discover_fields,
    land_posts,
    load_values,
    quarantine,
    read_quarantined_lines,
    valid_posts,
)
from clippulse.operators.line_checks import (
    validate_lines,
    find_first_malformed_lines,
    discover_schema,
)
from clippulse.sources.landing import (
    MalformedFileError,
    parse_posts,
    read_lines,
    read_posts,
    read_records,
    read_values,
)
from tests.helpers import assert_rows, configured, land, to_sorted_rows

LINES = "file_id bigint, line_no bigint, line string"
NULL_POST = (None,) * 6
JSON_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def parse_strict_json_object(line):
    """Parse a line with Python's json module, returning None unless it is a valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def expected_status(line):
    record = parse_strict_json_object(line)
    if record is None:
        return "malformed" if line.strip(" \t") else "blank"
    texts = [record.get(name) for name in schemas.POST_TEXT_FIELDS]
    ts = record.get("ts")
    if not all(isinstance(text, str | None) for text in texts) or not (
        ts is None or is_long(ts)
    ):
        return "wrong_type"
    return "no_post_id" if texts[0] is None else "no_ts" if ts is None else "ok"


@pytest.fixture(scope="module")
def mangled_lines():
    """Return edge-case lines and fuzzed variants with truncations, deletions or extra tokens."""
    seeds = [
        r'{"post_id": "p\"1\\", "ts": 12, "text": "a" b\n", "x": [1, {"ts": "no"}]}',
        '{"post_id": 1, "post_id": " p", "ts": "x", "ts": -9223372036854775808, "": null}',
        '{"post_id":"é","ts":9223372036854775808,"lang":true," ts":1e3,"n":1.0}',
        '{"ts": 5, "ts": null, "post_id": "", "Post_id": {}}',
    ]
    tokens = [*"{}[]\",:\\ \t'0-.e", "null", "NaN", "{}", "//", ""]
    rng = random.Random(1)
    lines = [
        *seeds,
        "",
        " \t",
        "\xa0",
        "{} {}",
        "{},{}",
        "{}]",
        "[{}]",
        '"{}"',
        "{'post_id': 'p'}",
    ]
    for _ in range(3000):
        line = rng.choice(seeds)
        start = rng.randrange(len(line) + 1)
        token = rng.choice(tokens)
        end = start + rng.choice([0, 1, 9, 99])
        lines.append(line[:start] + token + line[end:])
    return lines


@pytest.fixture
def one_line_files(frame, mangled_lines):
    return frame(LINES, [(n, 1, line) for n, line in enumerate(mangled_lines)])


def test_read_posts_applies_the_declared_schema(spark, tmp_path):
    cases = {
        '{"post_id": " A ", "ts": 1, "likes": 3, "Lang": "en"}': (
            " A ",
            None,
            None,
            None,
            None,
            1,
        ),
        '{"post_id": 7, "video_id": {"a": [true]}, "ts": "1"}': (
            "7",
            '{"a":[true]}',
            *NULL_POST[2:],
        ),
        '{"lang": "",\r"ts": 1.0}\r': (None, None, None, None, "", None),
        '{"post_id": "cut", "ts": 1': NULL_POST,
        '[{"post_id": "a"}, {"post_id": "b"}]': NULL_POST,
        '{"post_id": "a"} trailing': NULL_POST,
        "null": NULL_POST,
    }
    land(tmp_path, ["", " \t", "\r", *cases])
    assert_rows(read_posts(spark, str(tmp_path)), cases.values())


@pytest.mark.parametrize(
    "line",
    [
        '{"post_id":"a","ts":1},null],"x":[1',
        '{"post_id":"a","ts":1}],"_items":[{},{"post_id":"a","ts":1}',
        '{"post_id":"a","ts":1},{}]}',
        '{"post_id":"a",1.5:1}',
    ],
)
def test_json_injection_is_rejected_as_malformed(frame, line):
    assert_rows(parse_posts(frame("value string", [(line,)])), [NULL_POST])
    lines = frame(LINES, [(1, 1, line)])
    assert_rows(
        validate_lines(lines).select("status", "post_id"), [("malformed", None)]
    )
    discovered_schema = discover_schema(lines)
    assert discovered_schema.fields.isEmpty()
    assert_rows(discovered_schema.rejected, [(1, 1, line)])


def test_numbers_in_string_fields_keep_their_original_format(frame):
    literals = [
        "1.50",
        "1e3",
        "12345678901234567890.5",
        "-0",
        "1E+999",
        '{"a":[1.50,"2.50"]}',
    ]
    lines = [
        (f'{{"text": "\\" 1.0,", "post_id": {value} , "ts": -0}}',)
        for value in literals
    ]
    parsed_df = parse_posts(frame("value string", lines)).select(
        "post_id", "text", "ts"
    )
    assert_rows(parsed_df, [(value, '" 1.0,', 0) for value in literals])


def test_duplicate_keys_inside_ts_invalidate_only_that_field(frame):
    line = '{"post_id":"c","ts":{"a":1,"a":2}}'
    assert_rows(parse_posts(frame("value string", [(line,)])), [("c", *NULL_POST[1:])])
    lines = frame(LINES, [(1, 1, line)])
    assert_rows(
        validate_lines(lines).select("status", "post_id"), [("wrong_type", "c")]
    )
    assert_rows(
        discover_schema(lines).fields,
        [("post_id", "string", 1, 1), ("ts", "object", 1, 1)],
    )


def test_parsing_matches_python_on_fuzzed_lines(frame, mangled_lines):
    parsed_df = parse_posts(frame("n int, value string", enumerate(mangled_lines)))
    for n, post_id, ts in to_sorted_rows(parsed_df.select("n", "post_id", "ts")):
        record = parse_strict_json_object(mangled_lines[n]) or {}
        expected = record.get("post_id")
        assert (
            post_id if isinstance(expected, str | None) else json.loads(post_id)
        ) == expected
        assert ts == (record["ts"] if is_long(record.get("ts")) else None)


def test_validation_statuses_match_python_on_fuzzed_lines(
    one_line_files, mangled_lines
):
    expected = []
    for line in mangled_lines:
        post_id = (parse_strict_json_object(line) or {}).get("post_id")
        expected_id = post_id if isinstance(post_id, str) else None
        expected.append((line, expected_status(line), expected_id))
    assert len({status for _, status, _ in expected}) == 6
    assert_rows(
        validate_lines(one_line_files).select("line", "status", "post_id"), expected
    )


def test_schema_discovery_matches_python_on_fuzzed_lines(one_line_files, mangled_lines):
    records = [parse_strict_json_object(line) or {} for line in mangled_lines]
    counts = Counter(
        (name, JSON_TYPE_NAMES[type(value)])
        for r in records
        for name, value in r.items()
    )
    expected = [(*field, count, count) for field, count in counts.items()]
    assert_rows(discover_schema(one_line_files).fields, expected)


def test_malformed_line_detection_matches_python_on_fuzzed_lines(
    one_line_files, mangled_lines
):
    expected = [
        (line,) for line in mangled_lines if expected_status(line) == "malformed"
    ]
    assert_rows(find_first_malformed_lines(one_line_files).select("line"), expected)


def test_values_are_flattened_by_path_and_malformed_files_are_reported(
    spark, warehouse
):
    nested = (
        r'{"post_id": 1, "a": {"b": [1.50, null, {"c": true}, []]}, "post_id": " p\n"}'
    )
    land(warehouse.landing, [nested, " \t", '{"ts": 1e3, "tags": {}}', "{}"])
    expected = [
        (" p\n", "post_id", " p\n"),
        (" p\n", "a.b.0", "1.50"),
        (" p\n", "a.b.2.c", "true"),
        (None, "ts", "1e3"),
    ]
    assert_rows(read_values(spark, warehouse.landing).drop("file_id"), expected)

    land(warehouse.landing, [{"post_id": "lost with its file"}, "{} trailing"])
    loaded_df = load_values(warehouse)
    assert_rows(loaded_df.drop("file_id"), expected)
    assert_rows(
        warehouse.table("rejected_files").read().drop("file_id"), [(2, "{} trailing")]
    )
    for read in (read_values, read_records):
        with pytest.raises(MalformedFileError, match="line 2 of .*0001.json"):
            read(spark, f"{warehouse.landing}/0001.json")


def test_malformed_file_is_rejected_and_its_first_bad_line_is_reported(
    warehouse, frame
):
    lines = [(1, 1, '{"a": 1}'), (1, 2, ""), (1, 3, '{"a": 2}'), (2, 1, '{"b": 1}')]
    malformed = [(2, 10, "503"), (2, 9, "{")]
    assert_rows(
        discover_fields(warehouse, frame(LINES, lines + malformed)),
        [("a", "integer", 2, 1)],
    )
    assert_rows(warehouse.table("rejected_files").read(), [(2, 9, "{")])


def test_quarantine_stores_typed_valid_posts_and_raw_invalid_lines(warehouse, frame):
    lines = [
        (1, 1, '{"post_id": "p", "text": "\\"hi\\"", "ts": 5}'),
        (1, 2, " "),
        (1, 3, " {} "),
    ]
    counts = quarantine(warehouse, frame(LINES, lines))
    assert counts == {"blank": 1, "no_post_id": 1, "ok": 1}
    assert_rows(valid_posts(warehouse), [("p", None, None, '"hi"', None, 5)])
    assert_rows(read_quarantined_lines(warehouse), [(1, 3, "no_post_id", " {} ")])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    land(tmp_path, [str(n) for n in range(1, 2001)])
    land(tmp_path, ["1", "", "3"])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = to_sorted_rows(read_lines(spark, str(tmp_path)).drop("file_id"))
    assert len(rows) == 2003 and all(line in (str(n), "") for n, line in rows)


def test_read_records_infers_the_schema_and_fails_on_malformed_json(spark, tmp_path):
    land(tmp_path, [{"a": 1}, "", {"b": "x"}])
    assert_rows(read_records(spark, str(tmp_path)), [(1, None), (None, "x")])
    land(tmp_path, ["{'a': 1}"])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_records(spark, str(tmp_path)).collect()


def test_land_posts_overwrites_json_lines_and_sample_idempotently(tmp_path, frame):
    posts = frame(
        schemas.POST, [(f"p{n}", None, "", "한글 😂", "ko", n) for n in range(20)]
    )
    for _ in range(2):
        land_posts(
            posts, str(tmp_path / "landing"), str(tmp_path / "sample"), mode="overwrite"
        )

    def load_lines(folder):
        files = Path(tmp_path, folder).glob("*.json")
        return [line for file in files for line in file.read_text("utf-8").splitlines()]

    first_line = '{"post_id":"p0","video_id":null,"author_id":"","text":"한글 😂","lang":"ko","ts":0}'
    assert len(load_lines("landing")) == 20 and first_line in load_lines("landing")
    assert len(set(load_lines("sample"))) == 16 and set(load_lines("sample")) < set(
        load_lines("landing")
    )
