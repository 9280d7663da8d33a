"""Flatten arbitrarily nested JSON objects into leaf values without a predefined schema."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_leaf_values(line: Column | str) -> Column:
    """Extract ``post_id`` and all ``leaves``, as ``path, value`` pairs, from a valid JSON object.

    Leaves are strings, booleans and numbers in their original notation. Paths are dot-separated
    field names and array indices. Parsing uses a Python UDF because Spark's built-in functions
    would need one pass per nesting level.
    """
    return_type = "post_id string, leaves array<struct<path: string, value: string>>"
    return arrow_udf(_flatten, return_type)(make_valid_utf8(line))


def _flatten(lines: pa.Array) -> pa.Array:
    leaves_type = pa.list_(pa.struct({"path": pa.string(), "value": pa.string()}))
    records = [
        (dict(leaves).get(b"post_id"), leaves)
        for leaves in map(_parse_leaves, lines.to_pylist())
    ]
    return pa.array(records, pa.struct({"post_id": pa.string(), "leaves": leaves_type}))


def _parse_leaves(line: str) -> list[tuple[bytes, bytes]]:
    leaves = []
    stack = list(json.loads(line, parse_int=str, parse_float=str).items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict | list):
            children = value.items() if isinstance(value, dict) else enumerate(value)
            stack += [(f"{path}.{name}", child) for name, child in children]
        elif value is not None:
            text = json.dumps(value) if isinstance(value, bool) else value
            # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
            leaves.append(
                (path.encode(errors="replace"), text.encode(errors="replace"))
            )
    return leaves
