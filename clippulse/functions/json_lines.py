"""Strict parsing of lines that should each hold exactly one JSON object."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    substr,
    when,
)

# Disable the non-standard JSON syntax that Spark's parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Marks content that this module adds to a line. Randomized per run so input cannot spoof it.
_SENTINEL = f"seal{uuid.uuid4().hex[:16]}"

# Captures the text before the next unquoted number, and that number if it is a complete value.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)

# Matches parsed values in which the parser may have reformatted a number.
_REFORMATTED_PATTERN = r'^(?:[{\[]|"?-?Infinity|-?0$|-?\d++[.eE][-+\deE]*+$)'


def with_parsed_json(
    df: DataFrame,
    line: Column,
    fields: Sequence[str] | None,
    output_col: str,
    integers: Sequence[str] = (),
) -> DataFrame:
    """Parse ``line`` into ``output_col``, which is null unless it is exactly one valid object.

    The result is a struct of ``fields``, or a map of all fields if ``fields`` is None. The parser
    stops after the first value, so the line is wrapped in an array between two sentinel objects
    and must parse as the only element between them. Values are read as strings, except that fields
    in ``integers`` are read as 64-bit integers; any other value there makes the result null.
    """
    object_type = "map<string, string>"
    if fields is not None:
        types = {
            field: "bigint" if field in integers else "string"
            for field in (*fields, _SENTINEL)
        }
        object_type = f"struct<{', '.join(f'`{field}`: {dtype}' for field, dtype in types.items())}>"
    sentinel_json = f'{{"{_SENTINEL}":""}}'
    parsed = from_json(
        concat(lit(f'{{"_items":[{sentinel_json},'), line, lit(f",{sentinel_json}]}}")),
        f"_items array<{object_type}>, {_SENTINEL} string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _SENTINEL},
    )
    has_sentinels = isnotnull(get("_items", 0)[_SENTINEL]) & isnotnull(
        get("_items", 2)[_SENTINEL]
    )
    # The generator blocks predicate pushdown, which would repeat the parse for each later filter.
    parsed_df = df.select("*", inline(array(parsed)))
    record = when(isnull(_SENTINEL) & has_sentinels, get("_items", 1))
    return parsed_df.select(*df.columns, record.alias(output_col))


def quote_numbers(line: Column) -> Column:
    """Convert every number to a sentinel-prefixed string without affecting JSON validity.

    The parser would otherwise normalize ``1.50`` to ``1.5`` and truncate long fractions, so
    distinct ids could collide.
    """
    return regexp_replace(line, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"')


def may_be_reformatted(value: Column) -> Column:
    """Return whether a value parsed without ``quote_numbers`` may differ from its source JSON."""
    return value.rlike(_REFORMATTED_PATTERN)


def written_text(value: Column) -> Column:
    """Restore a value parsed after ``quote_numbers``: a string's content, or else its JSON text."""
    unquoted = regexp_replace(value, f'^{_SENTINEL}(.*)|"{_SENTINEL}([^"]*)"', "$1$2")
    return when(value.contains(_SENTINEL), unquoted).otherwise(value)


def written_integer(value: Column) -> Column:
    """Extract a 64-bit integer literal from a value parsed after ``quote_numbers``, else null."""
    digits = substr(value, lit(len(_SENTINEL) + 1))
    return when(value.startswith(_SENTINEL), digits.try_cast("bigint"))


def tag_strings(line: Column) -> Column:
    """Prefix every JSON string, including keys, with a space without affecting validity.

    Values parsed as text lose their quotes, so the tag is needed to distinguish ``"7"`` from ``7``.
    The VARIANT type would also distinguish them, but it rejects objects with duplicate keys.
    Escaped backslashes and quotes are first rewritten as Unicode escapes, so every remaining quote
    is a delimiter and a space after a closing quote is insignificant whitespace.
    """
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        line = replace(line, lit(old), lit(new))
    return line


def get_tagged_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as text from a tagged line."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )


def extract_tagged_string(value: Column) -> Column:
    """Return the original string or key from a tagged line, or null for any other type."""
    return when(value.startswith(" "), substr(value, lit(2)))


def extract_tagged_integer(value: Column) -> Column:
    """Return a value from a tagged line as a bigint, or null unless it was a 64-bit integer."""
    return when(~value.startswith(" "), value.try_cast("bigint"))
