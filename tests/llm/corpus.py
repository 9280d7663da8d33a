"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS = "doc_id bigint, text string"

# Covers null IDs, null, empty and whitespace-only texts, duplicate rows, and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (None, "a text without an id"),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (5, "one id"),
    (5, "two texts \x00 with 😂 and 漢字"),
]

# Names that the operators use for output and intermediate columns.
CLASHING_COLUMNS = (
    "key words word start window node root signature value kind score kept n_words hit_words "
    "item_ids pii_spans toxic_spans label priority ids rank host path evidence chunk class_id col"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdlmn")
    return " ".join(
        f"{rng.randrange(vocabulary):04d}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def normalized_words(text: str | None) -> list[str]:
    """Tokenize text the same way as the operators that ignore ASCII case and punctuation."""
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each name in ``CLASHING_COLUMNS``, plus one with a dot in its name."""
    return docs.withColumns({name: lit("extra") for name in [*CLASHING_COLUMNS, "a.b"]})


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with nested values as plain lists and dictionaries."""
    return df.toArrow().to_pylist()
