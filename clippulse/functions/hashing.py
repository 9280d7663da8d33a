"""Sampling and data splits based on id hashes, deterministic across runs and engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5


def hash_priority(id_col: str, seed: int) -> Column:
    """Return a pseudo-random sort key: the hexadecimal MD5 of ``"<seed>:<id>"``."""
    return md5(concat(lit(f"{seed}:"), col(id_col).cast("string")))


def is_held_out(id_col: str = "video_id") -> Column:
    """Return whether an id is in the 25% holdout set."""
    return _first_hash_digit(id_col) < 4


def assign_fold(id_col: str = "video_id", folds: int = 4) -> Column:
    """Assign an id to a zero-based cross-validation fold, uniformly if ``folds`` divides 16."""
    return _first_hash_digit(id_col) % folds


def _first_hash_digit(id_col: str) -> Column:
    return conv(md5(id_col).substr(1, 1), 16, 10).cast("int")
