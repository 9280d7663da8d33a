"""Helpers to read session configuration and apply defaults without overriding user settings."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_conf_lock = threading.RLock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot choose.

    This is the shuffle partition count, or the core count if that is unset in local mode.
    """
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any keys that are not set on the session."""
    with _conf_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
