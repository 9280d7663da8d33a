"""A fixed-size, single-hash Bloom filter for skipping strings that cannot match a later join."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32, lower, translate

_NUM_SLOTS = 2**22


def hash_slot(text: Column | str) -> Column:
    """Hash a string to a filter slot, ignoring case. Both lowercase sigma forms hash the same."""
    return (
        (crc32(translate(lower(text), "ς", "σ")) % _NUM_SLOTS).cast("int").alias("slot")
    )


class HashFilter:
    """Accepts every string whose ``slot`` is in ``rows``. False positives rise as slots fill up."""

    def __init__(self, rows: DataFrame) -> None:
        slot_mask = np.zeros(_NUM_SLOTS, bool)
        slot_mask[
            rows.select("slot").dropna().distinct().toArrow()["slot"].to_numpy()
        ] = True
        self._bits = np.packbits(slot_mask, bitorder="little")

    def __bool__(self) -> bool:
        return bool(self._bits.any())

    def passing(self, strings: list[str]) -> list[int]:
        """Return the indices of strings that pass the filter. Strings must not contain newlines."""
        return (
            np.flatnonzero(self._flags("\n".join(strings))).tolist() if strings else []
        )

    def passes(self, strings: pa.Array) -> np.ndarray:
        """Like ``passing``, but return a boolean mask. Each distinct string is tested only once."""
        encoded = strings.dictionary_encode()
        distinct = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        return self._flags(pc.binary_join(distinct, "\n")[0].as_py())[
            encoded.indices.to_numpy()
        ]

    def _flags(self, lines: str) -> np.ndarray:
        normalized = lines.lower().replace("ς", "σ").encode().split(b"\n")
        slots = (
            np.fromiter(map(zlib.crc32, normalized), np.int64, len(normalized))
            % _NUM_SLOTS
        )
        return (self._bits[slots >> 3] >> (slots & 7) & 1).astype(bool)
