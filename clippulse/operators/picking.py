"""Late materialization: select rows by a few columns to avoid shuffling wide ones such as text.

Rows are stored with a unique row number. A sample or join then runs on just the keys and row
numbers, and its result becomes a bitmap that filters a scan of the stored rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    count,
    expr,
    get,
    monotonically_increasing_id,
    when,
)

from clippulse.operators.joins import MAX_BROADCAST_BYTES
from clippulse.support.scratch import spilled

ROW_NUMBER = "_row_number"

# Number of 64-bit words in the bitmask for each block of consecutive rows.
_WORDS_PER_BLOCK = 16

# Estimated size of one block in a broadcast hash table.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 72


def numbered(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, adding a ``ROW_NUMBER`` stable across scans."""
    return spilled(rows.withColumn(ROW_NUMBER, monotonically_increasing_id()))


@contextmanager
def picked(
    rows: DataFrame,
    chosen: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    *,
    also: Column | None = None,
    keep_number: bool = False,
) -> Iterator[DataFrame]:
    """Yield the ``numbered`` rows whose row number is in ``chosen``, for use in a ``with`` block.

    Rows matching the ``also`` predicate are selected in the same scan, even if not in ``chosen``.
    The row number is dropped unless ``keep_number`` is set, which allows further selection.
    The default broadcast limit fits the bitmasks of about 340 million rows. Larger inputs fall back
    to a shuffle hash join.
    """
    block_index = expr(f"{ROW_NUMBER} div {64 * _WORDS_PER_BLOCK}").alias("_block")
    word_index = expr(f"int({ROW_NUMBER} div 64 % {_WORDS_PER_BLOCK})")
    row_bit = expr(f"shiftleft(1L, int({ROW_NUMBER} % 64))")
    mask = array(
        *(
            bit_or(when(word_index == i, row_bit).otherwise(0))
            for i in range(_WORDS_PER_BLOCK)
        )
    )
    is_selected = get("_mask", word_index).bitwiseAND(row_bit) != 0
    how, predicate = (
        ("inner", is_selected) if also is None else ("left", is_selected | also)
    )
    blocks_df = chosen.groupBy(block_index).agg(mask.alias("_mask"))
    observation = Observation()
    with spilled(
        blocks_df.observe(observation, count("*").alias("blocks"))
    ) as masks_df:
        can_broadcast = observation.get["blocks"] * _BLOCK_BYTES <= max_broadcast_bytes
        selected_df = (
            rows.select("*", block_index)
            .join(
                broadcast(masks_df) if can_broadcast else masks_df.hint("shuffle_hash"),
                "_block",
                how,
            )
            .filter(predicate)
            .drop("_block", "_mask")
        )
        yield selected_df if keep_number else selected_df.drop(ROW_NUMBER)
