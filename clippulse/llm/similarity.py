"""Near-duplicate similarity settings and the pairwise comparisons a task runs within each tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from clippulse.llm.arrays import (
    binary_column,
    row_indices,
    row_sums,
    iter_slices,
    struct_column,
)
from clippulse.llm.probminhash import Shingles, probability_jaccard

# Allows a similarity exactly at the threshold to pass despite floating-point rounding.
TOLERANCE = 1e-9

# Skip verification when a pair's signature agreement is more than this many standard errors below
# the agreement expected at the threshold.
_PREFILTER_STD_ERRORS = 5

_TEXT_BYTES = 2**20
_OUTPUT_ROWS = 4096

_LINKS_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
_TILES_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "node": pa.int64(),
        "root": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length, similarity threshold and LSH banding for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no bucket with probability 5e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    @property
    def components(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_width

    @property
    def plausible_agreement(self) -> float:
        """A high-probability lower bound on a similar pair's number of matching components."""
        expected = self.components * self.threshold
        return expected - _PREFILTER_STD_ERRORS * math.sqrt(
            expected * (1 - self.threshold)
        )


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute the ``fingerprint`` and ``signature`` of each text."""
    shingles = Shingles(texts, similarity.shingle_words)
    size = similarity.components
    signatures = shingles.byte_signatures(size).ravel()
    return struct_column(
        fingerprint=shingles.fingerprints(),
        signature=binary_column(signatures, size * np.arange(len(texts) + 1)),
    )


def shingle_shares(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Explode each text into distinct shingles (``bucket``) with normalized weights (``share``)."""
    shingles = Shingles(batch["text"], similarity.shingle_words)
    row_ids = row_indices(shingles.bounds)
    return pa.record_batch(
        {
            "node": batch["node"].take(row_ids),
            "bucket": shingles.elements.view(np.int64),
            "share": shingles.weights
            / row_sums(shingles.weights, shingles.bounds)[row_ids],
        }
    )


def screen_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep rows in a candidate pair and list their ``partners``. Input must be sorted by tile."""
    rows = (row for batch in batches for row in batch.to_pylist())
    tiles = (list(tile) for _, tile in groupby(rows, itemgetter("tile")))
    return _to_record_batches(
        (row for tile in tiles for row in _prefilter_pairs(similarity, tile)),
        _TILES_SCHEMA,
    )


def verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact similarity and return links. Input must be sorted by tile."""
    rows = _with_shingles(batches, similarity.shingle_words)
    tiles = (
        {row["node"]: row for row in tile}
        for _, tile in groupby(rows, itemgetter("tile"))
    )
    return _to_record_batches(
        (link for tile in tiles for link in _verify_pairs(similarity, tile)),
        _LINKS_SCHEMA,
    )


def _prefilter_pairs(similarity: SimilarityConfig, tile: list[dict]) -> Iterator[dict]:
    """Find a tile's candidate pairs by signature agreement and yield their rows.

    A tile contains either two blocks (sides -1 and 1) or a single block (side 0).
    """
    node, root, side = (
        np.array([row[name] for row in tile]) for name in ("node", "root", "side")
    )
    signatures = np.frombuffer(b"".join(row["signature"] for row in tile), np.uint8)
    signatures = signatures.reshape(len(tile), similarity.components)
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    matches = signatures[left, None] == signatures[right]
    is_candidate = (
        matches.sum(axis=2, dtype=np.uint16) >= similarity.plausible_agreement
    )
    is_candidate &= root[left, None] != root[right]
    is_candidate &= (side[left, None] != 0) | (left[:, None] < right)

    # Deduplicate across bands: a pair that shares an earlier band is handled by that band's tile.
    band_matches = matches[is_candidate].reshape(
        -1, similarity.bands, similarity.band_width
    )
    is_first_match = ~band_matches[:, : tile[0]["band"]].all(axis=2).any(axis=1)
    rows, columns = np.nonzero(is_candidate)
    pair_left = left[rows[is_first_match]]
    pair_right = right[columns[is_first_match]]
    for index in np.union1d(pair_left, pair_right):
        yield tile[index] | {"partners": node[pair_right[pair_left == index]]}


def _verify_pairs(
    similarity: SimilarityConfig, tile: dict[int, dict]
) -> Iterator[dict]:
    """Yield links for candidate pairs that meet the similarity threshold.

    Union-find skips pairs that are already connected, so a tile yields fewer links than nodes.
    """
    parents = {row["root"]: row["root"] for row in tile.values()}

    def find_root(root: int) -> int:
        while parents[root] != root:
            parents[root] = root = parents[parents[root]]
        return root

    for row in tile.values():
        for candidate in map(tile.get, row["partners"]):
            row_root = find_root(row["root"])
            candidate_root = find_root(candidate["root"])
            if row_root != candidate_root and (
                probability_jaccard(row["shingles"], candidate["shingles"])
                >= similarity.threshold - TOLERANCE
            ):
                parents[row_root] = candidate_root
                yield {"node": row_root, "root": candidate_root}


def _with_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[dict]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _TEXT_BYTES):
            shingles = Shingles(batch["text"][row_slice], width)
            for index, row in enumerate(
                batch[row_slice].drop_columns("text").to_pylist()
            ):
                yield row | {"shingles": shingles.of(index)}


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _OUTPUT_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, schema)
