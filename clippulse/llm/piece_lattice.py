"""Lattice of all segmentations of a text under a SentencePiece vocabulary.

A segmentation's probability is proportional to the product of its piece weights. If no piece spans
two adjacent bytes, every segmentation splits between them. A text therefore decomposes into
independent spans (*stretches*), usually words, and the lattice is built only once per distinct span
in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clippulse.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flat_bytes,
    positions_in_row,
)

# UTF-8 character length in bytes, indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat(np.array([1, 0, 2, 3, 4], np.uint8), [128, 64, 32, 16, 16])

_END_OF_STRETCH = 256

# The multiplier of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)


class Vocabulary:
    """Pieces indexed by id, with a double-array trie for prefix lookups.

    ``log_weights`` is NaN for pieces that must never match literal text, such as control tokens.
    ``byte_ids`` maps each raw byte to its byte-fallback piece, used for characters with no piece.
    """

    def __init__(
        self,
        pieces: Sequence[bytes],
        log_weights: np.ndarray,
        byte_ids: Sequence[int],
        unknown_id: int,
    ) -> None:
        self.spellings = pa.array(pieces, pa.binary())
        self.unknown_id = unknown_id
        self.byte_ids = np.array(byte_ids, np.int32)
        self.log_weights = np.where(
            np.isnan(log_weights), np.nanmin(log_weights), log_weights
        )
        self.spanned = np.zeros(2**16, bool)
        trie: dict = {}
        for piece_id in np.flatnonzero(~np.isnan(log_weights)).tolist():
            node = trie
            for byte in pieces[piece_id]:
                node = node.setdefault(byte, {})
            node[None] = piece_id
            for left, right in pairwise(pieces[piece_id]):
                self.spanned[left << 8 | right] = True
        self.base, self.parent, self.piece = _build_double_array_trie(trie)

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to bytes."""
        data, byte_offsets = flat_bytes(self.spellings.take(ids))
        return binary_column(data, byte_offsets[offsets])

    def stretch_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which every segmentation must split."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def _build_double_array_trie(trie: dict) -> tuple[np.ndarray, ...]:
    """Flatten a nested trie into ``base``, ``parent`` and ``piece`` arrays.

    The child of ``state`` for ``byte`` is ``base[state] + byte``, provided its parent is ``state``.
    """
    entries = []
    stack = [(0, -1, trie)]
    next_free = 256
    while stack:
        state, parent, node = stack.pop()
        piece_id = node.pop(None, -1)
        base = next_free - min(node, default=0)
        next_free = base + max(node, default=-1) + 1
        entries.append((state, base, parent, piece_id))
        stack += [(base + byte, state, child) for byte, child in node.items()]
    states, *fields = np.array(entries, np.int32).T
    table = np.full((3, next_free + _END_OF_STRETCH + 1), -1, np.int32)
    table[:, states] = fields
    return tuple(table)


class Lattice:
    """Lattices for a batch of spans, with each edge's probability conditioned on its origin.

    A node is a position in a span. Node 0 is the shared end node, and ``entries`` holds the start
    nodes. The outgoing edges of node ``n`` are those in the range ``first[n]:first[n + 1]``.
    """

    def __init__(
        self, vocabulary: Vocabulary, spans: pa.Array, sharpness: float
    ) -> None:
        data, offsets = flat_bytes(spans)
        lengths = np.diff(offsets)
        # Number nodes by distance from the end, so each layer depends only on earlier layers.
        distance = np.repeat(lengths, lengths) - positions_in_row(offsets)
        layer_offsets = 1 + lengths_to_offsets(np.bincount(distance)[1:])
        length_ranks = np.empty(len(lengths), np.int64)
        length_ranks[np.argsort(-lengths)] = np.arange(len(lengths))
        nodes = layer_offsets[distance - 1] + np.repeat(length_ranks, lengths)
        self.entries = nodes[offsets[:-1]]

        byte_at = np.full(len(data) + 1, _END_OF_STRETCH, np.int32)
        next_node = np.zeros(len(data) + 1, np.int32)
        byte_at[nodes], next_node[nodes] = data, np.where(
            distance > 1, np.roll(nodes, -1), 0
        )
        self._lay_out(_find_edges(vocabulary, byte_at, next_node), len(byte_at))
        self._weigh(
            sharpness * vocabulary.log_weights.take(self.piece), layer_offsets.tolist()
        )

    def _lay_out(self, edge_groups: list[tuple[np.ndarray, ...]], n_nodes: int) -> None:
        """Group edges by origin in CSR layout, longest (and usually most likely) piece first."""
        degree = np.bincount(
            np.concatenate([origin for origin, _, _ in edge_groups]), minlength=n_nodes
        )
        self.first = lengths_to_offsets(degree).astype(np.int32)
        self.origin = np.repeat(np.arange(n_nodes, dtype=np.int32), degree)
        self.target, self.piece = np.empty((2, self.first[-1]), np.int32)
        next_free = self.first[:-1].astype(np.int64)
        for origin, target, piece_ids in reversed(edge_groups):
            edges = next_free.take(origin)
            self.target[edges], self.piece[edges], next_free[origin] = (
                target,
                piece_ids,
                edges + 1,
            )

    def _weigh(self, log_weights: np.ndarray, layer_offsets: list[int]) -> None:
        """Sum path weights with the backward algorithm and normalise each node's outgoing edges."""
        log_beta = np.zeros(len(self.first) - 1)
        for start, end in pairwise(layer_offsets):
            edges = slice(self.first[start], self.first[end])
            log_weights[edges] += log_beta.take(self.target[edges])
            offsets = self.first[start:end] - edges.start
            log_beta[start:end] = np.logaddexp.reduceat(log_weights[edges], offsets)
        self.log_prob = log_weights - log_beta.take(self.origin)
        # Each node's edge probabilities sum to 1, so the cumulative sum is ``n - 1`` at node ``n``.
        self.cumulative = (np.cumsum(np.exp(self.log_prob)) - (self.origin - 1)).astype(
            np.float32
        )
        self.cumulative[self.first[2:] - 1] = np.inf

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each of ``nodes`` to the end. Return the edges and path offsets."""
        path_ids, steps = np.arange(len(nodes)), []
        lengths = np.zeros(len(nodes), np.int64)
        while len(path_ids):
            seeds = seeds * _MULTIPLIER + 1
            uniform = (seeds >> 40).astype(np.int32).astype(np.float32) / 2**24
            edges = self.first.take(nodes)
            pending = np.flatnonzero(uniform >= self.cumulative.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[uniform[pending] >= self.cumulative.take(next_edges)]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes > 0)
            path_ids = path_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int32)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets


def _find_edges(
    vocabulary: Vocabulary, byte_at: np.ndarray, next_node: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return ``(origins, targets, piece_ids)`` groups: byte fallback, then by piece byte length."""
    origin = cursor = np.arange(1, len(byte_at))
    state = np.zeros(len(origin), np.int32)
    edge_groups = []
    needs_fallback = np.arange(len(byte_at)) > 0
    while len(origin):
        child = vocabulary.base.take(state) + byte_at.take(cursor)
        active = np.flatnonzero(vocabulary.parent.take(child) == state)
        origin = origin[active]
        state = child[active]
        cursor = next_node.take(cursor[active])
        piece_ids = vocabulary.piece.take(state)
        matched = np.flatnonzero(piece_ids >= 0)
        starts = origin[matched]
        edge_groups.append((starts, cursor[matched], piece_ids[matched]))
        if len(edge_groups) <= _CHARACTER_BYTES[-1]:
            needs_fallback[
                starts[_CHARACTER_BYTES.take(byte_at[starts]) == len(edge_groups)]
            ] = False
    fallback = np.flatnonzero(needs_fallback)
    return [
        (fallback, next_node[fallback], vocabulary.byte_ids[byte_at[fallback]]),
        *edge_groups,
    ]
