"""Per-task kernels that count and score n-grams for two models at once.

The corpus is split into *chunks* of a few thousand documents encoded as word ids, and the counts
are partitioned into *shards* by n-gram hash. Each chunk sends its local counts to the shards,
receives the global counts in the same order, and then scores its documents. Word ids are resolved
the same way: a chunk starts as a *draft* with local ids and requests the global ids from the
vocabulary shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clippulse.llm import varint
from clippulse.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flat_bytes,
    list_column,
    mix64,
    row_indices,
    row_sums,
    run_start_mask,
)
from clippulse.llm.words import Words

MAX_ORDER = 3
_START, _END, _OTHER, FIRST_WORD = 1, 2, 3, 4

MODELS = ("target", "background")

# Pseudocount added to every word for additive smoothing.
_WORD_PRIOR = 0.5


def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the hash and count of each distinct word in the batch."""
    hashes, counts = np.unique(
        Words.verbatim(batch["text"]).hashes(), return_counts=True
    )
    return pa.record_batch({"word": hashes.view(np.int64), "count": counts})


def draft_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode all documents in the batch as a single row, using chunk-local word ids.

    ``words`` holds the sorted hashes of the distinct words, and ``local_ids`` holds their ids.
    """
    words = Words.verbatim(batch["text"])
    hashes = words.hashes().view(np.int64)
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    ids = np.empty(len(unique_hashes), np.int64)
    ids[np.argsort(-counts, kind="stable")] = np.arange(len(unique_hashes)) + FIRST_WORD
    tokens = np.insert(ids[inverse], words.bounds[1:], _END)
    offsets = lengths_to_offsets([len(batch)])
    return pa.record_batch(
        {
            "words": binary_column(
                unique_hashes, lengths_to_offsets([len(unique_hashes)])
            ),
            "local_ids": varint.pack(ids, lengths_to_offsets([len(ids)])),
            "tokens": varint.pack(tokens, lengths_to_offsets([len(tokens)])),
            "doc_ids": list_column(batch["doc_id"], offsets),
            "lengths": list_column(words.counts + 1, offsets),
        }
    )


def request_ids(shift: int, draft: pa.RecordBatch) -> pa.RecordBatch:
    """Build one lookup request per vocabulary shard, partitioning word hashes by leading bits."""
    hashes = flat_bytes(draft["words"])[0].view(np.int64)
    shard_starts = np.flatnonzero(run_start_mask(hashes >> shift))
    return pa.record_batch(
        {
            "chunk": np.full(len(shard_starts), draft["chunk"][0].as_py()),
            "shard": hashes[shard_starts] >> shift,
            "words": binary_column(hashes, np.append(shard_starts, len(hashes))),
        }
    )


def look_up_ids(requests: pa.Table, entries: pa.Table) -> pa.Table:
    """Map the words in all requests for one shard to ids. Out-of-vocabulary words share one id."""
    data, byte_offsets = flat_bytes(requests["words"].combine_chunks())
    indices = pc.index_in(data.view(np.int64), entries["word"].combine_chunks())
    ids = entries["id"].take(indices).fill_null(_OTHER).to_numpy()
    packed = varint.pack(ids, byte_offsets // 8)
    return pa.table(
        {"chunk": requests["chunk"], "shard": requests["shard"], "ids": packed}
    )


def finish_chunk(draft: pa.Table, replies: pa.Table) -> pa.Table:
    """Remap a draft's tokens from chunk-local ids to global vocabulary ids."""
    local_ids, _ = varint.unpack(draft["local_ids"])
    global_ids = np.arange(len(local_ids) + FIRST_WORD)
    global_ids[local_ids] = varint.unpack(replies.sort_by("shard")["ids"])[0]
    tokens, offsets = varint.unpack(draft["tokens"])
    metadata = {
        "doc_ids": draft["doc_ids"],
        "lengths": draft["lengths"],
        "chunk": draft["number"],
    }
    return pa.table({"tokens": varint.pack(global_ids[tokens], offsets), **metadata})


@dataclass(frozen=True)
class NgramModels:
    """Parameters of both models, excluding n-gram counts. Tuples follow the order of ``MODELS``."""

    order: int
    smoothing: float
    outcomes: int
    shards: int
    documents: tuple[int, int]
    tokens: tuple[int, int]

    def report(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per shard with the chunk's delta-encoded n-gram keys and local counts."""
        ngrams = _ChunkNgrams(chunk, self)
        shard_starts = np.flatnonzero(run_start_mask(ngrams.shard))
        offsets = np.append(shard_starts, len(ngrams.keys))
        deltas = np.diff(ngrams.keys, prepend=0)
        deltas[shard_starts] = ngrams.keys[shard_starts]
        columns = {
            "chunk": np.full(len(shard_starts), chunk["chunk"][0].as_py()),
            "shard": ngrams.shard[shard_starts].astype(np.int64),
            "gaps": varint.pack(deltas, offsets),
        }
        for model, train_mask in zip(MODELS, ngrams.counted, strict=True):
            counts = np.bincount(
                ngrams.index[:, train_mask].ravel(), minlength=len(ngrams.keys)
            )
            columns[model] = varint.pack(counts, offsets)
        return pa.record_batch(columns)

    def score(self, chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Return each document's mean loss under both models, in bits per token."""
        ngrams = _ChunkNgrams(chunk, self)
        global_counts = global_counts.sort_by("shard")
        lengths = np.diff(ngrams.bounds)
        doc_counts_by_order = [
            ngrams.count_within_document(index) for index in ngrams.index
        ]
        columns = {"doc_id": chunk["doc_ids"][0].values, "n_tokens": lengths}
        for model_idx, (model, train_mask) in enumerate(
            zip(MODELS, ngrams.counted, strict=True)
        ):
            totals, _ = varint.unpack(global_counts[model])
            scale = self.tokens[0] / max(self.tokens[model_idx], 1)
            prob = 1 / self.outcomes
            prior = _WORD_PRIOR * self.outcomes
            context_counts = self.tokens[model_idx] - train_mask * lengths[ngrams.owner]
            for index, doc_counts in zip(
                ngrams.index, doc_counts_by_order, strict=True
            ):
                counts = totals[index] - train_mask * doc_counts
                prob = (scale * counts + prior * prob) / (
                    scale * context_counts + prior
                )
                # A context's count is that of the lower-order n-gram ending one token earlier.
                context_counts = np.roll(counts, 1)
                prior = self.smoothing
                context_counts[ngrams.bounds[:-1]] = (
                    self.documents[model_idx] - train_mask[ngrams.bounds[:-1]]
                )
            columns[f"{model}_loss"] = row_sums(-np.log2(prob), ngrams.bounds) / lengths
        return pa.table(columns)


def answer(reports: pa.Table) -> pa.Table:
    """Replace the local counts in all reports for one shard with totals across those reports."""
    deltas, offsets = varint.unpack(reports["gaps"])
    # The cumulative sum may overflow, but differences within a report are still exact.
    cumulative = np.cumsum(deltas)
    keys = cumulative - np.repeat((cumulative - deltas)[offsets[:-1]], np.diff(offsets))
    _, inverse = np.unique(keys, return_inverse=True)
    columns = {name: reports[name] for name in ("chunk", "shard")}
    for model in MODELS:
        totals = np.bincount(inverse, varint.unpack(reports[model])[0]).astype(np.int64)
        columns[model] = varint.pack(totals[inverse], offsets)
    return pa.table(columns)


class _ChunkNgrams:
    """The distinct n-grams of a chunk, stored as ``keys`` sorted by ``shard`` and then by value.

    ``index[n - 1][t]`` is the position in ``keys`` of the n-gram ending at token ``t``.
    ``counted`` holds one mask per model, selecting the tokens that model is trained on.
    """

    def __init__(self, chunk: pa.RecordBatch | pa.Table, models: NgramModels) -> None:
        order = models.order
        n_shards = models.shards
        base = models.outcomes + FIRST_WORD
        tokens, _ = varint.unpack(chunk["tokens"])
        self.bounds = lengths_to_offsets(chunk["lengths"][0].values.to_numpy())
        self.owner = row_indices(self.bounds)
        in_target = chunk["in_target"][0].values.to_numpy(zero_copy_only=False)
        self.counted = in_target[self.owner], np.ones(len(tokens), bool)

        ngrams, start_token = [tokens], np.array([_START])
        padding = start_token
        for length in range(2, order + 1):
            contexts = np.roll(ngrams[-1], 1)
            contexts[self.bounds[:-1]] = padding
            ngrams.append(_ngram_keys(contexts, tokens, base, length))
            padding = _ngram_keys(padding, start_token, base, length)
        keys, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
        shard_ids = (mix64(keys.view(np.uint64)) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        sort_order = np.argsort(shard_ids, kind="stable")
        ranks = np.empty(len(keys), np.int64)
        ranks[sort_order] = np.arange(len(keys))
        self.keys = keys[sort_order]
        self.shard = shard_ids[sort_order]
        self.index = ranks[inverse].reshape(order, -1)

    def count_within_document(self, index: np.ndarray) -> np.ndarray:
        """For each token, count the occurrences of its n-gram within the same document."""
        doc_ngram_keys = self.owner * len(self.keys) + index
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _ngram_keys(
    contexts: np.ndarray, tokens: np.ndarray, base: int, length: int
) -> np.ndarray:
    """Radix-encode each n-gram's ids as one integer, or use a 63-bit hash if they may not fit.

    Ids are never 0, so encodings of different lengths cannot collide. Radix encoding is preferred
    because it packs to half the size.
    """
    if base**length < 2**63:
        return contexts * base + tokens
    return (mix64(mix64(contexts.view(np.uint64)) + tokens.view(np.uint64)) >> 1).view(
        np.int64
    )
