"""Rank documents by their similarity to a target set relative to the full corpus.

The score is the cross-entropy difference (Moore and Lewis, 2010). Both models use the same
vocabulary, order and smoothing, and the background counts are scaled to the size of the target.
There is no pruning or sampling, so the models and the vocabulary table grow with the corpus. They
stay distributed and are never collected to a single node.

N-grams are pre-aggregated per chunk before the shuffle. This limits skew: a phrase that appears in
a third of all documents puts no more load on its shard than any other common phrase.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from clippulse.llm.frames import MEGABYTE, Workspace, map_slices, stored, sanitized_text
from clippulse.llm.ngrams import (
    FIRST_WORD,
    MAX_ORDER,
    NgramModels,
    answer,
    count_words,
    draft_chunk,
    finish_chunk,
    look_up_ids,
    request_ids,
)
from clippulse.operators.joins import join_many_to_one
from clippulse.support.conf import get_parallelism

CHUNK_BYTES = 4 * MEGABYTE

# Approximate n-gram occurrences per shard. The number of distinct n-grams is much lower.
_SHARD_OCCURRENCES = 2_000_000

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33

_DOCUMENTS_SCHEMA = "tokens binary, doc_ids array<bigint>, lengths array<bigint>"
_LOCAL_CHUNKS_SCHEMA = f"words binary, local_ids binary, {_DOCUMENTS_SCHEMA}"
_VOCAB_REQUEST_SCHEMA = "chunk bigint, shard bigint, words binary"
_VOCAB_RESPONSE_SCHEMA = "chunk bigint, shard bigint, ids binary"
_CHUNKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, chunk bigint"
_NGRAM_REQUEST_SCHEMA = (
    "chunk bigint, shard bigint, gaps binary, target binary, background binary"
)
_NGRAM_RESPONSE_SCHEMA = "chunk bigint, shard bigint, target binary, background binary"
_LOSSES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class WordVocabulary:
    """A materialized table of ``size`` rows mapping ``word`` (a hash) to ``id``.

    Out-of-vocabulary words share a single id.
    """

    table: DataFrame
    size: int

    def __len__(self) -> int:
        """Return the vocabulary size, including the unknown-word and end-of-text tokens."""
        return self.size + 2


def build_shared_vocabulary(
    docs: DataFrame, size: int | None = None, min_count: int = 2
) -> WordVocabulary:
    """Build a vocabulary of all words that occur at least ``min_count`` times.

    Text is split on whitespace. Case and punctuation are preserved because they help identify
    low-quality text. If ``size`` is set, at most that many of the most frequent words are kept, and
    words tied across the cutoff are all excluded.
    """
    if size is not None and size < 1:
        raise ValueError("a vocabulary's size must be positive")
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = map_slices(
        texts, count_words, "word bigint, count bigint", 2 * CHUNK_BYTES
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("total"))
    with Workspace(docs.sparkSession) as workspace:
        words = workspace.store(totals.filter(col("total") >= min_count))
        return _assign_word_ids(
            words if size is None else _filter_most_frequent(words, size)
        )


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    vocabulary: WordVocabulary,
    order: int = 2,
    smoothing: float = 500.0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_tokens, target_loss, background_loss, score`` for each input row.

    The target model is trained on rows whose ``doc_id`` is in ``target``, and the background model
    on all rows. To rank against an external corpus, include it in ``docs`` as well. Losses are mean
    bits per token, and ``score`` is ``target_loss - background_loss``. Lower scores indicate
    greater similarity to the target.

    A word's probability is ``(count + smoothing * p) / (context count + smoothing)``, where ``p``
    is its probability at the next lower order. Scoring is leave-one-out: a document's own counts
    are excluded, so membership in the target gives no advantage by itself.

    End-of-text counts as a token, so a null or empty text has one token. Duplicate rows are each
    counted and scored. If there are no target rows, every score is 0. ``chunk_bytes`` limits how
    much text a task holds in memory and does not affect the result. Other columns are not read.
    """
    if not 1 <= order <= MAX_ORDER or smoothing <= 0:
        raise ValueError(
            f"the order must be 1 to {MAX_ORDER}, and the smoothing positive"
        )
    chunks = _with_target_flags(_encode_chunks(docs, vocabulary, chunk_bytes), target)
    models = _size_models(chunks, order, smoothing, len(vocabulary))

    requests = map_slices(chunks, models.report, _NGRAM_REQUEST_SCHEMA, size=0)
    responses = requests.groupBy("shard").applyInArrow(answer, _NGRAM_RESPONSE_SCHEMA)
    # Rename the grouping key to avoid an ambiguous column reference in the cogroup.
    by_chunk = chunks.withColumnRenamed("chunk", "number").groupBy("number")
    losses = by_chunk.cogroup(responses.groupBy("chunk")).applyInArrow(
        lambda chunk, counts: models.score(chunk, counts), _LOSSES_SCHEMA
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _filter_most_frequent(words: DataFrame, size: int) -> DataFrame:
    histogram = (
        words.groupBy("total").count().orderBy(desc("total")).limit(size + 1).toArrow()
    )
    excluded_totals = histogram["total"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > size
    ]
    return words.filter(col("total") > int(excluded_totals.max(initial=0)))


def _assign_word_ids(words: DataFrame) -> WordVocabulary:
    """Assign ids by descending frequency, so common words get small ids that encode compactly.

    Each task numbers one range partition of the words.
    """
    ranked = words.orderBy(desc("total"), "word")
    ranked = stored(
        ranked.select("word", monotonically_increasing_id().alias("serial"))
    )
    partition_id = shiftright("serial", _ROW_BITS).cast("int")
    row_index = col("serial") % 2**_ROW_BITS
    sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [FIRST_WORD, *(sizes.get(n, 0) for n in range(max(sizes, default=0)))]
    )
    ids = lit(offsets.tolist())[partition_id] + row_index
    return WordVocabulary(ranked.select("word", ids.alias("id")), sum(sizes.values()))


def _encode_chunks(
    docs: DataFrame, vocabulary: WordVocabulary, chunk_bytes: int
) -> DataFrame:
    """Encode documents as materialized chunks of word ids, looking up each word once per chunk."""
    texts = docs.select(sanitized_text().alias("text"), col("doc_id").cast("bigint"))
    chunks = map_slices(texts, draft_chunk, _LOCAL_CHUNKS_SCHEMA, chunk_bytes)
    with Workspace(docs.sparkSession) as workspace:
        chunks = workspace.store(
            chunks.withColumn("chunk", monotonically_increasing_id())
        )
        [n_tokens] = (
            chunks.select(explode("lengths")).agg(zeroifnull(F.sum("col"))).first()
        )
        n_shards = (n_tokens + vocabulary.size) // _SHARD_OCCURRENCES
        shift = 64 - max(n_shards, get_parallelism(docs.sparkSession)).bit_length()

        requests = map_slices(
            chunks["words", "chunk"],
            partial(request_ids, shift),
            _VOCAB_REQUEST_SCHEMA,
            0,
        )
        entries = vocabulary.table.withColumn("range", shiftright("word", shift))
        by_shard = requests.groupBy("shard").cogroup(entries.groupBy("range"))
        responses = by_shard.applyInArrow(look_up_ids, _VOCAB_RESPONSE_SCHEMA).groupBy(
            "chunk"
        )
        by_chunk = (
            chunks.drop("words").withColumnRenamed("chunk", "number").groupBy("number")
        )
        return stored(
            by_chunk.cogroup(responses).applyInArrow(finish_chunk, _CHUNKS_SCHEMA)
        )


def _with_target_flags(chunks: DataFrame, target: DataFrame) -> DataFrame:
    """Add an ``in_target`` flag per document. This runs after encoding to avoid shuffling text."""
    target_ids = target.select("doc_id", lit(True).alias("member")).dropna().distinct()
    documents = chunks.select("chunk", posexplode("doc_ids").alias("place", "doc_id"))
    flag = struct("place", isnotnull("member").alias("in_target"))
    flags = sort_array(collect_list(flag))["in_target"].alias("in_target")
    chunk_flags = (
        join_many_to_one(documents, target_ids, ["doc_id"], "left")
        .groupBy("chunk")
        .agg(flags)
    )
    return chunks.join(stored(chunk_flags), "chunk").select(
        *chunks.columns, "in_target"
    )


def _size_models(
    chunks: DataFrame, order: int, smoothing: float, vocab_size: int
) -> NgramModels:
    documents = chunks.select(inline(arrays_zip("in_target", "lengths")))
    counts = documents.agg(
        count_if("in_target"),
        count("*"),
        zeroifnull(F.sum(when(col("in_target"), col("lengths")))),
        zeroifnull(F.sum("lengths")),
    ).first()
    n_shards = max(
        math.ceil(order * counts[3] / _SHARD_OCCURRENCES),
        get_parallelism(chunks.sparkSession),
    )
    return NgramModels(order, smoothing, vocab_size, n_shards, counts[:2], counts[2:])
