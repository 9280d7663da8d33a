"""Sample distinct SentencePiece segmentations of whole documents and decode them back to text.

Training on multiple segmentations of a text makes a model robust to subword splits (Kudo, 2018).
Sampling without replacement avoids duplicates. Documents are sampled independently during the scan,
with noise seeded by the document id, so reruns and task retries produce the same pieces.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from clippulse.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    lengths_to_offsets,
    flat_bytes,
    list_column,
    mix64,
    positions_in_row,
    struct_column,
)
from clippulse.llm.frames import MEGABYTE, apply_arrow_kernel, sanitized_text
from clippulse.llm.gumbel_search import GumbelSearch
from clippulse.llm.piece_lattice import Lattice, Vocabulary

_SAMPLES_SCHEMA = """array<struct<
    rank: int, ids: array<int>, log_prob: double, perturbed: double, log_inclusion: double,
    round_trip: boolean
>>"""

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Following Zipf's law, a piece with merge rank r has weight proportional to 1 / (r + _ZIPF_OFFSET).
_ZIPF_OFFSET = 10

# A lattice and its samples use about 75 times as much memory as the input text.
_LATTICE_TEXT_BYTES = MEGABYTE // 2


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file, which only the driver needs.

    The model must be lossless: byte fallback, a leading space, and no other normalization. Unigram
    models provide log-probabilities for their pieces. BPE models provide only ranks, so their
    pieces are assigned probabilities that decrease with rank.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = list(range(len(model)))
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " A  \N{LATIN SMALL LIGATURE FI}\t"
    preserves_text = model.normalize(probe).replace(_SPACE_MARK, " ") == f" {probe}"
    if not preserves_text or not all(model.is_byte(byte_ids)):
        raise ValueError(
            f"{model_path} needs byte fallback and must leave text as it is"
        )

    piece_bytes = [
        piece.replace(_SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
    ]
    for piece_id in ids:
        if model.is_control(piece_id) or model.is_unknown(piece_id):
            piece_bytes[piece_id] = model.decode([piece_id]).encode()
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])

    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = np.flatnonzero(
        ~np.any([is_special(ids) for is_special in special_checks], axis=0)
    )
    scores = np.array(model.get_score(ids))[normal_ids]
    if np.all(scores == np.rint(scores)):
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET)
        scores = np.log(weights / weights.sum())
    log_weights = np.full(len(ids), np.nan)
    log_weights[normal_ids] = scores
    return Vocabulary(piece_bytes, log_weights, byte_ids, model.unk_id())


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    k: int = 3,
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` distinct segmentations per document, or all of them if fewer exist.

    The sampling probability is proportional to the product of the piece probabilities raised to the
    power ``sharpness``; 0 samples uniformly. Returns one row per segmentation, with ``doc_id`` and:

    * ``rank``, the zero-based sampling order, and ``ids``, the piece ids;
    * ``log_prob``, normalized over all segmentations of the text, and ``perturbed``, the same
      value with Gumbel noise added;
    * ``log_inclusion``, the log-probability of inclusion in the sample, for importance weighting;
    * ``round_trip``, whether the ids decode to the original text.

    Null or empty text yields one segmentation with no ids. Rows with the same id (including null)
    and text get identical samples. Other columns are not read.
    """
    if k < 1:
        raise ValueError("at least one segmentation must be drawn")
    kernel = partial(_sample_batch, vocabulary, k, sharpness)
    doc_seed = xxhash64(lit(seed), "doc_id")
    samples = apply_arrow_kernel(
        kernel, _SAMPLES_SCHEMA, sanitized_text(), doc_seed, size=_LATTICE_TEXT_BYTES
    )
    return docs.select("doc_id", inline(samples))


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null or out-of-vocabulary ids decode to the unknown piece. Invalid UTF-8 becomes U+FFFD.
    """
    ids_or_empty = coalesce(ids, array()).cast("array<bigint>")
    decoded = apply_arrow_kernel(
        partial(_decode_batch, vocabulary), "binary", ids_or_empty
    )
    return when(isnotnull(ids), make_valid_utf8(decoded.cast("string")))


def _sample_batch(
    vocabulary: Vocabulary, k: int, sharpness: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    data, offsets = flat_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    chunk_offsets = vocabulary.stretch_bounds(data, offsets)
    chunks = binary_column(data, chunk_offsets).dictionary_encode()
    lattice = Lattice(vocabulary, chunks.dictionary, sharpness)

    seeds = keys.to_numpy().view(np.uint64)
    doc_chunk_offsets = np.searchsorted(chunk_offsets, offsets)
    chunk_seeds = mix64(
        np.repeat(seeds, np.diff(doc_chunk_offsets))
        + GOLDEN_GAMMA * positions_in_row(doc_chunk_offsets).astype(np.uint64)
    )
    entry_nodes = lattice.entries.take(chunks.indices.to_numpy())
    walks = [lattice.walk(entry_nodes, mix64(chunk_seeds + draw)) for draw in range(k)]

    results_by_doc = []
    for row, seed in enumerate(seeds.tolist()):
        doc_walks = [
            (edges, ends[doc_chunk_offsets[row] : doc_chunk_offsets[row + 1] + 1])
            for edges, ends in walks
        ]
        results_by_doc.append(GumbelSearch(lattice, doc_walks, seed).run())
    sample_offsets = lengths_to_offsets([len(results) for results in results_by_doc])
    samples, log_inclusion = zip(
        *(result for results in results_by_doc for result in results), strict=True
    )

    ids = lattice.piece.take(np.concatenate([sample.edges for sample in samples]))
    id_offsets = lengths_to_offsets([len(sample.edges) for sample in samples])
    source_texts = binary_column(data, offsets).take(
        np.repeat(np.arange(len(texts)), np.diff(sample_offsets))
    )
    sample_structs = struct_column(
        rank=positions_in_row(sample_offsets).astype(np.int32),
        ids=list_column(ids, id_offsets),
        log_prob=np.array([sample.onward[0] for sample in samples]),
        perturbed=np.array([sample.perturbed for sample in samples]),
        log_inclusion=np.array(log_inclusion),
        round_trip=pc.equal(vocabulary.spell(ids, id_offsets), source_texts),
    )
    return list_column(sample_structs, sample_offsets)


def _decode_batch(vocabulary: Vocabulary, rows: pa.Array) -> pa.Array:
    ids = rows.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.spellings)), ids, vocabulary.unknown_id
    )
    decoded = vocabulary.spell(ids, lengths_to_offsets(rows.value_lengths().to_numpy()))
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )
