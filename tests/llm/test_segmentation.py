"""Tests for segmentation sampling against exhaustive enumeration."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from clippulse.llm import plans
from clippulse.llm.piece_lattice import Vocabulary
from clippulse.llm.segmentation import (
    decode_pieces,
    load_vocabulary,
    sample_segmentations,
)
from tests.helpers import assert_rows, get_final_plan, to_sorted_rows
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    random_text,
    records,
    with_clashing_columns,
)

TOY_VOCABULARY = {
    b" ": 0.2,
    b"a": 0.2,
    b"b": 0.1,
    b"ab": 0.05,
    b" a": 0.1,
    b" ab": 0.02,
    b"b a": 0.01,
}
NUM_SAMPLES = 20_000


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(plans.tokenizer_path(plans.PIECE_MODEL))


@pytest.fixture(scope="module")
def toy():
    pieces = [*TOY_VOCABULARY, *(bytes([byte]) for byte in range(256))]
    log_probs = np.log([*TOY_VOCABULARY.values(), *[np.nan] * 256])
    return Vocabulary(pieces, log_probs, range(len(TOY_VOCABULARY), len(pieces)), 0)


def all_segmentations(text):
    """Return the probability of every segmentation of the text under the toy vocabulary."""

    def segment(suffix):
        if not suffix:
            return {(): 1.0}
        return {
            (piece_id, *ids): weight * suffix_weight
            for piece_id, (piece, weight) in enumerate(TOY_VOCABULARY.items())
            if suffix.startswith(piece)
            for ids, suffix_weight in segment(suffix[len(piece) :]).items()
        }

    weights = segment(f" {text}".encode())
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_k_returns_every_segmentation_once(frame, toy):
    samples = records(
        sample_segmentations(frame(DOCS, [(1, "ab abb a")]), toy, k=500, sharpness=1)
    )
    probs = all_segmentations("ab abb a")
    assert [row["rank"] for row in samples] == list(range(len(probs)))
    assert {
        tuple(row["ids"]): math.exp(row["log_prob"]) for row in samples
    } == pytest.approx(probs)
    perturbed = [row["perturbed"] for row in samples]
    assert perturbed == sorted(perturbed, reverse=True)
    assert all(row["log_inclusion"] == 0 for row in samples)


def test_samples_without_replacement_with_unbiased_inclusion_weights(frame, toy):
    docs = frame(DOCS, [(n, "abb a") for n in range(NUM_SAMPLES)])
    probs = all_segmentations("abb a")
    samples = records(sample_segmentations(docs, toy, k=3, sharpness=1))
    expected = Counter()
    for first, second, third in permutations(probs, 3):
        remaining_mass = 1 - probs[first]
        prob = (
            probs[first]
            * probs[second]
            / remaining_mass
            * probs[third]
            / (remaining_mass - probs[second])
        )
        expected.update({(0, first): prob, (1, second): prob, (2, third): prob})
    observed = Counter((row["rank"], tuple(row["ids"])) for row in samples)
    for outcome, prob in expected.items():
        assert observed[outcome] == pytest.approx(
            NUM_SAMPLES * prob, abs=4.5 * math.sqrt(NUM_SAMPLES * prob)
        )
    total_weight = sum(
        math.exp(row["log_prob"] - row["log_inclusion"]) for row in samples
    )
    assert total_weight / NUM_SAMPLES == pytest.approx(1, abs=0.015)


def test_samples_depend_on_doc_id_and_seed_but_not_partitioning(frame, vocabulary):
    docs = frame(DOCS, [(n, random_text(n % 10, 40)) for n in range(20)])

    def collect_samples(df, seed=0):
        return to_sorted_rows(
            sample_segmentations(df, vocabulary, seed=seed)["doc_id", "rank", "ids"]
        )

    baseline = collect_samples(docs.coalesce(1))
    assert (
        baseline
        == collect_samples(docs.repartition(7))
        != collect_samples(docs, seed=1)
    )
    assert len({tuple(ids) for _, _, ids in baseline}) == 60


def test_text_round_trips_through_decode_pieces_and_sentencepiece(frame, vocabulary):
    texts = ["  two  spaces ", "\tcode()\r\n", "▁ <s> <0x41> ﬁ", "𝔘 ꙮ é", "x" * 30_000]
    texts += [random_text(0, 250_000), *(text for _, text in EDGE_CASE_ROWS)]
    samples_df = sample_segmentations(frame(DOCS, enumerate(texts)), vocabulary, k=2)
    model = SentencePieceProcessor(model_file=plans.tokenizer_path(plans.PIECE_MODEL))
    rows = records(samples_df.withColumn("decoded", decode_pieces("ids", vocabulary)))
    assert {row["doc_id"] for row in rows} == set(range(len(texts)))
    for row in rows:
        assert row["round_trip"]
        assert (
            row["decoded"] == model.decode(row["ids"]) == (texts[row["doc_id"]] or "")
        )


def test_decodes_null_special_and_invalid_ids_without_error(frame, vocabulary):
    rows = [(1, None), (2, []), (3, [1, 2]), (4, [3 + 0xFF]), (5, [None, -1, 10**6])]
    decoded_df = frame("n int, ids array<int>", rows).select(
        "n", decode_pieces("ids", vocabulary)
    )
    assert_rows(decoded_df, [(1, None), (2, ""), (3, ""), (4, "�"), (5, "⁇  ⁇  ⁇ ")])


def test_handles_edge_case_rows_column_collisions_and_empty_input(frame, vocabulary):
    samples_df = sample_segmentations(
        with_clashing_columns(frame(DOCS, EDGE_CASE_ROWS)), vocabulary
    )
    rows = to_sorted_rows(
        samples_df["doc_id", "rank", "ids", "log_prob", "log_inclusion"]
    )
    assert rows[:2] == [(1, 0, [], 0, 0), (2, 0, [], 0, 0)]
    duplicates = [row for row in rows if row[0] == 4]
    assert len(duplicates) == 6 and duplicates[::2] == duplicates[1::2]
    assert sample_segmentations(frame(DOCS, []), vocabulary).collect() == []


def test_plan_samples_distinct_segmentations_without_shuffle(spark, small_archive):
    samples_df = plans.sampled_segmentations(spark, small_archive)
    rows = records(samples_df)
    assert all(row["round_trip"] and row["log_inclusion"] <= 0 for row in rows)
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == len(rows)
    num_docs = plans.load(spark, small_archive, "documents").count()
    assert sum(row["rank"] == 0 for row in rows) == num_docs
    assert "Exchange" not in get_final_plan(samples_df)
