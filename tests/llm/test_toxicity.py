"""Tests for the CRF against exhaustive enumeration and for the toxicity tagger on held-out texts."""

import random
import zlib
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from clippulse.llm import plans
from clippulse.llm.arrays import lengths_to_offsets
from clippulse.llm.crf import LinearChainCRF, TokenSequences
from clippulse.llm.frames import SPANS_SCHEMA
from clippulse.llm.toxicity import fit_on_documents, fit_on_spans, tag_toxicity
from clippulse.sources.archive import table_path
from tests.helpers import to_sorted_rows
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    random_text,
    records,
    with_clashing_columns,
)

LABELS = "doc_id bigint, label int"

# Synthetic insults used only in tests.
INSULTS = ["grobnik", "wuzzock", "plörk"]


def insulting(seed):
    words = random_text(seed, 40).split()
    rng = random.Random(seed)
    for pos in rng.sample(range(0, 40, 2), 2):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def get_toxic_substrings(row):
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


@pytest.mark.parametrize("lengths", [[1], [9], [3, 0, 1, 6], [0, 2, 2, 0]])
def test_marginals_and_gradients_match_brute_force(lengths):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(lengths)
    num_tokens = sum(lengths)
    model = LinearChainCRF(rng.normal(size=9), -0.5, rng.normal(size=(2, 2)))
    tokens = TokenSequences(rng.integers(9, size=(2, num_tokens)), offsets)

    def count_transitions(tags):
        counts = np.zeros((2, 2))
        for start, end in pairwise(offsets):
            for pair in pairwise(tags[start:end]):
                counts[pair] += 1
        return counts

    tag_sequences = np.array(list(product((0, 1), repeat=num_tokens)))
    transition_counts = np.array([count_transitions(tags) for tags in tag_sequences])
    emission_scores = tag_sequences @ (
        model.weights[tokens.features].sum(axis=0) + model.bias
    )
    weights = np.exp(
        emission_scores + (transition_counts * model.transitions).sum(axis=(1, 2))
    )
    marginals = np.average(tag_sequences, 0, weights)
    assert model.marginals(tokens) == pytest.approx(marginals)

    tags = rng.integers(2, size=num_tokens)
    emission_grad, transition_grad = model.gradient(tokens, tags == 1)
    assert emission_grad == pytest.approx(tags - marginals)
    assert transition_grad == pytest.approx(
        count_transitions(tags) - np.average(transition_counts, 0, weights)
    )


def test_learns_context_dependent_toxicity_from_span_labels(frame):
    def make_example(seed):
        prefix = f"é {random_text(seed, 5)} "
        phrase = (
            "you rat"
            if seed % 2
            else random.Random(seed).choice(["lab rat", "you are"])
        )
        spans = [{"start": len(prefix), "end": len(prefix) + 7}] if seed % 2 else None
        return f"{prefix}{phrase} {random_text(seed + 999, 5)}", spans

    examples = [
        *map(make_example, range(400)),
        (None, [None, {"start": None, "end": 1}]),
    ]
    model = fit_on_spans(frame(f"text string, spans {SPANS_SCHEMA}", examples))
    docs = frame(DOCS, [(1, "😂 oh, YOU rat! Yes"), (2, "so you are a lab rat now")])
    toxic, clean = records(tag_toxicity(docs, model))
    assert (get_toxic_substrings(toxic), get_toxic_substrings(clean)) == (
        ["YOU rat"],
        [],
    )
    assert toxic["score"] > 0.9 > 0.1 > clean["score"]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on labeled documents that include many near-duplicates of one toxic document."""
    rows = [(n, insulting(n) if n < 80 else random_text(n, 40)) for n in range(400)]
    rows += [
        (n, f"{insulting(0)} {random_text(0, 200)} bystander {n}")
        for n in range(400, 440)
    ]
    labels = [(n, int(not 80 <= n < 400)) for n in range(440)] + [
        (None, 1),
        (7, None),
        (7, 1),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows + EDGE_CASE_ROWS[:2], DOCS))
    return fit_on_documents(docs, spark.createDataFrame(labels, LABELS))


def test_learns_toxic_words_from_document_labels(frame, model):
    texts = [
        *map(insulting, range(1000, 1030)),
        *(random_text(n, 40) for n in range(1030, 1100)),
    ]
    for row in records(
        tag_toxicity(frame(DOCS, enumerate([*texts, "a bystander"])), model)
    ):
        assert get_toxic_substrings(row) == [
            word for word in row["text"].split() if word in INSULTS
        ]
        assert (row["score"] >= 0.5) == (row["doc_id"] < 30)


def test_long_texts_are_scored_without_length_bias_or_truncation(frame, model):
    padding = random_text(5000, 300_000)
    docs = frame(DOCS, [(1, padding), (2, f"{padding} {insulting(1)}")])
    clean, toxic = records(tag_toxicity(docs, model))
    assert (
        clean["score"] < 0.5 < toxic["score"] and len(get_toxic_substrings(toxic)) == 2
    )


def test_handles_edge_case_rows_column_collisions_and_empty_input(frame, model):
    rows = records(
        tag_toxicity(with_clashing_columns(frame(DOCS, EDGE_CASE_ROWS)), model)
    )
    assert [row["score"] for row in rows[:3]] == [0, 0, 0] and rows[4] == rows[5]
    assert all(row["toxic_spans"] == [] and row["key"] == "extra" for row in rows)
    assert tag_toxicity(frame(DOCS, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0)], [(1, 0), (2, 1)]])
def test_predicts_no_toxicity_with_uninformative_labels(frame, labels):
    docs = frame(DOCS, EDGE_CASE_ROWS)
    tagged_df = tag_toxicity(docs, fit_on_documents(docs, frame(LABELS, labels)))
    assert all(
        row["score"] < 0.1 and row["expected_toxic_words"] == 0
        for row in records(tagged_df)
    )


def test_plan_is_accurate_on_held_out_labels_without_leakage(spark, archive, tmp_path):
    labels = plans.load(spark, archive, "labels")
    rows = to_sorted_rows(plans.toxicity_scores(spark, archive))
    ground_truth = dict(to_sorted_rows(labels["doc_id", "toxic"]))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in rows)
    assert (
        fmean(
            row[3] == ground_truth[row[0]]
            for row in rows
            if row[1] and row[0] in ground_truth
        )
        > 0.95
    )

    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    (tmp_path / "documents.parquet").symlink_to(table_path(archive, "documents"))
    assert to_sorted_rows(plans.toxicity_scores(spark, str(tmp_path))) == rows
