"""Test cross-entropy difference scoring against brute-force leave-one-out models."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import array_join, col, rank, sequence

from clippulse.llm import plans
from clippulse.llm.cross_entropy import (
    cross_entropy_difference,
    build_shared_vocabulary,
)
from tests.helpers import assert_rows, to_sorted_rows
from tests.llm.corpus import DOCS, EDGE_CASE_ROWS, random_text, with_clashing_columns


def brute_force_cross_entropy(rows, is_target, order, smoothing):
    word_counts = Counter(word for _, text in rows for word in (text or "").split())
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    tokenized_docs = [
        [
            "<s>",
            *(word if word in vocabulary else "<?>" for word in (text or "").split()),
            "</s>",
        ]
        for _, text in rows
    ]

    def get_ngrams_ending_at(tokens, pos):
        return [
            tuple(tokens[max(pos - context_size, 0) : pos + 1])
            for context_size in range(order)
        ]

    def count_tokens(doc_indices):
        return sum(len(tokenized_docs[idx]) - 1 for idx in doc_indices)

    def compute_loss(held_out_idx, doc_indices, scale):
        training_docs = [
            tokenized_docs[idx] for idx in doc_indices if idx != held_out_idx
        ]
        ngrams_by_position = [
            get_ngrams_ending_at(tokens, pos)
            for tokens in training_docs
            for pos in range(1, len(tokens))
        ]
        observed = [
            entry for ngrams in ngrams_by_position for entry in enumerate(ngrams)
        ]
        ngram_counts = Counter(observed)
        context_counts = Counter((level, ngram[:-1]) for level, ngram in observed)
        token_losses = []
        for pos in range(1, len(tokenized_docs[held_out_idx])):
            prob = 1 / (len(vocabulary) + 2)
            prior = (len(vocabulary) + 2) / 2
            for level, ngram in enumerate(
                get_ngrams_ending_at(tokenized_docs[held_out_idx], pos)
            ):
                total = scale * context_counts[level, ngram[:-1]] + prior
                prob = (scale * ngram_counts[level, ngram] + prior * prob) / total
                prior = smoothing
            token_losses.append(-math.log2(prob))
        return fmean(token_losses)

    all_indices = range(len(rows))
    target_indices = [idx for idx in all_indices if is_target(rows[idx][0])]
    for idx in all_indices:
        losses = compute_loss(idx, target_indices, 1), compute_loss(
            idx, all_indices, count_tokens(target_indices) / count_tokens(all_indices)
        )
        yield rows[idx][0], count_tokens([idx]), *losses, losses[0] - losses[1]


@pytest.mark.parametrize(
    "order, chunk_bytes", [(1, 2**20), (2, 300), (3, 300), (3, 2**20)]
)
def test_losses_match_brute_force_regardless_of_chunk_size(frame, order, chunk_bytes):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, random_text(seed, seed, vocabulary=12)) for seed in range(10, 30)),
    ]
    docs = with_clashing_columns(frame(DOCS, rows))
    scored_df = cross_entropy_difference(
        docs,
        docs.filter("doc_id % 2 = 0"),
        build_shared_vocabulary(docs),
        order,
        5.0,
        chunk_bytes,
    )
    assert_rows(
        scored_df,
        brute_force_cross_entropy(
            rows, lambda doc_id: doc_id and doc_id % 2 == 0, order, 5.0
        ),
    )


def test_vocabulary_respects_max_size_and_excludes_ties_at_cutoff(frame):
    docs = frame(DOCS, [(1, "a a a a b b b c c c d d D")])
    assert [
        len(build_shared_vocabulary(docs, max_size)) - 2 for max_size in (1, 2, 3, 9)
    ] == [1, 1, 3, 4]


@pytest.mark.parametrize("order, texts", [(2, 510), (3, 2100)])
def test_large_vocabulary_keeps_separate_counts_per_word(spark, order, texts):
    """Each document has 1,000 words that it shares only with its single duplicate."""
    first_word = col("id") % texts * 1000
    text = array_join(sequence(first_word, first_word + 999).cast("array<string>"), " ")
    docs = spark.range(2 * texts).select(col("id").alias("doc_id"), text.alias("text"))
    vocabulary = build_shared_vocabulary(docs)
    num_other_docs = 2 * texts - 1
    assert len(vocabulary) - 2 == 1000 * texts

    def compute_token_loss(pos):
        prob = ((num_other_docs if pos == 1000 else 1) + 0.5) / (
            1001 * num_other_docs + len(vocabulary) / 2
        )
        for _ in range(1, order):
            prob = (1 + 5 * prob) / ((1 if pos else num_other_docs) + 5)
        return -math.log2(prob)

    scored_df = cross_entropy_difference(docs, docs, vocabulary, order, 5.0)
    expected_loss = fmean(map(compute_token_loss, range(1001)))
    assert_rows(
        scored_df.select("target_loss", "background_loss"),
        [(expected_loss, expected_loss)] * 2 * texts,
    )


def test_in_domain_documents_score_lowest_even_when_unlabeled(frame):
    rows = [
        (n, random_text(n, 80, vocabulary=40 if n < 30 else 400)) for n in range(100)
    ]
    docs = frame(DOCS, [*rows, (100, random_text(0, 300_000, vocabulary=400))])
    scored_df = cross_entropy_difference(
        docs, docs.filter("doc_id < 20"), build_shared_vocabulary(docs)
    )
    ranked_rows = to_sorted_rows(
        scored_df.select(rank().over(Window.orderBy("score")), "doc_id", "n_tokens")
    )
    assert {doc_id for _, doc_id, _ in ranked_rows[:30]} == set(range(30))
    assert max(num_tokens for _, _, num_tokens in ranked_rows) == 300_001


@pytest.mark.parametrize("rows", [[], [(1, None)], EDGE_CASE_ROWS])
def test_scores_are_zero_when_target_is_empty(frame, rows):
    docs = frame(DOCS, rows)
    scored_df = cross_entropy_difference(
        docs, docs.limit(0), build_shared_vocabulary(docs)
    )
    assert_rows(scored_df.select("score"), [(0.0,)] * len(rows))


def test_plan_ranks_high_quality_documents_ahead_of_low_quality(spark, archive):
    scored_df = plans.cross_entropy_scores(spark, archive)
    labeled_df = scored_df.join(plans.load(spark, archive, "labels"), "doc_id", "left")
    rows = to_sorted_rows(labeled_df.select("quality", "score"))
    high_quality_scores, low_quality_scores = (
        [score for label, score in rows if label == quality] for quality in (1, 0)
    )
    assert len(rows) == plans.load(spark, archive, "documents").count()
    assert (
        fmean(
            good_score < bad_score
            for good_score in high_quality_scores
            for bad_score in low_quality_scores
        )
        > 0.6
    )
