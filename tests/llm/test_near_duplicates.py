"""Test ProbMinHash, connected components and near-duplicate clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clippulse.llm import near_duplicates, plans
from clippulse.llm.components import connected_components
from clippulse.llm.frames import Workspace
from clippulse.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from clippulse.llm.probminhash import Shingles, probability_jaccard
from clippulse.llm.similarity import SimilarityConfig, sketch, verify_tiles
from tests.helpers import assert_rows, to_sorted_rows
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    normalized_words,
    random_text,
    with_clashing_columns,
)


def shingle_counts(text, width=5):
    words = normalized_words(text)
    return Counter(
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width, 0) + 1)
    )


def brute_force_similarity(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        shared_count
        / sum(
            count * max(xj / xi, yj / yi)
            for (xj, yj), count in weight_pair_counts.items()
        )
        for (xi, yi), shared_count in weight_pair_counts.items()
        if xi and yi
    )


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for left, right in edges:
        merged_roots = {roots[left], roots[right]}
        roots = {
            node: min(merged_roots) if root in merged_roots else root
            for node, root in roots.items()
        }
    return roots


def brute_force_clusters(rows):
    shingles_by_doc = {doc_id: shingle_counts(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for (left, x), (right, y) in combinations(shingles_by_doc.items(), 2)
        if x.keys() & y.keys() and brute_force_similarity(x, y) >= 0.8 - 1e-9
    ]
    roots = find_component_roots(shingles_by_doc, edges)
    cluster_sizes = Counter(roots.values())
    return [(doc_id, root, cluster_sizes[root]) for doc_id, root in roots.items()]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


@pytest.mark.parametrize("seed", range(5))
def test_similarity_matches_brute_force_and_signature_collision_rate(seed):
    texts = [
        random_text(seed, 40, vocabulary=12),
        random_text(seed + 9, 10 + 40 * seed, vocabulary=16),
    ]
    shingles = Shingles(pa.array(texts), 1)
    similarity = probability_jaccard(shingles.of(0), shingles.of(1))
    counts = [shingle_counts(text, 1) for text in texts]
    assert similarity == pytest.approx(brute_force_similarity(*counts))
    left, right = shingles.signatures(20_000)
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.015)


def test_shingles_are_sampled_in_proportion_to_weight():
    shingles = Shingles(pa.array(["a a a a a a b b b c"]), 1)
    _, sample_counts = np.unique(shingles.signatures(20_000), return_counts=True)
    assert sample_counts / 20_000 == pytest.approx(shingles.weights / 10, abs=0.015)


def test_signatures_are_independent_of_batching():
    texts = ["", "one", random_text(0, 30), random_text(1, 5000)]
    batch_signatures = Shingles(pa.array(texts), 5).signatures(240)
    individual_signatures = [
        Shingles(pa.array([text]), 5).signatures(240)[0] for text in texts
    ]
    assert np.array_equal(batch_signatures, individual_signatures)


@pytest.mark.parametrize("seed", range(20))
def test_verify_tiles_returns_spanning_forest(seed):
    rng, nodes = random.Random(seed), range(30)
    neighbors = [rng.sample(nodes, rng.randrange(3)) for _ in nodes]
    tile = {"tile": [0] * 30, "node": nodes, "root": nodes, "partners": neighbors}
    [edges] = verify_tiles(
        SimilarityConfig(), [pa.record_batch(tile | {"text": ["a"] * 30})]
    )
    expected = find_component_roots(
        nodes, [(node, neighbor) for node in nodes for neighbor in neighbors[node]]
    )
    assert find_component_roots(nodes, zip(*edges.to_pydict().values())) == expected
    assert len(edges) == len(nodes) - len(set(expected.values()))


def test_connected_components_handles_chains_stars_nulls_and_self_loops(spark, frame):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 200) for node in range(150, 250)),
        (300, 301),
    ] * 2
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    edges_df = frame("a bigint, b bigint", [*edges, (None, 7), (400, 400)])
    components_df = connected_components(edges_df, Workspace(spark))
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("block_size", [1, 4, 128])
def test_clusters_match_brute_force_with_skewed_buckets(frame, block_size):
    original = random_text(0, 200)
    boilerplate = random_text(1, 120)
    texts = [original.upper(), *[original] * 20]
    texts += [apply_random_edits(original, 1 + seed % 8, seed) for seed in range(40)]
    # These share most shingles but fall below the similarity threshold. Some have a near duplicate.
    templated = [f"{boilerplate} {random_text(seed, 22)}" for seed in range(10, 50)]
    texts += templated + [
        apply_random_edits(text, 3, seed) for seed, text in enumerate(templated[:15])
    ]
    # A transitive chain of near duplicates whose first and last documents share no shingles.
    chain_words = random_text(2, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = find_duplicate_clusters(frame(DOCS, rows), block_size=block_size)
    assert_rows(clusters_df, brute_force_clusters(rows))


def test_templated_documents_avoid_all_pairs_comparison_without_losing_matches(
    frame, monkeypatch
):
    """With a single LSH band, each pair can be found in only one bucket."""
    template = random_text(0, 120)
    single_band_config = SimilarityConfig(bands=1, band_width=1)
    texts = [f"{template} {random_text(seed, 22)}" for seed in range(1, 1201)]
    texts += [f"{text} more" for text in texts[:200]]
    buckets = Shingles(pa.array(texts), 5).byte_signatures(1)[:, 0]
    expected_duplicate_ids = [
        n for n in range(1200, 1400) if buckets[n] == buckets[n - 1200]
    ]

    original_by_tile = near_duplicates._by_tile
    tiled_row_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_by_tile",
        lambda df: tiled_row_counts.append(df.count()) or original_by_tile(df),
    )
    clusters_df = find_duplicate_clusters(
        frame(DOCS, enumerate(texts)), single_band_config, block_size=8
    )
    assert_rows(
        clusters_df.filter("doc_id != class_id"),
        [(n, n - 1200, 2) for n in expected_duplicate_ids],
    )
    assert len(expected_duplicate_ids) > 190 and sum(tiled_row_counts) < 3 * len(texts)


def test_threshold_is_inclusive_and_similarity_is_weighted(frame):
    words = random_text(0, 104).split()
    repeated_phrase = random_text(1, 5)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, f"{random_text(2, 100)} {repeated_phrase}"),
        (5, f"{random_text(2, 100)} {' '.join([repeated_phrase] * 30)}"),
        (6, random_text(3, 300_000)),
        (7, f"{random_text(4, 20_000)} {random_text(3, 300_000)}"),
        (8, f"{random_text(3, 200_000)} {random_text(5, 100_000)}"),
    ]
    clusters_df = find_duplicate_clusters(frame(DOCS, rows)).select(
        "doc_id", "class_id"
    )
    assert_rows(
        clusters_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8)]
    )


def test_fingerprint_collisions_do_not_merge_unrelated_documents(frame, monkeypatch):
    def sketch_with_collisions(config, texts):
        fields = pa.array([0] * len(texts)), sketch(config, texts).field("signature")
        return pa.StructArray.from_arrays(fields, ["fingerprint", "signature"])

    monkeypatch.setattr(near_duplicates, "sketch", sketch_with_collisions)
    texts = [
        random_text(0, 100),
        random_text(1, 100),
        random_text(0, 100),
        f"{random_text(1, 100)} more",
        random_text(2, 100),
    ]
    rows = list(enumerate(texts))
    assert_rows(find_duplicate_clusters(frame(DOCS, rows)), brute_force_clusters(rows))


def test_handles_edge_case_rows_and_clashing_columns(frame):
    docs = with_clashing_columns(frame(DOCS, [*EDGE_CASE_ROWS, (None, "One id!")]))
    expected_clusters = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 2),
        (4, 4, 2),
        (5, 5, 1),
        (5, 5, 2),
    ]
    assert_rows(
        find_duplicate_clusters(docs),
        [*expected_clusters, (None, 5, 2), (None, None, 1)],
    )
    expected_df = with_clashing_columns(frame(DOCS, set(EDGE_CASE_ROWS) - {(2, "")}))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and to_sorted_rows(
        deduplicated_df
    ) == to_sorted_rows(expected_df)


def test_handles_empty_input(frame):
    assert find_duplicate_clusters(frame(DOCS, [])).collect() == []


def test_plan_matches_brute_force(spark, small_archive):
    rows = to_sorted_rows(
        plans.load(spark, small_archive, "documents").select("doc_id", "text")
    )
    expected = brute_force_clusters(rows)
    assert any(cluster_size > 1 for _, _, cluster_size in expected)
    assert_rows(
        plans.near_duplicate_clusters(spark, small_archive),
        [row[:2] for row in expected],
    )
