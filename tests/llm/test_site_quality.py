"""Tests for the quality classifier on held-out labels and for site priors against reference formulas."""

import math
import random
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from clippulse.llm import plans
from clippulse.llm.site_quality import score_by_site, url_host, url_section
from clippulse.llm.text_quality import fit_quality_classifier
from tests.helpers import assert_rows, to_sorted_rows
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    random_text,
    records,
    with_clashing_columns,
)

LABELS = "doc_id bigint, label int"

# Stub classifier that parses each text as its evidence (log-likelihood ratio).
PASSTHROUGH_MODEL = SimpleNamespace(
    prior=0.5, evidence=lambda texts: texts.cast(pa.float64())
)


@pytest.fixture
def score(frame):
    """Return a function that scores (host, path, evidence) rows, preserving input order."""

    def score_rows(rows):
        indexed_rows = [
            (n, str(evidence), *site) for n, (*site, evidence) in enumerate(rows)
        ]
        docs = frame(f"{DOCS}, site string, folder string", indexed_rows)
        scored_df = score_by_site(docs, PASSTHROUGH_MODEL, col("site"), col("folder"))
        return records(scored_df.orderBy("doc_id"))

    return score_rows


def variance_ratio(parents):
    """Return the ratio of within-group to between-group variance.

    Each parent is a list of groups, and each group is a list of values.
    """
    groups = [np.array(group) for parent in parents for group in parent]
    within = sum(group.var() * len(group) for group in groups) / sum(
        len(g) - 1 for g in groups
    )
    between = weight = 0
    for parent in parents:
        sizes, mean = np.array(list(map(len, parent))), np.concatenate(parent).mean()
        between += sum(len(group) * (fmean(group) - mean) ** 2 for group in parent)
        between -= (len(parent) - 1) * within
        weight += sizes.sum() - (sizes**2).sum() / sizes.sum()
    return within / (between / weight)


def test_posteriors_match_reference_formulas(score):
    rng = random.Random(0)
    site_means = {
        (host, path): rng.gauss(ord(host) % 3, 1)
        for host in "abcdefg"
        for path in "xyz"
    }
    rows = [
        (*site, rng.gauss(mean, 3))
        for site, mean in site_means.items()
        for _ in range(rng.randrange(1, 40))
    ]
    probs = [1 / (1 + math.exp(-evidence)) for _, _, evidence in rows]

    def get_site_probs(*site):
        return [prob for row, prob in zip(rows, probs) if row[: len(site)] == site]

    host_smoothing = variance_ratio([[get_site_probs(host) for host in "abcdefg"]])
    path_smoothing = variance_ratio(
        [[get_site_probs(host, path) for path in "xyz"] for host in "abcdefg"]
    )
    assert 1 < host_smoothing < 1000 and 1 < path_smoothing < 1000
    for (host, path, evidence), doc_prob, result in zip(
        rows, probs, score(rows), strict=True
    ):
        host_probs = get_site_probs(host)
        path_probs = get_site_probs(host, path)
        prior = (sum(host_probs) - doc_prob + host_smoothing * fmean(probs)) / (
            len(host_probs) - 1 + host_smoothing
        )
        assert result["host_prior"] == pytest.approx(prior)
        prior = (sum(path_probs) - doc_prob + path_smoothing * prior) / (
            len(path_probs) - 1 + path_smoothing
        )
        odds = prior / (1 - prior) * math.exp(evidence)
        assert (result["path_prior"], result["score"]) == pytest.approx(
            (prior, odds / (1 + odds))
        )


def test_site_prior_overrides_weak_but_not_strong_evidence(score):
    background_rows = (
        [("good", "news", 4)] * 60
        + [("good", "forum", -4)] * 20
        + [("spam", "ads", -4)] * 40
    )
    cases = [
        ("good", "news", -0.5),
        ("good", "forum", 0.5),
        ("spam", "new path", 0.5),
        ("spam", "ads", 12),
        ("new host", "news", 0.5),
        (None, None, -0.5),
    ]
    results = score([*cases, *background_rows])
    assert [row["kept"] for row in results[:6]] == [
        True,
        False,
        False,
        True,
        True,
        False,
    ]
    corpus_prior = fmean(row["text_score"] for row in results)
    assert [row["path_prior"] for row in results[4:6]] == pytest.approx(
        [corpus_prior, corpus_prior]
    )


def test_identically_distributed_sites_use_corpus_prior(score):
    results = score(
        [
            (host, path, evidence)
            for host in "ab"
            for path in "xy"
            for evidence in (-2, 2)
        ]
    )
    assert [row["path_prior"] for row in results] == pytest.approx([0.5] * 8)


def test_extracts_url_host_and_section(frame):
    cases = [
        ("https://WWW.Example.com:8080/News/a.html?x=/y/", "example.com", "News"),
        ("http://user@m.blog.example.org/top#a/b", "blog.example.org", ""),
        ("http://m.com", "m.com", ""),
        ("http://[::1]/a b/c", "[::1]", "a b"),
        ("no url", None, ""),
        (None, None, None),
    ]
    urls = frame("url string", [case[:1] for case in cases])
    assert_rows(urls.select("url", url_host("url"), url_section("url")), cases)


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(1, 0), (4, 1), (4, 1), (5, None), (None, 0)]]
)
def test_handles_edge_case_rows_and_labels(frame, labels):
    docs = with_clashing_columns(
        frame(DOCS, [*EDGE_CASE_ROWS, (9, random_text(0, 300_000))])
    )
    classifier = fit_quality_classifier(docs, frame(LABELS, labels))
    rows = records(
        score_by_site(docs, classifier, col("host"), lit(None).cast("string"))
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row["score"] < 1 for row in rows
    )


def test_handles_empty_input(score):
    assert score([]) == []


def test_classifier_is_accurate_on_held_out_labels(spark, archive):
    docs = plans.load(spark, archive, "documents")
    labels = plans.load(spark, archive, "labels").withColumnRenamed("quality", "label")
    classifier = fit_quality_classifier(
        docs, labels.filter("doc_id % 3 > 0"), sample_size=250
    )
    scored_df = score_by_site(docs, classifier, col("source"), col("lang"))
    held_out = to_sorted_rows(
        scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")["kept", "label"]
    )
    assert fmean(kept == label for kept, label in held_out) > 0.97


def test_plan_scores_every_document(spark, small_archive):
    ids = plans.load(spark, small_archive, "documents").select("doc_id")
    assert_rows(
        plans.quality_by_source(spark, small_archive).select("doc_id"),
        to_sorted_rows(ids),
    )


def test_pages_are_scored_by_url_host_and_path(spark, archive):
    urls = dict(
        to_sorted_rows(plans.load(spark, archive, "pages").select("page_id", "url"))
    )
    rows = records(plans.page_quality_by_site(spark, archive))
    assert sorted(row["page_id"] for row in rows) == list(urls)
    assert all(
        f"{row['host']}/{row['path']}/" in urls[row["page_id"]].lower() for row in rows
    )
