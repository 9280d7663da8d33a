"""Site-aware document quality scoring with hierarchical empirical Bayes.

Each host's rate of good documents varies around the corpus rate, and each path's rate varies around
its host's. The variance at each level is estimated from the corpus by the method of moments. It
sets the prior strength: how many documents a site needs before its own data outweighs the parent
prior. The posterior for a path is then used as the prior when scoring its documents.

Texts are read once and never shuffled. Site statistics are sums that use partial aggregation, and
the join back to the documents is salted to handle arbitrary skew in hosts and paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from clippulse.llm.frames import apply_arrow_kernel, stored, sanitized_text
from clippulse.llm.text_quality import QualityClassifier
from clippulse.operators.joins import join_many_to_one, join_salted

# Prior strength is a pseudo-count of documents. The maximum means no variance between sites.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e12
_MIN_SHARE = 1e-9


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, without the port or a leading ``www.`` or ``m.``."""
    host = regexp_extract(
        url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return nullif(regexp_replace(lower(host), r"^(?:www|m)\.(?=.*\.)", ""), lit(""))


def url_section(url: Column | str) -> Column:
    """Extract the first directory of a URL path, or an empty string for a top-level page."""
    return regexp_extract(url, r"^[^/?#]*//[^/?#]*/([^/?#]*)/", 1)


def score_by_site(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row, returning ``doc_id``, ``host``, ``path`` and the following columns:

    * ``text_score``: the probability that the document is good, based on its text alone;
    * ``host_prior``: the host's posterior rate of good documents, shrunk toward the corpus rate;
    * ``path_prior``: the same for the path on that host, shrunk toward ``host_prior``;
    * ``score``: ``path_prior`` updated with the text evidence; ``kept`` is ``score >= threshold``.

    Site priors are leave-one-out to avoid counting a document's text twice. A document that is the
    only one on its site, or has a null host, gets the corpus prior. A null path is a group of its
    own, and null text is treated as empty. Duplicate rows are each counted and scored. No other
    columns are read.
    """
    evidence = apply_arrow_kernel(
        classifier.evidence, "double", sanitized_text()
    ).alias("evidence")
    scored_docs = stored(
        docs.select("doc_id", host.alias("host"), path.alias("path"), evidence)
    )
    scored_docs = scored_docs.withColumn(
        "text_score", _posterior(lit(classifier.prior))
    )

    path_stats = stored(
        scored_docs.groupBy("host", "path").agg(
            count("*").cast("double").alias("n"),
            F.sum("text_score").alias("good"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    [corpus_mean] = path_stats.agg(F.sum("good") / F.sum("n")).first()
    path_stats = path_stats.filter(isnotnull("host"))
    host_strength, path_strength = _estimate_prior_strengths(path_stats)
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    site_stats = join_many_to_one(path_stats, host_stats, ["host"])

    host_prior = _leave_one_out_mean(
        "host_good", "host_n", lit(corpus_mean).cast("double"), host_strength
    )
    return (
        join_salted(scored_docs, site_stats, ["host", "path"], "left")
        .withColumn("host_prior", host_prior)
        .withColumn(
            "path_prior",
            _leave_one_out_mean("good", "n", col("host_prior"), path_strength),
        )
        .withColumn("score", _posterior(col("path_prior")))
        .select(
            "doc_id", "host", "path", "text_score", "host_prior", "path_prior", "score"
        )
        .withColumn("kept", col("score") >= threshold)
    )


def _estimate_prior_strengths(path_stats: DataFrame) -> tuple[float, float]:
    """Estimate the host-level and path-level prior strengths, as pseudo-counts of documents."""
    host_stats = _roll_up(path_stats, "host")
    path_anova = host_stats.agg(F.sum("n").alias("n"), *_variance_terms()).first()
    host_anova = (
        _roll_up(host_stats).agg(F.sum("n").alias("n"), *_variance_terms()).first()
    )
    return _variance_ratio(host_anova), _variance_ratio(path_anova)


def _roll_up(group_stats: DataFrame, *parent_keys: str) -> DataFrame:
    """Aggregate group totals by ``parent_keys`` and add the statistics needed for ANOVA."""
    return group_stats.groupBy(*parent_keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "squares")),
        count("*").alias("groups"),
        F.sum(col("good") ** 2 / col("n")).alias("explained"),
        F.sum(col("n") ** 2).alias("size_squares"),
    )


def _variance_terms() -> list[Column]:
    terms = {
        "within": "squares - explained",
        "within_freedom": "n - groups",
        "between": "explained - good * good / n",
        "between_freedom": "groups - 1",
        "weight": "n - size_squares / n",
    }
    return [F.sum(expr(term)).alias(name) for name, term in terms.items()]


def _variance_ratio(anova: Row) -> float:
    """Return within-group variance over the variance of true group means, clamped to the limits."""
    if not anova.n or not anova.within_freedom or not anova.between_freedom:
        return _MAX_STRENGTH
    within_var = max(anova.within, 0.0) / anova.within_freedom
    between_var = (anova.between - anova.between_freedom * within_var) / anova.weight
    if between_var <= 0:
        return _MAX_STRENGTH
    return min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)


def _leave_one_out_mean(
    sum_col: str, count_col: str, prior: Column, strength: float
) -> Column:
    """Return the site's beta posterior mean, shrunk toward ``prior``, excluding the current row."""
    other_sum = col(sum_col) - col("text_score")
    return coalesce(
        (other_sum + strength * prior) / (col(count_col) - 1 + strength), prior
    )


def _posterior(prior: Column) -> Column:
    """Apply Bayes' rule to ``prior`` and the log-likelihood ratio in the ``evidence`` column."""
    prior = least(greatest(prior, lit(_MIN_SHARE)), lit(1 - _MIN_SHARE))
    return 1 / (1 + (1 - prior) / prior * exp(-col("evidence")))
