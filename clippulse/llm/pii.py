"""PII detection using format rules and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are detected by format and used as
seeds. Their contexts, such as ``reach me at _``, become patterns. Patterns and the values they
match form a bipartite graph over which confidence is propagated (Brin, 1998; Agichtein and Gravano,
2000): a pattern is scored by its values, and a value takes the score of its best pattern. Values
extracted by accepted patterns are treated as identifiers wherever else they occur.

Bootstrapping starts from identifier-like tokens. Later scans apply the accepted patterns to every
token in the corpus and add the extracted values to the graph. All other steps operate only on
mentions, whose values are stored as hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clippulse.llm.frames import (
    Workspace,
    join_findings,
    apply_arrow_kernel,
    row_key,
    temp_column_name,
    stored,
    sanitized_text,
)
from clippulse.llm.pii_mentions import (
    HARMLESS,
    PII_KINDS,
    UNKNOWN,
    Mention,
    fillers_in_each,
    mentions_in_each,
    values_in_each,
)
from clippulse.llm.sieve import HashFilter, hash_slot
from clippulse.operators.joins import join_many_to_one, join_salted
from clippulse.support.literals import create_literal_df

_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"
_SPAN_COLUMNS = ("key", "kind", "start", "end")

# A pattern that matches too many words in a sample also fails on the full corpus. Pruning on
# samples leaves the result unchanged and stops the full scan from emitting every word after "the".
_VALIDATION_FRACTIONS = (0.002, 0.03)


@dataclass(frozen=True)
class BootstrapConfig:
    """Configuration for pattern bootstrapping.

    A pattern is accepted if it matches at least ``min_values`` distinct values and their mean
    confidence, smoothed with one extra value of confidence 0, is at least ``min_confidence``.
    Duplicate documents therefore add no weight. ``iterations`` limits the number of hops between
    the seeds and a discovered value.

    ``seed_patterns`` are accepted from the start, and the values they match act as seeds for
    learning further patterns. They use the format returned by ``learn_patterns``.

    Patterns are first scored on identifier-like tokens: six or more characters, including a digit
    or an ``@``. To extract any other token, a learned pattern must still pass when all its matches
    are counted, which rules out ``to _``. Such a token is always an identifier where it is
    extracted. It is only flagged corpus-wide, and used to learn patterns, if it is extracted in at
    least ``min_share`` of the distinct texts that contain it. This prevents ``secret: the ...``
    from masking every "the".
    """

    min_values: int = 3
    min_confidence: float = 0.6
    iterations: int = 3
    seed_patterns: tuple[str, ...] = ()
    min_share: float = 0.1


# Key names used for credentials in source code and config files.
_CREDENTIAL_NAMES = (
    "password",
    "passwd",
    "secret",
    "token",
    "apikey",
    "api key",
    "access key",
)

# Credentials have no fixed format and never appear in the same contexts as addresses and numbers.
CREDENTIALS_BOOTSTRAP = BootstrapConfig(
    seed_patterns=tuple(f"{name} {sep} _" for name in _CREDENTIAL_NAMES for sep in "=:")
)


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``pii_spans``, an array of ``kind, start, end, confidence`` structs.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by kind:
    ``email``, ``ip``, ``card``, ``phone``, and ``identifier`` for discovered values. The first four
    kinds have confidence 1. Spans may overlap. ``seeds`` can supply additional known identifiers in
    a ``value`` column, each a single token.

    Null or empty texts have no spans. Duplicate rows get the same spans. Other columns are
    preserved, but an existing ``pii_spans`` column is overwritten.
    """
    return join_findings(
        docs, _find_pii_spans(docs, seeds, bootstrap), {"pii_spans": array()}
    )


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return all documents with each ``find_pii`` span replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Only ``text`` is modified, and
    nulls are preserved.
    """
    spans_col = temp_column_name()
    findings = _find_pii_spans(docs, seeds, bootstrap).withColumnRenamed(
        "pii_spans", spans_col
    )
    text_to_mask = when(size(spans_col) > 0, sanitized_text()).otherwise("")
    text = coalesce(
        apply_arrow_kernel(_mask, "string", text_to_mask, col(spans_col)), "text"
    )
    return (
        join_findings(docs, findings, {spans_col: array()})
        .withColumn("text", text)
        .drop(spans_col)
    )


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``pattern, n_values, confidence`` of the patterns ``find_pii`` accepts, for review."""
    with Workspace(docs.sparkSession) as workspace:
        patterns, _ = _discover_patterns_and_spans(docs, seeds, bootstrap, workspace)
        return stored(patterns)


def _find_pii_spans(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Materialize and return ``key, pii_spans`` for documents that contain PII."""
    with Workspace(docs.sparkSession) as workspace:
        _, spans = _discover_patterns_and_spans(docs, seeds, bootstrap, workspace)
        spans = spans.groupBy(*_SPAN_COLUMNS).agg(
            F.max("confidence").alias("confidence")
        )

        span = struct("kind", "start", "end", "confidence").alias("span")
        sortable = struct(
            "start", array_position(lit(list(PII_KINDS)), col("kind")), span
        )
        sorted_spans = sort_array(collect_set(sortable))["span"]
        return stored(spans.groupBy("key").agg(sorted_spans.alias("pii_spans")))


def _discover_patterns_and_spans(
    docs: DataFrame,
    seeds: DataFrame | None,
    bootstrap: BootstrapConfig,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and all spans with their ``confidence``. Spans may repeat."""
    mentions = workspace.store(_find_seeded_mentions(docs, seeds))
    seed_spans = mentions.filter(col("kind").isin(*PII_KINDS)).withColumn(
        "confidence", lit(1.0)
    )
    patterns, values = _propagate_confidence(mentions, bootstrap, workspace)
    inferred = []
    scanned = patterns.select("pattern").limit(0)
    matches = None
    for iteration in range(bootstrap.iterations):
        candidates = workspace.store(_with_seed_patterns(patterns, bootstrap))
        known_values = workspace.store(mentions.select("value").distinct())
        pending = candidates.join(scanned, "pattern", "left_anti")
        validated, new_matches = _validate_patterns(
            docs, pending, known_values, bootstrap, workspace
        )
        scanned = scanned.union(validated.select("pattern"))
        matches = new_matches if matches is None else matches.union(new_matches)

        accepted = _rescore_patterns(
            candidates.join(scanned, "pattern", "left_semi"),
            matches,
            known_values,
            bootstrap,
        )
        is_eligible = _is_seed_pattern(bootstrap) | (col("kind") == UNKNOWN)
        extracted = workspace.store(
            join_many_to_one(matches.filter(is_eligible), accepted, ["pattern"])
        )
        inferred.append(extracted)
        newly_extracted = join_many_to_one(
            extracted, known_values, ["value"], "left_anti"
        )
        if iteration == 0:
            # Values extracted by seed patterns count as new even if the graph marks them harmless.
            newly_extracted = newly_extracted.union(
                extracted.filter(col("kind") == HARMLESS)
            )
        new_mentions = _find_extracted_mentions(
            docs, newly_extracted, bootstrap, workspace
        )
        if new_mentions is None:
            break
        inferred.append(new_mentions)
        mentions = mentions.unionByName(new_mentions.drop("confidence"))
        patterns, values = _propagate_confidence(mentions, bootstrap, workspace)

    inferred.append(
        join_salted(mentions.filter(col("kind") == UNKNOWN), values, ["value"])
    )
    all_spans = seed_spans.select(*_SPAN_COLUMNS, "confidence")
    for spans in inferred:
        all_spans = all_spans.union(
            spans.withColumn("kind", lit(PII_KINDS[-1])).select(*all_spans.columns)
        )
    return patterns, all_spans


def _with_seed_patterns(patterns: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Add the seed patterns with confidence 1, even if they match no value in the graph."""
    rows = [(pattern, 0, 1.0) for pattern in sorted(set(bootstrap.seed_patterns))]
    schema = "pattern string, n_values bigint, confidence double"
    seed_patterns = create_literal_df(patterns.sparkSession, rows, schema)
    return patterns.filter(~_is_seed_pattern(bootstrap)).union(seed_patterns)


def _validate_patterns(
    docs: DataFrame,
    patterns: DataFrame,
    known_values: DataFrame,
    bootstrap: BootstrapConfig,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the patterns that pass on every sample, and their matches in the full corpus."""
    for fraction in _VALIDATION_FRACTIONS:
        matches = _find_pattern_matches(
            docs.sample(fraction=fraction, seed=0), patterns
        )
        accepted = _rescore_patterns(patterns, matches, known_values, bootstrap)
        patterns = workspace.store(patterns.join(accepted, "pattern", "left_semi"))
    return patterns, workspace.store(_find_pattern_matches(docs, patterns))


def _find_pattern_matches(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one mention per token and matching ``pattern``.

    The filter allows false positives, so a few other patterns may be included.
    """
    pattern_filter = _build_pattern_filter(patterns)
    mentions = _scan_mentions(
        docs if pattern_filter else docs.limit(0),
        partial(fillers_in_each, pattern_filter),
    )
    return mentions.withColumn("pattern", explode("patterns")).drop("patterns")


def _build_pattern_filter(patterns: DataFrame) -> HashFilter:
    """Build the hash filter of patterns, prefixes and tokens used by ``fillers_in_each``."""
    tokens = array_remove(split("pattern", " "), "_")
    prefix = regexp_replace("pattern", " _ .+", " _ *")
    entries = explode(concat(array("pattern", prefix), tokens)).alias("entry")
    return HashFilter(patterns.select(entries).select(hash_slot("entry")))


def _rescore_patterns(
    patterns: DataFrame,
    matches: DataFrame,
    known_values: DataFrame,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    """Return ``pattern, confidence`` of patterns that pass if values outside the graph score 0."""
    pairs = matches.select("pattern", "value").distinct()
    unseen_counts = (
        join_many_to_one(pairs, known_values, ["value"], "left_anti")
        .groupBy("pattern")
        .count()
    )
    n_smoothed = col("n_values") + 1
    mean = F.round(
        col("confidence") * n_smoothed / (n_smoothed + zeroifnull("count")), 6
    )
    confidence = (
        when(_is_seed_pattern(bootstrap), 1.0).otherwise(mean).alias("confidence")
    )
    scored = patterns.join(unseen_counts, "pattern", "left").select(
        "pattern", confidence
    )
    return scored.filter(col("confidence") >= bootstrap.min_confidence)


def _find_extracted_mentions(
    docs: DataFrame,
    extracted: DataFrame,
    bootstrap: BootstrapConfig,
    workspace: Workspace,
) -> DataFrame | None:
    """Return all mentions of the extracted values, or ``None`` if there are none.

    Values below ``min_share`` are treated as ordinary words and excluded.
    """
    value_filter = HashFilter(extracted)
    if not value_filter:
        return None
    mentions = workspace.store(
        _scan_mentions(docs, partial(values_in_each, value_filter))
    )
    text_count = count_distinct("key.digest")
    values = (
        extracted.groupBy("value")
        .agg(text_count.alias("n_extracted"), F.max("confidence").alias("confidence"))
        .join(mentions.groupBy("value").agg(text_count.alias("n_texts")), "value")
        .filter(col("n_extracted") / col("n_texts") >= bootstrap.min_share)
    )
    accepted = workspace.store(
        join_salted(mentions, values["value", "confidence"], ["value"])
    )
    return None if accepted.isEmpty() else accepted


def _scan_mentions(
    docs: DataFrame, find: Callable[[pa.Array], list[list[Mention]]]
) -> DataFrame:
    mentions_col = apply_arrow_kernel(
        partial(_find_mentions_batch, find), _MENTIONS_SCHEMA, sanitized_text()
    )
    mentions = docs.select(row_key().alias("key"), inline(mentions_col))
    return mentions.select("*", hash_slot("value")).withColumn("value", _value_hash())


def _find_seeded_mentions(docs: DataFrame, seeds: DataFrame | None) -> DataFrame:
    mentions = _scan_mentions(docs, mentions_in_each)
    if seeds is None:
        return mentions
    seed_filter = HashFilter(seeds.select(hash_slot("value")))
    candidates = _scan_mentions(docs, partial(values_in_each, seed_filter))
    seed_values = seeds.select(
        _value_hash().alias("value"), lit(True).alias("given")
    ).distinct()
    mentions = mentions.union(
        join_many_to_one(candidates, seed_values, ["value"], "left_semi")
    )
    should_relabel = col("given") & col("kind").isin(UNKNOWN, HARMLESS)
    kind = when(should_relabel, PII_KINDS[-1]).otherwise(col("kind"))
    return (
        join_many_to_one(mentions, seed_values, ["value"], "left")
        .withColumn("kind", kind)
        .drop("given")
    )


def _propagate_confidence(
    mentions: DataFrame, bootstrap: BootstrapConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and ``value, confidence`` of the unknown values they extract."""
    edges = workspace.store(
        mentions.select(explode("patterns").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(
            F.max(col("kind").isin(*PII_KINDS)).alias("seed"),
            F.min(col("kind") == UNKNOWN).alias("unknown"),
        )
    )
    is_seed = _is_seed_pattern(bootstrap)
    totals = workspace.store(
        edges.groupBy("pattern")
        .agg(count("*").alias("n_values"), count_if("seed").alias("n_seeds"))
        .filter(is_seed | (col("n_values") >= bootstrap.min_values))
    )
    # Seeds and harmless values have fixed confidence, so iterate only over edges to unknown values.
    unknown_edges = edges.filter("unknown").select("pattern", "value")
    unknown_edges = workspace.store(
        join_many_to_one(unknown_edges, totals, ["pattern"], "left_semi")
    )

    def get_accepted_patterns(values: DataFrame) -> DataFrame:
        scored_edges = join_many_to_one(unknown_edges, values, ["value"])
        score_sums = scored_edges.groupBy("pattern").agg(
            F.sum("confidence").alias("gained")
        )
        mean = (col("n_seeds") + zeroifnull("gained")) / (col("n_values") + 1)
        # Round so that floating-point summation order cannot affect ties at the threshold.
        confidence = when(is_seed, 1.0).otherwise(F.round(mean, 6))
        scored = totals.join(score_sums, "pattern", "left").withColumn(
            "confidence", confidence
        )
        accepted = scored.filter(col("confidence") >= bootstrap.min_confidence)
        return accepted.select("pattern", "n_values", "confidence")

    values = unknown_edges.select("value", lit(0.0).alias("confidence")).filter(
        lit(False)
    )
    patterns = get_accepted_patterns(values).filter(lit(False))
    value_count = 0
    for _ in range(bootstrap.iterations):
        patterns = get_accepted_patterns(values)
        extracted = join_many_to_one(unknown_edges, patterns, ["pattern"]).groupBy(
            "value"
        )
        values = workspace.store(extracted.agg(F.max("confidence").alias("confidence")))
        previous_count = value_count
        value_count = values.count()
        if value_count == previous_count:
            break
    return patterns, values


def _is_seed_pattern(bootstrap: BootstrapConfig) -> Column:
    return col("pattern").isin(list(bootstrap.seed_patterns))


def _value_hash() -> Column:
    return xxhash64(lower("value"))


def _find_mentions_batch(
    find: Callable[[pa.Array], list[list[Mention]]], texts: pa.Array
) -> pa.Array:
    str_type, int_type = pa.string(), pa.int32()
    mention_type = pa.struct(
        {
            "kind": str_type,
            "start": int_type,
            "end": int_type,
            "value": str_type,
            "patterns": pa.list_(str_type),
        }
    )
    return pa.array(find(texts), pa.list_(mention_type))


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Mask the spans in each text, returning null for texts without spans."""
    masked = [None] * len(texts)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            text, parts, cursor = texts[row].as_py(), [], 0
            for span in row_spans:
                if span["start"] >= cursor:
                    parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
                cursor = max(cursor, span["end"])
            masked[row] = "".join([*parts, text[cursor:]])
    return pa.array(masked, pa.string())
