"""Predefined corpus pipelines over an archive, each a function of ``(spark, data_dir)``.

The archive contains ``documents``, ``labels`` for a subset of them, ``benchmark`` items to exclude
from training, and crawled ``pages``. Tokenizer files are loaded from the directory set in the
``TOKENIZER_DIR`` environment variable. Where a result, or its exact part, can be expressed in SQL,
a ``*_SQL`` constant provides the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from clippulse.llm.cross_entropy import (
    cross_entropy_difference,
    build_shared_vocabulary,
)
from clippulse.llm.decontamination import find_contamination
from clippulse.llm.derivatives import extract_page_text
from clippulse.llm.near_duplicates import find_duplicate_clusters
from clippulse.llm.pii import CREDENTIALS_BOOTSTRAP, find_pii
from clippulse.llm.pii_mentions import PII_KINDS
from clippulse.llm.repetition import evaluate_repetition
from clippulse.llm.segmentation import load_vocabulary, sample_segmentations
from clippulse.llm.site_quality import score_by_site, url_host, url_section
from clippulse.llm.text_quality import QualityClassifier, fit_quality_classifier
from clippulse.llm.token_store import TokenStore
from clippulse.llm.tokenizing import TokenEncoder, tokenize
from clippulse.llm.toxicity import fit_on_documents, tag_toxicity
from clippulse.sources.archive import table_path
from clippulse.support.scratch import create_scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting those labelled high quality."""
    docs = load(spark, data_dir, "documents")
    positive_labels = load(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        docs, positive_labels, build_shared_vocabulary(docs)
    )


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and its source's reputation.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path section.
    """
    docs = load(spark, data_dir, "documents")
    classifier = _fit_quality_classifier(spark, data_dir)
    return score_by_site(docs, classifier, col("source"), col("lang"))


def page_quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's quality from its visible text and its URL's host and top-level folder."""
    pages = load(spark, data_dir, "pages").withColumnRenamed("page_id", "doc_id")
    docs = pages.withColumn("text", extract_page_text("html"))
    site_cols = url_host("url"), url_section("url")
    scored = score_by_site(docs, _fit_quality_classifier(spark, data_dir), *site_cols)
    return scored.withColumnRenamed("doc_id", "page_id")


def _fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    labels = load(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    return fit_quality_classifier(load(spark, data_dir, "documents"), labels)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with inclusion scores."""
    vocabulary = load_vocabulary(tokenizer_path(PIECE_MODEL))
    return sample_segmentations(load(spark, data_dir, "documents"), vocabulary)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_duplicate_clusters(load(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, holding out 20% of ids from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = (
        load(spark, data_dir, "labels")
        .filter(~is_held_out)
        .withColumnRenamed("toxic", "label")
    )
    return tag_toxicity(docs, fit_on_documents(docs, train_labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "expected_toxic_words",
        "toxic_spans",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, sizes and checksums."""
    encoder = TokenEncoder(tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT)
    tokens = tokenize(load(spark, data_dir, "documents"), encoder)
    store = TokenStore.write(
        tokens, create_scratch_folder(spark), encoder.vocabulary_size
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.read().select("doc_id", "start", "n_tokens", checksum, "n_bytes")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (size, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.doc_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-detected kinds."""
    regex_kinds = PII_KINDS[:-1]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_pii(
        load(spark, data_dir, "documents"), bootstrap=CREDENTIALS_BOOTSTRAP
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        sha2(serialize_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def repetition_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_repetition(docs).drop("text")


BASE_QUALITY_MEASURES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM docs),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) s(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeated USING (doc_id)
"""
