"""Finding benchmark passages in training documents, with built-in functions only.

The benchmark's windows of words are hashed, and the hashes are broadcast. The corpus is scanned in
one stage: wherever a word opens some window, the words from there on are hashed and looked up. Only
the hits leave that stage, and each is verified against the words of the window.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from clippulse.llm.frames import (
    Workspace,
    join_findings,
    broadcast_if_small,
    row_key,
    temp_column_name,
    stored,
)
from clippulse.operators.joins import MAX_BROADCAST_BYTES

WINDOW_WORDS = 10

# All of ASCII but letters and digits separates words.
_SEPARATOR_CHARS = "".join(
    filter(lambda character: not character.isalnum(), map(chr, range(128)))
)
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# The most that a window takes in the two broadcast tables: its own hash and its first word's.
_WINDOW_BYTES = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted positions from 0) and ``item_ids`` (sorted).

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of digits, characters beyond ASCII
    and ASCII letters, whose case is ignored. A window is any ``window_words`` consecutive words of
    an item, or all words of a shorter item. A word is hit if it lies in an occurrence of a window.

    Null and empty texts have no words, so they hit nothing and nothing hits them. Items that share
    an id are listed once; one without an id hits words but is not listed. Repeated rows get the
    same result, and other columns are kept unless a result has their name. A benchmark whose hashes
    exceed ``max_broadcast_bytes`` is split, and the corpus is scanned once per part.
    """
    overlaps = _find_overlaps(docs, benchmark, window_words, max_broadcast_bytes)
    counted = docs.withColumn("n_words", size(_words()).cast("bigint"))
    none = {"hit_words": array(), "item_ids": array()}
    return join_findings(counted, overlaps, none, max_broadcast_bytes)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The documents in which ``find_contamination`` hits no word, unchanged."""
    hit = temp_column_name()
    overlaps = _find_overlaps(docs, benchmark, window_words, max_broadcast_bytes)
    flags = overlaps.select("key", lit(True).alias(hit))
    flagged = join_findings(docs, flags, {hit: lit(False)}, max_broadcast_bytes)
    return flagged.filter(~col(hit)).drop(hit)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """All documents, without the words that are hit and the separators that follow each of them.

    Only ``text`` changes, and only where something is hit; a null text stays null.
    """
    hits = temp_column_name()
    overlaps = _find_overlaps(docs, benchmark, window_words, max_broadcast_bytes)
    positions = overlaps.select("key", col("hit_words").alias(hits))
    marked = join_findings(docs, positions, {hits: array()}, max_broadcast_bytes)

    def rejoin(pieces: Column) -> Column:
        kept = array_except(sequence(lit(-1), size(pieces) - 2), hits)
        return array_join(transform(kept, lambda word: get(pieces, word + 1)), "")

    # The space in front makes piece 0 whatever precedes the first word, even if that is nothing.
    word_start = f"(?<=[{_SEPARATOR_RANGES}])(?=[^{_SEPARATOR_RANGES}])"
    pieces = split(concat(lit(" "), "text"), word_start)
    remainder = substr(transform(array(pieces), rejoin)[0], lit(2))
    text = when(size(hits) > 0, remainder).otherwise(col("text"))
    return marked.withColumn("text", text).drop(hits)


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each distinct ``window`` of words, and the ``item_ids`` that have it."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    last_start = greatest(size("words") - window_words, lit(0))
    starts = _explode_words(benchmark, col("item_id")).filter(
        col("start") <= last_start
    )
    window = F.slice("words", col("start") + 1, window_words).alias("window")
    return starts.groupBy(window).agg(collect_set("key").alias("item_ids"))


def probe_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, start, window`` wherever a document has the hash of one of ``windows``.

    The hashes are broadcast, so the caller bounds the number of windows.
    """
    openers = windows.select(xxhash64(get("window", 0)), size("window")).distinct()
    hashes = windows.select(xxhash64("window").alias("hash"))
    return (
        _explode_words(docs, row_key())
        .join(
            broadcast(openers.toDF("opener", "length")),
            xxhash64("word") == col("opener"),
        )
        .select(
            "key", "start", F.slice("words", col("start") + 1, "length").alias("window")
        )
        .join(broadcast(hashes), xxhash64("window") == col("hash"), "left_semi")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """``key, hit_words, item_ids`` of the contaminated documents, stored."""
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.store(build_benchmark_windows(benchmark, window_words))
        parts = max(math.ceil(windows.count() * _WINDOW_BYTES / max_broadcast_bytes), 1)
        part_of = pmod(xxhash64("window"), parts)
        probes = (
            probe_windows(docs, windows.filter(part_of == part))
            for part in range(parts)
        )
        hits = workspace.store(reduce(DataFrame.union, probes))
        verified = hits.join(broadcast_if_small(windows, max_broadcast_bytes), "window")
        covered = sequence("start", col("start") + size("window") - 1)
        return stored(
            verified.groupBy("key").agg(
                _sorted_union(covered).alias("hit_words"),
                _sorted_union(col("item_ids")).alias("item_ids"),
            )
        )


def _explode_words(texts: DataFrame, key: Column) -> DataFrame:
    """``key, words, start, word`` for every word. Generated code shares ``words`` among them."""
    # Coming out of a generator, the key and the words are computed once per text, not per use.
    once = inline(array(struct(key.alias("key"), _words().alias("words"))))
    return texts.select(once).select("*", posexplode("words").alias("start", "word"))


def _words() -> Column:
    spaced = translate(
        coalesce("text", lit("")),
        string.ascii_uppercase + _SEPARATOR_CHARS,
        string.ascii_lowercase + " " * len(_SEPARATOR_CHARS),
    )
    return array_remove(split(spaced, " "), "")


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
