"""Text classification of videos from the words in their posts.

Few words are predictive of the label, so a weighted vocabulary is selected first. A video's
``tone`` is the mean weight per text, and a logistic regression combines it with the text count.
Every step is an aggregation, so a video's texts are never collected into a single row or task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    sqrt,
    struct,
    zeroifnull,
)

from clippulse.models.classifiers import fit_and_predict, drop_training_summary
from clippulse.models.examples import TARGET, class_counts, split_holdout, with_target
from clippulse.operators.joins import join_salted
from clippulse.operators.running import running_sums
from clippulse.settings import DEFAULTS
from clippulse.support.scratch import cached, materialize

# A run of letters and digits in any script, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

VOCABULARY_SIZE = 1000

# Minimum absolute z-score for a word to be included in the vocabulary.
_MIN_EVIDENCE = 2

# Smooth ``tone`` with this many extra zero-weight texts so that a single text cannot dominate it.
_SMOOTHING_PSEUDOCOUNT = 3


def score_holdout_by_text(
    posts: DataFrame,
    features: DataFrame,
    language: str = DEFAULTS.language,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Train on 75% of the videos and predict the ``probability`` of label 1 for the holdout set.

    Only the label is taken from ``features``. The vocabulary is limited to the ``vocabulary_size``
    most discriminative words and is broadcast.
    """
    with cached(tokenize_distinct_texts(posts, language)) as texts:
        videos = get_labelled_videos(texts, features)
        words = select_vocabulary(texts, split_holdout(videos)[0])
        vocabulary = broadcast(
            words.orderBy(_evidence_sort_key()).limit(vocabulary_size)
        )
        examples = materialize(with_text_features(videos, texts, vocabulary))
    predictions = fit_and_predict(_fit, *split_holdout(examples))
    return predictions.select("video_id", "texts", "label", "probability")


def telling_words(
    posts: DataFrame, features: DataFrame, language: str = DEFAULTS.language
) -> DataFrame:
    """Return all discriminative words with their rank as ``position``; see ``select_vocabulary``."""
    with cached(tokenize_distinct_texts(posts, language)) as texts:
        words = materialize(
            select_vocabulary(texts, get_labelled_videos(texts, features))
        )
    ranked_df = running_sums(
        words.withColumn("one", lit(1)), ["one"], _evidence_sort_key()
    )
    return ranked_df.select(
        col("running_one").cast("int").alias("position"), *words.columns
    )


def tokenize_distinct_texts(
    posts: DataFrame, language: str = DEFAULTS.language
) -> DataFrame:
    """Deduplicate each video's texts and tokenise each into distinct lowercase ``words``."""
    texts = (
        posts.filter(col("lang") == language)
        .select("video_id", "text")
        .dropna()
        .distinct()
    )
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    return texts.select("video_id", words.alias("words"))


def get_labelled_videos(texts: DataFrame, features: DataFrame) -> DataFrame:
    """Return the videos that have both a label and texts, with the text count as ``texts``."""
    counts = texts.groupBy("video_id").agg(count("*").alias("texts"))
    return with_target(
        materialize(counts.join(features.select("video_id", "label"), "video_id"))
    )


def select_vocabulary(texts: DataFrame, videos: DataFrame) -> DataFrame:
    """Return ``word, weight, evidence`` for the words that discriminate between the classes.

    Word frequency is normalised per video: each contributes the fraction of its texts containing
    the word, so one high-volume video cannot dominate. ``weight`` is the word's log-likelihood
    ratio for label 1, and ``evidence`` is its z-score against the base rate.
    """
    num_videos, num_positives = class_counts(videos)
    base_rate = (num_positives + 1) / (num_videos + 2)
    text_weight = 1 / col("texts")
    freq = col("votes")
    positive_freq = col("for_top")
    z_score = (positive_freq - freq * base_rate) / sqrt(
        freq * base_rate * (1 - base_rate)
    )
    # A pseudocount of 1, split by the base rate, keeps the weight finite for single-class words.
    weight = log(
        (positive_freq / base_rate + 1) / ((freq - positive_freq) / (1 - base_rate) + 1)
    )
    return (
        join_salted(texts, videos, ["video_id"])
        .withColumn("word", explode("words"))
        .groupBy("word")
        .agg(
            F.sum(text_weight).alias("votes"),
            F.sum(text_weight * col(TARGET)).alias("for_top"),
        )
        .select("word", weight.alias("weight"), z_score.alias("evidence"))
        .filter(F.abs("evidence") >= _MIN_EVIDENCE)
    )


def with_text_features(
    videos: DataFrame, texts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Add the model's two features, ``tone`` and ``volume``."""
    tokens = texts.select("video_id", explode("words").alias("word"))
    weighted_tokens = tokens.join(vocabulary, "word")
    totals = weighted_tokens.groupBy("video_id").agg(F.sum("weight").alias("weights"))
    feature_cols = {
        "tone": zeroifnull("weights") / (col("texts") + _SMOOTHING_PSEUDOCOUNT),
        "volume": log("texts"),
    }
    return (
        videos.join(totals, "video_id", "left")
        .withColumns(feature_cols)
        .drop("weights")
    )


def _evidence_sort_key() -> Column:
    return struct(-F.abs("evidence"), "word")


def _fit(examples: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=["tone", "volume"], outputCol="features")
    classifier = LogisticRegression(labelCol=TARGET, regParam=0.001, maxIter=50)
    return drop_training_summary(Pipeline(stages=[assembler, classifier]).fit(examples))
