"""Data quality audits of landed and stored data: dropped rows, duplicates and mismatches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    get,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)

from clippulse.functions.clock import utc_date
from clippulse.functions.measures import estimate_distinct
from clippulse.operators.bloom import BloomFilter
from clippulse.operators.cleaning import clean_posts, deduplicate_posts, is_countable
from clippulse.operators.ranking import first_per_key
from clippulse.operators.sampling import sample_per_key, with_group_size
from clippulse.operators.windows import flatten_window, compute_sliding_metrics
from clippulse.settings import DEFAULTS, Settings

ID_FIELDS = ("post_id", "video_id", "author_id")

# Columns that identify a distinct version of a post.
_VERSION_FIELDS = ("video_id", "author_id", "text", "lang", "ts")


def funnel(raw_posts: DataFrame, language: str = DEFAULTS.language) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows retained, per landing date."""
    landed_date = utc_date("landed_at").alias("landed_date")
    landing_counts = raw_posts.groupBy(landed_date).agg(
        count("*").alias("rows_landed"),
        count_if(isnull("post_id")).alias("no_post_id"),
        count_if(is_countable(language)).alias("countable"),
    )
    eligible_posts = raw_posts.filter(is_countable(language)).select(
        "post_id", "landed_at", "ts"
    )
    deduped_counts = (
        first_per_key(eligible_posts, ["post_id"], ["landed_at", "ts"])
        .groupBy(landed_date)
        .agg(count_if(isnull("ts")).alias("no_ts"), count("ts").alias("counted"))
    )
    return (
        landing_counts.join(deduped_counts, "landed_date", "left")
        .fillna(0)
        .selectExpr(
            "landed_date",
            "rows_landed",
            "no_post_id",
            "rows_landed - no_post_id - countable AS other_lang",
            "countable - no_ts - counted AS repeats",
            "no_ts",
            "counted",
        )
    )


def summarize_landing_lag(
    raw_posts: DataFrame, language: str = DEFAULTS.language
) -> DataFrame:
    """Count cleaned rows per landing date, bucketed by the lag from event time to landing time.

    ``ahead`` counts rows future-dated by clock skew, which advance the watermark and make other
    rows late.
    """
    lag = unix_seconds("landed_at") - unix_seconds("event_time")
    minute, hour, day = 60, 3600, 86_400
    # Landing times have minute precision, so an on-time post can appear up to a minute early.
    buckets = {
        "ahead": lag <= -minute,
        "within_10_minutes": (lag > -minute) & (lag < 10 * minute),
        "within_hour": (lag >= 10 * minute) & (lag < hour),
        "within_day": (lag >= hour) & (lag < day),
        "later": lag >= day,
    }
    by_day = clean_posts(raw_posts, language).groupBy(
        utc_date("landed_at").alias("landed_date")
    )
    return by_day.agg(
        *(count_if(condition).alias(name) for name, condition in buckets.items())
    )


def hot_ids(posts: DataFrame, share: float = 0.001) -> DataFrame:
    """Find hot keys with over ``share`` of all rows: redelivered posts, viral videos and bots."""
    total_rows = posts.agg(count("*")).scalar()
    return (
        posts.unpivot([], list(ID_FIELDS), "field_name", "id")
        .filter("id IS NOT NULL")
        .groupBy("field_name", "id")
        .agg(count("*").alias("id_rows"))
        .withColumn("total_rows", total_rows)
        .filter(col("id_rows") > col("total_rows") * lit(Decimal(str(share))))
    )


def ingest_volumes(bronze: DataFrame) -> DataFrame:
    """Count rows, distinct posts and nulls in key columns per ingest date and source."""
    return bronze.groupBy("ingest_date", "source").agg(
        count("*").alias("rows_stored"),
        count_distinct("post_id").alias("posts"),
        *(
            count_if(isnull(name)).alias(f"no_{name}")
            for name in ("post_id", "video_id", "ts")
        ),
    )


def find_duplicate_posts(
    bronze: DataFrame, lookback_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Return duplicated posts with their version count and longest gap between ingest dates.

    ``beyond_lookback`` flags posts with a duplicate that arrived too late for the ingest to detect.
    The collected date set has at most one entry per calendar day, regardless of duplicate count.
    """

    def days_since_previous(day: Column, index: Column) -> Column:
        return zeroifnull(datediff(day, get("days", index - 1)))

    return (
        _with_text_hash(bronze)
        .groupBy("post_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*_VERSION_FIELDS)).alias("versions"),
            sort_array(collect_set("ingest_date")).alias("days"),
        )
        .filter("copies > 1")
        .select(
            "post_id",
            "copies",
            "versions",
            array_min("days").alias("first_date"),
            array_max("days").alias("last_date"),
            array_max(transform("days", days_since_previous)).alias("longest_gap_days"),
        )
        .withColumn("beyond_lookback", col("longest_gap_days") > lookback_days)
    )


def reconcile_bronze(raw_posts: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return posts whose version sets differ between landing and bronze, with the mismatch type.

    The inputs are unioned and aggregated twice to avoid a join on heavily duplicated post ids.
    """
    combined = raw_posts.select(
        "post_id", *_VERSION_FIELDS, lit(True).alias("in_landing")
    ).unionByName(
        bronze.select("post_id", *_VERSION_FIELDS, lit(False).alias("in_landing"))
    )
    status = (
        when(col("bronze_rows") == 0, "landing_only")
        .when(col("landing_rows") == 0, "bronze_only")
        .otherwise("differs")
    )
    return (
        _with_text_hash(combined)
        .groupBy("post_id", *_VERSION_FIELDS)
        .agg(
            expr("count_if(in_landing) AS landed"),
            expr("count_if(NOT in_landing) AS stored"),
        )
        .groupBy("post_id")
        .agg(
            F.sum("landed").alias("landing_rows"),
            F.sum("stored").alias("bronze_rows"),
            expr("any(landed = 0 OR stored = 0) AS one_sided"),
        )
        .filter("one_sided")
        .select("post_id", status.alias("status"), "landing_rows", "bronze_rows")
    )


def reconcile_silver(
    silver: DataFrame, bronze: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the silver windows with windows recomputed from bronze, summarized per date.

    Each (window, video) key is ``missing`` from silver, ``unbacked`` by any post in bronze,
    ``differing`` in post count, or ``matching``. Keys duplicated in silver are also ``repeated``.
    """
    key_cols = ("window_start", "window_end", "video_id")
    posts = deduplicate_posts(bronze, "ingest_date", settings.language)
    recomputed = compute_sliding_metrics(
        posts, settings.window_size, settings.window_slide
    )
    stored = flatten_window(silver).select(*key_cols, col("post_count").alias("stored"))
    expected = flatten_window(recomputed).select(
        *key_cols, col("post_count").alias("expected")
    )
    return (
        stored.unionByName(expected, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            count("stored").alias("copies"),
            F.max("expected").alias("computed"),
            expr(
                "min(stored) = max(expected) AND max(stored) = max(expected) AS agrees"
            ),
        )
        .groupBy(utc_date("window_end").alias("window_date"))
        .agg(
            expr("count_if(copies = 0) AS missing"),
            expr("count_if(computed IS NULL) AS unbacked"),
            expr("count_if(NOT agrees) AS differing"),
            expr("count_if(agrees) AS matching"),
            expr("count_if(copies > 1) AS repeated"),
        )
    )


def audit_dedup_filter(
    incoming: DataFrame, history: DataFrame, bloom_filter: BloomFilter
) -> DataFrame:
    """Return each incoming post id's row count, presence in ``history`` and Bloom filter result."""
    combined = incoming.select("post_id", lit(False).alias("stored")).unionByName(
        history.select("post_id", lit(True).alias("stored"))
    )
    incoming_ids = (
        combined.filter("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(count_if(~col("stored")).alias("copies"), bool_or("stored").alias("seen"))
        .filter("copies > 0")
    )
    return bloom_filter.probe(incoming_ids, "post_id", "maybe_seen")


def author_estimate_errors(bronze: DataFrame) -> DataFrame:
    """Return each video's exact author count, the estimate used in gold and its relative error."""
    return (
        bronze.select("video_id", "author_id")
        .distinct()
        .groupBy("video_id")
        .agg(
            count("author_id").alias("authors_exact"),
            estimate_distinct("author_id").alias("authors_est"),
        )
        .selectExpr(
            "*", "try_divide(authors_est - authors_exact, authors_exact) AS rel_error"
        )
    )


def profile_by_sample(
    posts: DataFrame, sample_size: int = DEFAULTS.sample_size, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Estimate each video's shares of English and incomplete rows from a uniform sample."""
    quality_flags = posts.selectExpr(
        "video_id",
        "lang <=> 'en' AS english",
        "post_id IS NULL OR author_id IS NULL OR text IS NULL OR ts IS NULL AS incomplete",
    )
    shares = (
        sample_per_key(quality_flags, "video_id", sample_size, seed)
        .groupBy("video_id")
        .agg(
            expr("max(slot) AS sampled_rows"),
            expr("avg(int(english)) AS english_share"),
            expr("avg(int(incomplete)) AS incomplete_share"),
        )
    )
    return with_group_size(shares, posts, "video_id", "video_rows").select(
        "video_id", "video_rows", "sampled_rows", "english_share", "incomplete_share"
    )


def _with_text_hash(posts: DataFrame) -> DataFrame:
    """Drop rows with a null post id and replace ``text`` with its SHA-256 to shrink the shuffle."""
    return posts.filter("post_id IS NOT NULL").withColumn(
        "text", unhex(sha2("text", 256))
    )
