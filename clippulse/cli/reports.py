"""CLI commands for reports, lookups and exports."""

from __future__ import annotations

import pkgutil

from pyspark.sql import DataFrame

from clippulse import schemas
from clippulse.cli.command import Run, command, option, show
from clippulse.jobs import landing, predictions, summaries
from clippulse.jobs.bronze import read_recent_posts, get_sample_store
from clippulse.jobs.training import MODEL_RESULTS
from clippulse.models.examples import INPUTS, prepare_examples
from clippulse.models.forecast import forecast
from clippulse.models.logistic import fit_summary
from clippulse.models.selection import latency_by_batch_size
from clippulse.models.text import score_holdout_by_text, telling_words
from clippulse.operators.distribution import percentile_table, range_histogram
from clippulse.reports import (
    audits,
    labels,
    model_history,
    scoring,
    standouts,
    trends,
    what_if,
)
from clippulse.reports import dashboard as views
from clippulse.sources.samples import export_head
from clippulse.streaming.posts import late_posts
from clippulse.streaming.scores import MODEL_SCORES, RUNNING_SCORES
from clippulse.streaming.summaries import heavy_videos, standing_sample

_OUTPUT_OPTION = option(
    "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
)

REPORTS = {
    # Landing
    "funnel": lambda run: audits.funnel(
        run.warehouse.landed_posts(), run.settings.language
    ),
    "lags": lambda run: audits.summarize_landing_lag(
        run.warehouse.landed_posts(), run.settings.language
    ),
    "quarantine": lambda run: landing.read_quarantined_lines(run.warehouse),
    "valid-posts": lambda run: landing.valid_posts(run.warehouse),
    "hot-ids": lambda run: audits.hot_ids(run.warehouse.landed_posts()),
    "profile": lambda run: audits.profile_by_sample(
        run.warehouse.landed_posts(), run.settings.sample_size, run.settings.seed
    ),
    "top-tenth": lambda run: labels.label_videos(
        run.warehouse.landed_posts(), run.settings
    ),
    "daily-standouts": lambda run: standouts.daily_standouts(
        run.warehouse.landed_posts(), run.settings.language
    ),
    # Bronze
    "ingest-volumes": lambda run: audits.ingest_volumes(run.read("bronze")),
    "repeats": lambda run: audits.find_duplicate_posts(
        run.read("bronze"), run.settings.lookback_days
    ),
    "bronze-gaps": lambda run: audits.reconcile_bronze(
        run.warehouse.landed_posts(), run.read("bronze")
    ),
    "author-estimates": lambda run: audits.author_estimate_errors(run.read("bronze")),
    "rolling-authors": lambda run: summaries.rolling_authors(run.warehouse),
    "post-locations": lambda run: summaries.find_candidate_partitions(
        run.warehouse, run.warehouse.landed_posts()
    ),
    # Silver
    "silver-gaps": lambda run: audits.reconcile_silver(
        run.read("silver"), run.read("bronze"), run.settings
    ),
    "active-videos": lambda run: views.active_videos(
        run.read("silver"), run.day, run.settings.lookback_days
    ),
    "horizons": lambda run: trends.posts_by_horizon(
        run.read("silver"), run.now, run.settings.window_size
    ),
    "growth": lambda run: trends.get_fastest_growing_videos(
        run.read("silver"), run.now, window_size=run.settings.window_size
    ),
    "trending": lambda run: trends.top_videos_by_window(run.read("silver")),
    # Gold
    "label-changes": lambda run: labels.find_label_changes(
        run.read("features"), run.read("silver"), run.settings.quantile
    ),
    "cdf": lambda run: labels.engagement_distribution(
        run.read("features"), run.settings.quantile
    ),
    "histograms": lambda run: range_histogram(run.read("features"), INPUTS),
    "percentiles": lambda run: percentile_table(
        run.read("features"), INPUTS, run.settings.rank_error
    ),
    "skylines": lambda run: standouts.find_skyline_videos(run.read("features")),
    # Models
    "best-models": lambda run: model_history.best_models(run.read(MODEL_RESULTS)),
    "shortlist": lambda run: model_history.shortlist(run.read(MODEL_RESULTS)),
    "model-standing": lambda run: model_history.compute_dominance_by_run(
        run.read(MODEL_RESULTS)
    ),
    "model-latency": lambda run: latency_by_batch_size(
        prepare_examples(run.read("features"))
    ),
    "logistic-weights": lambda run: fit_summary(prepare_examples(run.read("features"))),
    "forecast": lambda run: forecast(
        run.warehouse.landed_posts(), run.day, run.day, run.settings
    ),
    "text-model": lambda run: score_holdout_by_text(
        run.read("bronze"), run.read("features"), run.settings.language
    ),
    "telling-words": lambda run: telling_words(
        run.read("bronze"), run.read("features"), run.settings.language
    ),
    # Scores
    "current-scores": lambda run: predictions.current_scores(run.warehouse).read(),
    "drift": lambda run: scoring.drift_by_run(run.read("predictions")),
    "run-quality": lambda run: scoring.aucpr_by_run(
        run.read("predictions"), run.read("features")
    ),
    "precision-recall": lambda run: scoring.latest_run_pr_curve(
        run.read("predictions"), run.read("features")
    ),
    # Streaming outputs
    "late-posts": lambda run: late_posts(run.warehouse),
    "standing-sample": lambda run: standing_sample(run.warehouse),
    "heavy-videos": lambda run: heavy_videos(run.warehouse),
    "running-scores": lambda run: run.read(RUNNING_SCORES),
    "model-scores": lambda run: run.read(MODEL_SCORES),
    # What-if analysis of alternative settings
    "delays": lambda run: what_if.losses_by_delay(
        run.warehouse.landed_posts(), language=run.settings.language
    ),
    "lookbacks": lambda run: what_if.duplicates_by_lookback(
        run.warehouse.landed_posts()
    ),
    "filter-rates": lambda run: what_if.losses_by_filter_rate(
        run.warehouse.landed_posts(),
        read_recent_posts(run.read("bronze"), run.day, run.settings.lookback_days),
    ),
    "quantiles": lambda run: what_if.labels_by_quantile(run.read("features")),
}


@command(
    option("--search", default="", help="a video id, or part of one"),
    option(
        "--keyword", help="also list the videos whose posts mention this most often"
    ),
)
def dashboard(run: Run) -> None:
    """Show summary metrics, the engagement histogram, the top videos and the latest scores."""
    search = run.options.search
    keyword = run.options.keyword
    videos_df = run.read("features")
    scores_df = run.read("predictions")
    show("Headline", views.get_summary_metrics(run.warehouse, run.day, run.settings))
    show("Engagement", views.engagement_histogram(videos_df).orderBy("bucket"))
    if search:
        known_videos = _load_known_videos(run)
        match_text = "is" if known_videos.contains(search) else "is not"
        print(f"{search!r} {match_text} among the {known_videos.origin} videos\n")
    show("Top videos", views.get_top_videos(videos_df, search))
    show("Newest scores", views.get_latest_scores(scores_df, search))
    if keyword:
        show(
            "Mentions",
            views.search_videos_by_keyword(run.read("bronze"), videos_df, keyword),
        )


@command(
    option("name", choices=list(REPORTS), metavar="NAME", help=", ".join(REPORTS)),
    _OUTPUT_OPTION,
)
def report(run: Run) -> None:
    """Show the first rows of a report, or write the full report to Parquet."""
    _output_report(run, run.options.name, REPORTS[run.options.name](run))


@command(
    option("requests", help="Parquet data set with lookup_id and query_text"),
    option("--method", choices=("exact", "filter", "substring"), default="exact"),
    _OUTPUT_OPTION,
)
def lookup(run: Run) -> None:
    """Look up a batch of video ids by exact match, Bloom filter or substring."""
    requests_df = run.warehouse.spark.read.parquet(run.options.requests)
    videos_df = run.read("features")
    if run.options.method == "substring":
        results_df = views.search_videos(requests_df, videos_df)
    elif run.options.method == "exact":
        results_df = views.look_up_videos(requests_df, _load_known_videos(run))
    else:
        known_videos = _load_known_videos(run)
        bloom_filter = summaries.build_known_videos_filter(
            run.warehouse, known_videos.ids
        )
        results_df = views.look_up_videos_in_filter(
            requests_df, known_videos.origin, bloom_filter
        )
    _output_report(run, "Answers", results_df)


@command(option("key", help="a video id, or a value of the --sample-key"))
def show_sample(run: Run) -> None:
    """Show the posts sampled during ingest for one video, latest ingest date first."""
    sample_df = get_sample_store(run.warehouse, run.settings).read_key(
        schemas.BRONZE, run.options.key
    )
    show("Sample", sample_df.orderBy("ingest_date", ascending=False))


@command(
    option("table", help="one of the main tables, or a table's path under the root"),
    option("folder"),
    option("--rows", type=int, default=100),
    option("--format", default="json"),
    option("--mode", choices=("error", "append", "overwrite"), default="error"),
)
def export(run: Run) -> None:
    """Export the first rows of a table for inspection."""
    args = run.options
    export_head(run.read(args.table), args.folder, args.rows, args.format, args.mode)


@command(
    option(
        "name",
        help="module and function in clippulse.plans, as in gold.top_tenth_videos",
    ),
    option("archive", help="folder with one Parquet data set per table"),
)
def plan(run: Run) -> None:
    """Run a predefined query plan on an archive and show the first rows of its result."""
    build_plan = pkgutil.resolve_name(f"clippulse.plans.{run.options.name}")
    show(run.options.name, build_plan(run.warehouse.spark, run.options.archive))


def _load_known_videos(run: Run) -> views.KnownVideos:
    silver_df = run.read("silver")
    features_df = run.read("features")
    return views.get_known_videos(
        silver_df, features_df, run.day, run.settings.lookback_days
    )


def _output_report(run: Run, title: str, rows: DataFrame) -> None:
    if run.options.output:
        rows.write.parquet(run.options.output)
    else:
        show(title, rows)
