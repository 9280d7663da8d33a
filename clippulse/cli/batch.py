"""CLI commands for batch jobs."""

from __future__ import annotations

from datetime import timedelta

from clippulse import refresh as cycles
from clippulse.cli.command import Run, command, moment, option, show
from clippulse.jobs import (
    bronze,
    gold,
    landing,
    predictions,
    samples,
    silver,
    summaries,
    training,
)
from clippulse.jobs.retention import roll_up_old_windows
from clippulse.models.classifiers import CANDIDATES
from clippulse.models.selection import expand_by_feature_set, trial_results
from clippulse.sources.landing import read_lines, read_records
from clippulse.streaming.posts import get_closed_window_cutoff
from clippulse.warehouse import MAIN_TABLES


@command(
    option("fetched", help="data set with the post fields"),
    option("--format", choices=("parquet", "json"), default="parquet"),
)
def land(run: Run) -> None:
    """Write fetched posts to the landing folder as JSON lines and save a small sample."""
    spark = run.warehouse.spark
    path = run.options.fetched
    is_json = run.options.format == "json"
    fetched_df = read_records(spark, path) if is_json else spark.read.parquet(path)
    landing.land_fetched_batch(run.warehouse, fetched_df, run.now, run.settings)


@command(option("table", choices=MAIN_TABLES), option("files", help="Parquet data set"))
def adopt(run: Run) -> None:
    """Create a table by copying an existing Parquet dataset."""
    table = run.warehouse.table(run.options.table)
    if table.exists():
        raise FileExistsError(f"{table.path} exists already")
    source_df = run.warehouse.spark.read.parquet(run.options.files, mergeSchema=True)
    table.append(source_df.drop("write"), if_version=0)


@command()
def check_landing(run: Run) -> None:
    """Quarantine invalid landing lines and list the fields found in the feed."""
    lines_df = read_lines(run.warehouse.spark, run.warehouse.landing)
    landing.quarantine(run.warehouse, lines_df)
    show(
        "Fields",
        landing.discover_fields(run.warehouse, lines_df).orderBy("field_name", "kind"),
    )


@command(option("output", help="new folder for the values, as Parquet"))
def load_values(run: Run) -> None:
    """Load all values from the valid landing files, including fields outside the post schema."""
    landing.load_values(run.warehouse).write.parquet(run.options.output)


@command()
def ingest(run: Run) -> None:
    """Sample the landing folder and append its new posts to bronze."""
    cycles.ingest_landed(run.warehouse, run.now, run.settings)


@command(option("folder", help="where the sample is stored as JSON lines"))
def sample(run: Run) -> None:
    """Store a uniform sample of the landed posts per video, or per --sample-key."""
    posts_df = run.warehouse.landed_posts()
    show("Sample", samples.store_sample(posts_df, run.options.folder, run.settings))


@command()
def screen(run: Run) -> None:
    """Store landed posts not in a Bloom filter of recent ids; may drop 1 in 100 new posts."""
    summaries.filter_unseen_posts(
        run.warehouse, run.warehouse.landed_posts(), run.day, run.settings
    )


@command()
def rebuild_bronze(run: Run) -> None:
    """Rebuild bronze by replaying one ingest run per landing date."""
    bronze.rebuild(run.warehouse, run.warehouse.landed_posts(), run.settings)


@command()
def compact(run: Run) -> None:
    """Deduplicate bronze by post id, and compact silver and predictions into fewer files."""
    bronze.compact(run.warehouse.bronze)
    for table in (run.warehouse.silver, run.warehouse.predictions):
        if len(versions := table.writes()) > 1:
            table.overwrite(table.read(), if_version=versions[-1])


@command(
    option("--since", type=moment, help="end of the first window to repair"),
    option("--until", type=moment, help="end of the last window to repair"),
)
def backfill(run: Run) -> None:
    """Recompute the windows from bronze, including late posts, and upsert them into silver."""
    silver.backfill(run.warehouse, run.settings, run.options.since, run.options.until)


@command(
    option("since", type=moment, help="end of the first window to recount"),
    option("until", type=moment, help="windows that end from then on stay"),
)
def repair(run: Run) -> None:
    """Recompute a range of closed windows from bronze while the stream keeps running."""
    until = get_closed_window_cutoff(run.warehouse, run.options.until, run.settings)
    silver.backfill_windows(run.warehouse, run.options.since, until, run.settings)


@command(
    option(
        "--keep-days", type=int, help="days of windows to keep (default: the look-back)"
    )
)
def fold(run: Run) -> None:
    """Roll up old silver windows into daily totals per video."""
    days = (
        run.settings.lookback_days
        if run.options.keep_days is None
        else run.options.keep_days
    )
    roll_up_old_windows(run.warehouse, run.day, days)


@command(option("--authors-from", choices=gold.AUTHOR_SOURCES, default="auto"))
def features(run: Run) -> None:
    """Rebuild the labelled features for all videos."""
    gold.rebuild_features(run.warehouse, run.settings, run.options.authors_from)


@command(
    option(
        "--covers-until",
        type=moment,
        help="reach of a snapshot that does not record it",
    )
)
def merge_features(run: Run) -> None:
    """Merge newly closed windows into the features and recompute the labels."""
    gold.merge_new_windows(run.warehouse, run.settings, run.options.covers_until)


@command()
def label_days(run: Run) -> None:
    """Store daily post counts, author counts and top-decile labels per video from landed posts."""
    gold.store_daily_labels(run.warehouse, run.warehouse.landed_posts(), run.settings)


@command()
def train(run: Run) -> None:
    """Train the candidate classifiers on all videos and report their Pareto front."""
    show("Models", training.train_and_select(run.warehouse))


@command(
    option("--subsets", action="store_true", help="also try each input on its own")
)
def compare(run: Run) -> None:
    """Compare the candidate classifiers on a holdout set of videos."""
    candidates = expand_by_feature_set() if run.options.subsets else CANDIDATES
    trials, _ = training.compare_on_holdout(run.warehouse, candidates)
    show("Models", trial_results(run.warehouse.spark, trials))


@command()
def promote(run: Run) -> None:
    """Save the best classifier for batch scoring and the logistic model for stream scoring."""
    training.promote_best_model(run.warehouse)
    training.publish_logistic(run.warehouse)


@command()
def tune(run: Run) -> None:
    """Tune the random forest's depth by cross-validation and save the best model."""
    show("Folds", training.tune_forest(run.warehouse))


@command(
    option(
        "--model", action="store_true", help="use the promoted model, not the formula"
    )
)
def score(run: Run) -> None:
    """Append a score for every video to the prediction log and upsert the current scores."""
    if run.options.model:
        scores_df = training.append_model_scores(run.warehouse, run.now)
    else:
        scores_df = predictions.append_scores(
            run.warehouse, run.now, run.settings
        ).read()
    predictions.upsert_current_scores(run.warehouse, scores_df)


@command(
    option(
        "--keep-days", type=int, help="expire the id filters that are older than this"
    )
)
def summarize(run: Run) -> None:
    """Store the post id Bloom filter and per-video author sketches for the run date."""
    summaries.update_daily_filters(run.warehouse, [run.day])
    summaries.update_author_sketches(run.warehouse, [run.day])
    if run.options.keep_days is not None:
        retention_cutoff = run.day - timedelta(days=run.options.keep_days)
        summaries.expire_daily_filters(run.warehouse, retention_cutoff)


@command()
def run_all(run: Run) -> None:
    """Run ingest, the silver stream, features, training and scoring once, in that order."""
    print(cycles.run_all(run.warehouse, run.now, run.settings))


@command(option("--train", action="store_true", help="retrain as well"))
def refresh(run: Run) -> None:
    """Run one cycle of the batch loop: ingest, features and scores."""
    candidates = CANDIDATES if run.options.train else ()
    print(cycles.refresh(run.warehouse, run.now, run.settings, candidates))


@command(
    option("table", help="one of the main tables, or a table's path under the root")
)
def unused(run: Run) -> None:
    """List a table's unreferenced folders for retention cleanup, without deleting them."""
    for folder in run.warehouse.table(run.options.table).unused_folders():
        print(folder)
