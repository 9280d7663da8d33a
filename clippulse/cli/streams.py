"""CLI commands for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clippulse import schemas
from clippulse.cli.command import Run, command, duration, option, show
from clippulse.functions.clock import to_utc_date
from clippulse.jobs.training import MODEL_RESULTS, SERVING_LOGISTIC, load_model
from clippulse.refresh import REFRESH_INTERVAL, run_refresh_loop
from clippulse.reports.dashboard import get_summary_metrics
from clippulse.sources.landing import stream_posts
from clippulse.streaming import bronze, posts, scores, summaries
from clippulse.streaming.alerts import BREAKOUT_ALERTS, start_breakout_alerts
from clippulse.streaming.following import stream_appends


def _stream_post_ids(run: Run) -> DataFrame:
    spark = run.warehouse.spark
    folder = run.warehouse.landing
    return stream_posts(
        spark, folder, ("post_id", "video_id"), run.settings.max_batch_bytes
    )


def _stream_silver_windows(run: Run, job: str) -> DataFrame:
    return stream_appends(
        run.warehouse.silver, schemas.SILVER, run.warehouse.checkpoint(job)
    )


def _stream_model_results(run: Run) -> DataFrame:
    checkpoint = run.warehouse.checkpoint(summaries.MODEL_FRONT)
    return stream_appends(
        run.warehouse.table(MODEL_RESULTS), schemas.MODEL_RESULT, checkpoint
    )


STREAMS = {
    "bronze": lambda run: bronze.start_bronze(
        run.warehouse, run.settings, day=run.day if run.settings.once else None
    ),
    "silver": lambda run: posts.start_silver(run.warehouse, run.settings),
    "clean-posts": lambda run: posts.start_clean_posts(run.warehouse, run.settings),
    "late-posts": lambda run: posts.start_late_posts(run.warehouse, run.settings),
    "hourly-leaders": lambda run: posts.start_hourly_leaders(
        run.warehouse, run.settings
    ),
    "standing-sample": lambda run: summaries.start_standing_sample(
        run.warehouse, _stream_post_ids(run), run.settings
    ),
    "frequent-videos": lambda run: summaries.start_frequent_videos(
        run.warehouse, _stream_post_ids(run), run.settings
    ),
    "model-front": lambda run: summaries.start_model_front(
        run.warehouse, _stream_model_results(run), run.settings
    ),
    "running-scores": lambda run: scores.start_running_scores(
        run.warehouse, _stream_silver_windows(run, scores.RUNNING_SCORES), run.settings
    ),
    "model-scores": lambda run: scores.start_model_scores(
        run.warehouse,
        _stream_silver_windows(run, scores.MODEL_SCORES),
        load_model(run.warehouse, SERVING_LOGISTIC)[1],
        run.settings,
    ),
    "breakout-alerts": lambda run: start_breakout_alerts(
        run.warehouse, _stream_silver_windows(run, BREAKOUT_ALERTS), run.settings
    ),
}


@command(option("job", choices=list(STREAMS)))
def stream(run: Run) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = STREAMS[run.options.job](run)
    if run.settings.once:
        job.finish()
    else:
        job.wait()


@command(
    option(
        "--period",
        type=duration,
        default=REFRESH_INTERVAL,
        help="time from one cycle to the next",
    )
)
def live(run: Run) -> None:
    """Run the silver stream and batch loop until stopped, showing summary metrics each cycle."""
    for report in run_refresh_loop(
        run.warehouse, run.settings, period=run.options.period
    ):
        print(report)
        if report.videos_scored:
            show(
                "Headline",
                get_summary_metrics(
                    run.warehouse, to_utc_date(report.run_time), run.settings
                ),
            )
