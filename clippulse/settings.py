"""Settings for all jobs. Each is also a command-line option of the same name."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any


def _setting(default: Any, help_text: str) -> Any:
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Settings:
    """Job configuration for ingestion, sampling, windowing, labelling, scoring and streaming."""

    source: str = _setting("mock_api", "tag stamped on ingested rows")
    language: str = _setting(
        "en", "the one language tag that counts towards engagement"
    )
    lookback_days: int = _setting(
        7, "days for which a post or an active video counts as recent"
    )
    new_files_only: bool = _setting(
        False, "ingest only the files that no earlier such run read"
    )
    sample_key: str = _setting("video_id", "column whose values are sampled separately")
    sample_size: int = _setting(
        50, "rows sampled per value of the sample key; 0 for none"
    )
    sample_buckets: int = _setting(
        16, "subfolders of a sample; fixed once samples are stored"
    )
    seed: int = _setting(42, "seed of the samples")
    watermark_delay: timedelta = _setting(
        timedelta(minutes=10), "how late a post may arrive"
    )
    keep_late: bool = _setting(
        False, "store the posts that the silver stream drops as late"
    )
    window_size: timedelta = _setting(timedelta(hours=1), "length of a metrics window")
    window_slide: timedelta = _setting(
        timedelta(minutes=5), "time between window starts"
    )
    quantile: float = _setting(
        0.9, "engagement quantile from which a video is labelled 1"
    )
    rank_error: float = _setting(
        0.001, "greatest rank error of an approximate quantile"
    )
    author_weight: float = _setting(
        0.1, "weight of a distinct author in the engagement score"
    )
    once: bool = _setting(
        False, "stop a stream after the input that was there at its start"
    )
    trigger_interval: timedelta = _setting(
        timedelta(0), "least time between a stream's batches"
    )
    max_batch_bytes: int = _setting(
        0, "input per streaming batch; 0 takes all that has landed"
    )

    def __post_init__(self) -> None:
        second = timedelta(seconds=1)
        if not timedelta(0) < self.window_slide <= self.window_size:
            raise ValueError(
                "window_slide must be positive and no longer than window_size"
            )
        if (
            self.window_size % second
            or self.window_slide % second
            or self.watermark_delay % second
        ):
            raise ValueError(
                "window_size, window_slide and watermark_delay must be whole seconds"
            )
        if (
            self.watermark_delay < timedelta(0)
            or min(self.lookback_days, self.sample_size) < 0
        ):
            raise ValueError(
                "watermark_delay, lookback_days and sample_size must not be negative"
            )
        if self.sample_buckets < 1:
            raise ValueError("sample_buckets must be positive")
        if not 0 < self.quantile <= 1 or not 0 < self.rank_error < 1:
            raise ValueError("quantile and rank_error must lie between 0 and 1")


DEFAULTS = Settings()
