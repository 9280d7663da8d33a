"""Pipeline orchestration. Stages share only the warehouse, so each can also run independently."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from clippulse.functions.clock import to_utc_date, utc_now
from clippulse.jobs.bronze import IngestReport, ingest
from clippulse.jobs.gold import rebuild_features
from clippulse.jobs.predictions import append_scores
from clippulse.jobs.training import train_and_select
from clippulse.models.classifiers import CANDIDATES, Candidate
from clippulse.models.examples import SingleClassError
from clippulse.settings import DEFAULTS, Settings
from clippulse.streaming.bronze import ingest_new_files
from clippulse.streaming.posts import start_silver
from clippulse.streaming.runtime import StreamJob
from clippulse.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(seconds=30)


@dataclass(frozen=True)
class RefreshReport:
    """Ingest and scoring counts for a refresh, plus the Pareto front of any models trained."""

    run_time: datetime
    rows_appended: int
    videos_scored: int = 0
    front: tuple[str, ...] = ()

    def __str__(self) -> str:
        return (
            f"{self.run_time:%Y-%m-%d %H:%M:%S}: ingested {self.rows_appended} rows, scored "
            f"{self.videos_scored} videos, models on the front: {', '.join(self.front) or 'none'}"
        )


def ingest_landed(
    warehouse: Warehouse, now: datetime, settings: Settings = DEFAULTS
) -> IngestReport:
    """Ingest the whole landing folder, or only new files if ``new_files_only`` is set."""
    job = ingest_new_files if settings.new_files_only else ingest
    return job(warehouse, to_utc_date(now), settings)


def run_all(
    warehouse: Warehouse,
    now: datetime,
    settings: Settings = DEFAULTS,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> RefreshReport:
    """Run the bronze, silver, feature, training and scoring stages once on all landed data."""
    rows_appended = ingest_landed(warehouse, now, settings).rows_appended
    start_silver(warehouse, replace(settings, once=True)).finish()
    return RefreshReport(
        now, rows_appended, *_train_and_score(warehouse, now, settings, candidates)
    )


def refresh(
    warehouse: Warehouse,
    now: datetime,
    settings: Settings = DEFAULTS,
    candidates: Sequence[Candidate] = (),
) -> RefreshReport:
    """Run one batch refresh cycle, assuming the silver stream runs separately.

    Ingests landed data, rebuilds the features from the windows that have ended by ``now``,
    trains the candidates if any are given, and appends scores.
    """
    rows_appended = ingest_landed(warehouse, now, settings).rows_appended
    return RefreshReport(
        now,
        rows_appended,
        *_train_and_score(warehouse, now, settings, candidates, until=now),
    )


def run_refresh_loop(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    candidates: Sequence[Candidate] = CANDIDATES,
    period: timedelta = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = utc_now,
    before_cycle: Callable[[StreamJob], None] = StreamJob.check,
) -> Iterator[RefreshReport]:
    """Run the silver stream and refresh every ``period``, or immediately if a cycle overruns.

    Each cycle ingests only new files and yields a report. Closing the iterator stops the stream.
    Each table is updated atomically, so the dashboard can read at any time.
    """
    settings = replace(settings, new_files_only=True, once=False)
    with start_silver(warehouse, settings) as stream:
        while True:
            next_cycle_at = time.monotonic() + period.total_seconds()
            before_cycle(stream)
            yield refresh(warehouse, clock(), settings, candidates)
            time.sleep(max(next_cycle_at - time.monotonic(), 0))


def _train_and_score(
    warehouse: Warehouse,
    now: datetime,
    settings: Settings,
    candidates: Sequence[Candidate],
    until: datetime | None = None,
) -> tuple[int, tuple[str, ...]]:
    """Rebuild features, train and score. Return the score count and Pareto-optimal model names."""
    if not warehouse.silver.exists():
        log.warning("silver has no data yet, so features and scores have to wait")
        return 0, ()
    rebuild_features(warehouse, settings, until=until)
    pareto_front = _train_pareto_models(warehouse, candidates) if candidates else ()
    return append_scores(warehouse, now, settings).row_count, pareto_front


def _train_pareto_models(
    warehouse: Warehouse, candidates: Sequence[Candidate]
) -> tuple[str, ...]:
    try:
        results = train_and_select(warehouse, candidates)
    except SingleClassError as exc:
        log.warning("no models were trained, which the scores do not need: %s", exc)
        return ()
    return tuple(sorted(result.name for result in results.filter("on_front").collect()))
