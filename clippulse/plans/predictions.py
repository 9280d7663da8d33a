"""Plans for writing, serving and monitoring scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clippulse.functions.clock import utc_midnight
from clippulse.jobs.predictions import (
    append_scores,
    current_scores,
    upsert_current_scores,
)
from clippulse.plans.inputs import restore_warehouse
from clippulse.plans.sql_parts import PREDICTIONS
from clippulse.reports.scoring import drift_by_run, latest_run_pr_curve, aucpr_by_run
from clippulse.sources.archive import AS_OF, load
from clippulse.warehouse import Warehouse

# Runs from this timestamp onward are loaded first so that the serving table is usable sooner.
RECENT_RUNS_FROM = utc_midnight(date(2025, 3, 15))

_RUN_SCORES_SQL = f"""
    SELECT event_time, video_id, max(score) FILTER (NOT isnan(score)) AS score
    FROM ({PREDICTIONS}) WHERE video_id IS NOT NULL GROUP BY ALL
"""

_PR_CURVES_SQL = f"""
    SELECT event_time, row_number() OVER down AS position, score AS threshold, videos, positives,
           (sum(videos) OVER down)::BIGINT AS selected,
           (sum(positives) OVER down)::BIGINT AS true_positives,
           true_positives / selected AS precision,
           true_positives / nullif(sum(positives) OVER (PARTITION BY event_time), 0) AS recall
    FROM (SELECT event_time, score, count(*) AS videos, count(*) FILTER (label = 1) AS positives
          FROM ({_RUN_SCORES_SQL}) JOIN video_features USING (video_id)
          WHERE score IS NOT NULL GROUP BY ALL)
    WINDOW down AS (PARTITION BY event_time ORDER BY score DESC)
"""


def predictions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each video's formula-based score to the prediction log and return the full log."""
    warehouse = restore_warehouse(spark, data_dir, "features", changing=["predictions"])
    append_scores(warehouse, AS_OF)
    return warehouse.predictions.read()


PREDICTIONS_APPEND_SQL = f"""
{PREDICTIONS}
UNION ALL
SELECT video_id, reach / nullif(reach + 1, 0), TIMESTAMP '2025-03-20 12:00:00'
FROM (SELECT *, engagement_24h + 0.1::DOUBLE * uniq_authors_est AS reach FROM video_features)
"""


def current_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest scores into the serving table, loading recent runs before older ones."""
    warehouse = Warehouse.scratch(spark)
    log = load(spark, data_dir, "prediction_log")
    is_recent = col("event_time") >= lit(RECENT_RUNS_FROM)
    upsert_current_scores(warehouse, log.filter(is_recent))
    upsert_current_scores(warehouse, log.filter(~is_recent))
    return current_scores(warehouse).read()


CURRENT_SCORES_UPSERT_SQL = f"""
SELECT video_id, score, event_time FROM ({_RUN_SCORES_SQL})
QUALIFY event_time = max(event_time) OVER (PARTITION BY video_id)
"""


def prediction_aucpr_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the precision-recall curve against the gold labels."""
    log = load(spark, data_dir, "prediction_log")
    return aucpr_by_run(log, load(spark, data_dir, "video_features"))


PREDICTION_AUCPR_BY_RUN_SQL = f"""
SELECT event_time, sum(videos)::BIGINT AS videos, sum(positives)::BIGINT AS positives,
       sum(area) AS aucpr
FROM (SELECT *, (recall - lag(recall, 1, 0) OVER down)
                * (precision + lag(precision, 1, precision) OVER down) / 2 AS area
      FROM ({_PR_CURVES_SQL}) WINDOW down AS (PARTITION BY event_time ORDER BY position))
GROUP BY event_time
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's full precision-recall curve for threshold selection."""
    log = load(spark, data_dir, "prediction_log")
    return latest_run_pr_curve(log, load(spark, data_dir, "video_features"))


PRECISION_RECALL_CURVE_SQL = f"""
SELECT position, threshold, selected, true_positives, precision, recall FROM ({_PR_CURVES_SQL})
WHERE event_time = (SELECT max(event_time) FROM ({PREDICTIONS}))
"""


def score_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score drift and counts of added and removed videos between consecutive runs."""
    return drift_by_run(load(spark, data_dir, "prediction_log"))


SCORE_DRIFT_BY_RUN_SQL = f"""
WITH scores AS (SELECT *, dense_rank() OVER (ORDER BY event_time) AS run FROM ({_RUN_SCORES_SQL}))
SELECT max(now.event_time) AS event_time, count(now.video_id) AS videos,
       count(*) FILTER (past.video_id IS NULL) AS new_videos,
       count(*) FILTER (now.video_id IS NULL) AS lost_videos,
       avg(now.score) AS mean_score, avg(abs(now.score - past.score)) AS mean_abs_change
FROM scores AS now
FULL JOIN scores AS past ON now.video_id = past.video_id AND now.run = past.run + 1
GROUP BY coalesce(now.run, past.run + 1) HAVING videos > 0
"""
