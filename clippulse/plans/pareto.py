"""Plans for model Pareto fronts and video skyline queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clippulse.plans.sql_parts import DEDUPLICATED_POSTS, MEASURED_RESULTS
from clippulse.reports.model_history import (
    best_models,
    shortlist,
    compute_dominance_by_run,
    approximate_pareto_front,
)
from clippulse.reports.standouts import daily_standouts, find_skyline_videos
from clippulse.sources.archive import load

_DOMINATES_SQL = """
    rival.aucpr >= own.aucpr AND rival.latency_ms <= own.latency_ms
    AND rival.feat_count <= own.feat_count
    AND (rival.aucpr > own.aucpr OR rival.latency_ms < own.latency_ms
         OR rival.feat_count < own.feat_count)
"""


def model_pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal models across all runs by AUCPR, latency and feature count."""
    return best_models(load(spark, data_dir, "model_results"))


MODEL_PARETO_FRONT_SQL = f"""
WITH results AS ({MEASURED_RESULTS})
FROM results AS own ANTI JOIN results AS rival ON {_DOMINATES_SQL}
"""


def model_pareto_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model, count the models in the same training run that dominate it."""
    return compute_dominance_by_run(load(spark, data_dir, "model_results"))


MODEL_PARETO_BY_RUN_SQL = f"""
WITH results AS ({MEASURED_RESULTS})
SELECT own.result_id, own.run_id, own.name, count(rival.result_id) AS dominated_by,
       count(rival.result_id) = 0 AS on_front
FROM results AS own LEFT JOIN results AS rival ON rival.run_id = own.run_id AND {_DOMINATES_SQL}
GROUP BY ALL
"""


def model_pareto_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by non-dominated sorting and return the first five Pareto fronts."""
    return shortlist(load(spark, data_dir, "model_results"))


MODEL_PARETO_LAYERS_SQL = f"""
WITH RECURSIVE at_least AS (
    SELECT *, 1 AS layer FROM ({MEASURED_RESULTS})
    UNION ALL
    SELECT own.* REPLACE (own.layer + 1 AS layer)
    FROM at_least AS own SEMI JOIN at_least AS rival ON {_DOMINATES_SQL} WHERE own.layer <= 5)
SELECT result_id, run_id, name, aucpr, latency_ms, feat_count, max(layer) AS layer
FROM at_least GROUP BY ALL HAVING max(layer) <= 5
"""


def model_pareto_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small set of models that approximates the Pareto front to within 0.01 AUCPR."""
    return approximate_pareto_front(load(spark, data_dir, "model_results"))


def video_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mixed (highest engagement, fewest authors) video skylines."""
    return find_skyline_videos(load(spark, data_dir, "video_features"))


VIDEO_SKYLINE_SQL = """
WITH signed AS (
    SELECT *, if(direction = 'min', -1, 1) * engagement_24h::HUGEINT AS x,
              if(direction = 'max', 1, -1) * uniq_authors_est::HUGEINT AS y
    FROM (SELECT *, unnest(['max', 'min', 'mixed']) AS direction FROM video_features
          WHERE video_id IS NOT NULL AND uniq_authors_est IS NOT NULL))
SELECT direction, video_id, engagement_24h, uniq_authors_est
FROM signed AS own ANTI JOIN (SELECT DISTINCT direction, x, y FROM signed) AS rival
  ON rival.direction = own.direction AND rival.x >= own.x AND rival.y >= own.y
 AND rival.x + rival.y > own.x + own.y
"""


def daily_video_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's non-dominated videos by post count, author count and active hours."""
    return daily_standouts(load(spark, data_dir, "posts"))


DAILY_VIDEO_SKYLINE_SQL = f"""
WITH days AS (
    SELECT make_timestamp(second * 1000000)::DATE AS event_date, video_id,
           count(*) AS post_count, count(DISTINCT author_id) AS authors,
           count(DISTINCT hour(make_timestamp(second * 1000000)))::INT AS active_hours
    FROM ({DEDUPLICATED_POSTS}) WHERE ts IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL)
FROM days AS own ANTI JOIN days AS rival
  ON rival.event_date = own.event_date AND rival.post_count >= own.post_count
 AND rival.authors >= own.authors AND rival.active_hours >= own.active_hours
 AND rival.post_count + rival.authors + rival.active_hours
     > own.post_count + own.authors + own.active_hours
"""
