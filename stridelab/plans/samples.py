"""Sensor-sample jobs over the stored ``run_streams`` table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelab.operators import efforts
from stridelab.operators import samples as ops
from stridelab.sources.tables import load_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "run_streams")


def valid_samples(spark: SparkSession, root: str, profile: str = "features") -> DataFrame:
    """Samples passing a named plausibility profile (default ``features``)."""
    return ops.valid_samples(_samples(spark, root), profile)


def stream_pace(spark: SparkSession, root: str) -> DataFrame:
    """Pace of every stored sample."""
    return ops.stream_pace(_samples(spark, root))


def heart_rate_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate change between consecutive plausible samples."""
    return ops.heart_rate_deltas(_samples(spark, root))


def stream_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-run variability and intensity statistics."""
    return ops.stream_features(_samples(spark, root))


def stream_features_strict(spark: SparkSession, root: str) -> DataFrame:
    """Stricter per-run statistics for runs with more than 20 plausible samples."""
    return ops.stream_features_strict(_samples(spark, root))


def samples_with_stats(spark: SparkSession, root: str) -> DataFrame:
    """Plausible samples with their run's statistics."""
    return ops.samples_with_stats(_samples(spark, root))


def run_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Distance-indexed smoothed pace and heart-rate profile of every run."""
    return ops.run_profiles(_samples(spark, root))


def run_profiles_by_athlete_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly means of smoothed pace and heart rate, for a chart of training intensity."""
    return ops.weekly_profiles(run_profiles(spark, root), load_table(spark, root, "runs"))


def best_efforts(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's fastest 5K, 10K, half marathon and marathon within any run."""
    return efforts.best_efforts(load_table(spark, root, "runs"), _samples(spark, root))


# DuckDB statements of the same results, over views named like the tables.

_FEATURES_KEEP = ("velocity_smooth > 0 AND velocity_smooth < 20 "
                  "AND heartrate > 0 AND heartrate < 250")
_STRICT_KEEP = ("velocity_smooth > 0.5 AND velocity_smooth < 15 "
                "AND heartrate >= 60 AND heartrate <= 220")

VALID_SAMPLES_SQL = f"SELECT * FROM run_streams WHERE {_FEATURES_KEEP}"

STREAM_PACE_SQL = """
SELECT activity_id, stream_index, time_sec,
       CASE WHEN velocity_smooth > 0 THEN 1000.0 / (60.0 * velocity_smooth) END
         AS pace_min_per_km
FROM run_streams
"""

HEART_RATE_DELTAS_SQL = f"""
SELECT activity_id, stream_index, time_sec, heartrate,
       heartrate - LAG(heartrate) OVER (PARTITION BY activity_id
                                        ORDER BY time_sec, stream_index) AS hr_delta
FROM run_streams WHERE {_FEATURES_KEEP}
"""

STREAM_FEATURES_SQL = f"""
WITH k AS (
  SELECT *, heartrate - LAG(heartrate) OVER (PARTITION BY activity_id
                                             ORDER BY time_sec, stream_index) AS dhr,
         1000.0 / (60.0 * velocity_smooth) AS p
  FROM run_streams WHERE {_FEATURES_KEEP}),
a AS (
  SELECT activity_id, MAX(athlete_id) AS athlete_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE heartrate > 141) AS hi,
         COUNT(*) FILTER (WHERE dhr > 15) AS spikes,
         stddev_pop(p) AS sdp, AVG(p) AS mp, stddev_pop(heartrate) AS sdh,
         AVG(velocity_smooth) AS avg_velocity_smooth, AVG(heartrate) AS avg_heartrate_stream
  FROM k GROUP BY activity_id)
SELECT activity_id, athlete_id,
       CASE WHEN n > 10 THEN LEAST(sdp / mp, 2.0) END AS pace_cv,
       CASE WHEN n > 10 AND avg_heartrate_stream BETWEEN 50 AND 220
            THEN LEAST(sdh / avg_heartrate_stream, 1.0) END AS hr_cv,
       spikes / n AS effort_spike_rate, hi / n AS high_intensity_pct,
       CASE WHEN hi = 0 THEN 0.0 WHEN n - hi = 0 THEN NULL ELSE hi / (n - hi) END
         AS work_rest_ratio,
       avg_velocity_smooth, avg_heartrate_stream
FROM a
"""

STREAM_FEATURES_STRICT_SQL = f"""
WITH k AS (
  SELECT *, heartrate - LAG(heartrate) OVER (PARTITION BY activity_id
                                             ORDER BY time_sec, stream_index) AS dhr
  FROM run_streams WHERE {_STRICT_KEEP}),
a AS (
  SELECT activity_id, MAX(athlete_id) AS athlete_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE heartrate > 141) AS hi,
         COUNT(*) FILTER (WHERE dhr > 10) AS spikes,
         stddev_pop(velocity_smooth) AS sdv, stddev_pop(heartrate) AS sdh,
         AVG(velocity_smooth) AS avg_velocity_smooth, AVG(heartrate) AS avg_heartrate_stream
  FROM k GROUP BY activity_id)
SELECT activity_id, athlete_id,
       LEAST(sdv / avg_velocity_smooth, 1.5) AS pace_cv,
       LEAST(sdh / avg_heartrate_stream, 0.8) AS hr_cv,
       spikes / n AS effort_spike_rate, hi / n AS high_intensity_pct,
       CASE WHEN n - hi = 0 THEN 0.0 ELSE hi / (n - hi) END AS work_rest_ratio,
       avg_velocity_smooth, avg_heartrate_stream
FROM a WHERE n > 20
"""

SAMPLES_WITH_STATS_SQL = f"""
WITH k AS (SELECT * FROM run_streams WHERE {_STRICT_KEEP}),
s AS (
  SELECT activity_id, COUNT(*) AS total_points, AVG(velocity_smooth) AS avg_velocity,
         AVG(heartrate) AS avg_hr, stddev_pop(velocity_smooth) AS vel_stddev,
         stddev_pop(heartrate) AS hr_stddev
  FROM k GROUP BY activity_id HAVING COUNT(*) > 20)
SELECT k.activity_id, k.time_sec, k.heartrate, k.velocity_smooth,
       k.heartrate - LAG(k.heartrate) OVER (PARTITION BY k.activity_id
                                            ORDER BY k.time_sec, k.stream_index) AS hr_change,
       s.total_points, s.avg_velocity, s.avg_hr, s.vel_stddev, s.hr_stddev
FROM k JOIN s USING (activity_id)
"""

RUN_PROFILES_SQL = """
WITH d AS (
  SELECT activity_id, athlete_id, stream_index, time_sec, heartrate, velocity_smooth AS v,
         1000.0 / (60.0 * velocity_smooth) AS pace
  FROM run_streams
  WHERE velocity_smooth > 0 AND heartrate > 60 AND heartrate < 220
    AND 1000.0 / (60.0 * velocity_smooth) > 2 AND 1000.0 / (60.0 * velocity_smooth) < 20),
g AS (
  SELECT *, COALESCE(time_sec - LAG(time_sec) OVER (PARTITION BY activity_id
                                                    ORDER BY time_sec, stream_index), 0) AS dt
  FROM d),
i AS (
  SELECT *, SUM(v * dt / 1000.0) OVER (PARTITION BY activity_id ORDER BY time_sec, stream_index
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS km
  FROM g)
SELECT activity_id, athlete_id, time_sec, km, pace, heartrate,
       AVG(pace) OVER w AS smoothed_pace, AVG(heartrate) OVER w AS smoothed_hr
FROM i WHERE pace > 3 AND pace < 12
WINDOW w AS (PARTITION BY activity_id ORDER BY time_sec, stream_index
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

RUN_PROFILES_BY_ATHLETE_WEEK_SQL = f"""
SELECT r.athlete_id, CAST(date_trunc('week', r.start_date_local) AS DATE) AS week_start,
       AVG(p.smoothed_pace) AS avg_smoothed_pace, AVG(p.smoothed_hr) AS avg_smoothed_hr
FROM ({RUN_PROFILES_SQL}) p JOIN runs r USING (activity_id)
WHERE r.start_date_local IS NOT NULL
GROUP BY 1, 2
"""

BEST_EFFORTS_SQL = """
WITH races(race, metres) AS (
  VALUES ('5K', 5000), ('10K', 10000), ('Half Marathon', 21100), ('Marathon', 42200)),
glitches AS (SELECT DISTINCT activity_id, time_sec FROM run_streams WHERE velocity_smooth >= 20),
points AS (
  SELECT s.activity_id, s.time_sec, s.distance_m, COUNT(g.time_sec) AS part
  FROM (SELECT DISTINCT activity_id, time_sec, distance_m FROM run_streams
        WHERE distance_m IS NOT NULL) s
  LEFT JOIN glitches g ON g.activity_id = s.activity_id AND g.time_sec <= s.time_sec
  GROUP BY 1, 2, 3),
stretches AS (
  SELECT a.activity_id, r.race, r.metres, MIN(b.time_sec - a.time_sec) AS seconds
  FROM points a
  JOIN points b ON b.activity_id = a.activity_id AND b.part = a.part AND b.time_sec > a.time_sec
  JOIN races r ON b.distance_m - a.distance_m >= r.metres
  GROUP BY 1, 2, 3)
SELECT athlete_id, race, activity_id, CAST(seconds AS BIGINT) AS seconds,
       seconds / 60 / (metres / 1000) AS pace_min_per_km
FROM stretches JOIN runs USING (activity_id)
QUALIFY row_number() OVER (PARTITION BY athlete_id, race ORDER BY seconds, activity_id) = 1
"""
