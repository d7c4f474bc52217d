"""Workout classification jobs over the stored tables under ``root``.

The classifier considers runs since 2020-01-01 and their sensor samples. Jobs
that store labels write a new ``run_types`` version to a fresh folder in the
session's shared checkpoint location (``spark.checkpoint.dir``) and return a
scan of it; the stored input is never overwritten.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.functions import numbers, times
from stridelab.operators import classify as ops
from stridelab.operators import kmeans, merge, quantiles, reports, routes, trends
from stridelab.operators import samples as samples_ops
from stridelab.operators.samples import stream_features
from stridelab.sources.tables import current_parts, derived_table, load_table, write_new_version, write_version

DEFAULT_NOW = dt.datetime(2025, 6, 1, 0, 0, 0)

# Modules whose code computes the stored features and clusters.
CODE = (ops, kmeans, quantiles, samples_ops, trends, numbers, times)


def sample_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every run's samples: those that a store keeps, else made from the samples."""
    if current_parts(spark, root, "run_statistics"):
        return load_table(spark, root, "run_statistics")
    return stream_features(load_table(spark, root, "run_streams"))


def stable_features(spark: SparkSession, root: str,
                    runs: DataFrame | None = None) -> DataFrame:
    """Classifier features written once per version of the input tables.

    Clustering reads the features several times (gates, residual runs,
    scaling, profiles) and several jobs cluster the same runs; the features
    are stored under a digest of the runs and samples files, so the sample
    aggregation runs once per data version and the iterative fit starts from
    a short lineage. The run-level base is cached only while it is written.
    ``runs`` optionally supplies the runs since the cutoff already in hand.
    """
    cached: list[DataFrame] = []

    def build() -> DataFrame:
        since = runs if runs is not None else trends.runs_since(load_table(spark, root, "runs"))
        base = ops.base_features(since, sample_statistics(spark, root))
        cached.append(base.persist(StorageLevel.MEMORY_AND_DISK))
        return ops.derive_and_impute(cached[0])

    feats = derived_table(spark, root, "classifier_features", ["runs", "run_streams"], build,
                          code=CODE)
    for base in cached:
        base.unpersist()
    return feats


def run_features(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen classifier features of every run since 2020."""
    return stable_features(spark, root)


def rule_labels(spark: SparkSession, root: str) -> DataFrame:
    """First matching workout rule of every run since 2020."""
    return ops.rule_labels(stable_features(spark, root))


def _residual(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    feats = stable_features(spark, root)
    return feats, ops.residual_runs(ops.with_rule_labels(feats))


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Robust-scaled features of each athlete's rule-unmatched runs."""
    _, residual = _residual(spark, root)
    return ops.robust_scale(residual)


def stable_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Residual-run clusters written once per version of the input tables.

    The profiles, the labels, the stored labels and the dashboard all name the
    same clusters; fitting once per data version keeps them consistent and
    runs the k-means passes once.
    """
    feats = stable_features(spark, root)
    return derived_table(spark, root, "residual_clusters", ["runs", "run_streams"],
                         lambda: ops.residual_clusters(feats), code=CODE)


def cluster_residual(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k = 4) cluster of each athlete's rule-unmatched runs."""
    return stable_clusters(spark, root)


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled means and names of each athlete's residual clusters."""
    return ops.cluster_profiles(stable_clusters(spark, root), stable_features(spark, root))


def classify_runs(spark: SparkSession, root: str) -> DataFrame:
    """Workout type of every run since 2020: rules, then named clusters."""
    return ops.classify_runs(stable_features(spark, root),
                             assigned=stable_clusters(spark, root))


def choose_k(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's cluster count by best silhouette."""
    return ops.choose_k(stable_features(spark, root))


def store_rule_labels(spark: SparkSession, root: str,
                      now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Upsert rule labels into a new version of ``run_types``."""
    labels = ops.rule_labels(stable_features(spark, root)).filter("run_type IS NOT NULL")
    stored = merge.upsert_run_types(load_table(spark, root, "run_types"), labels, now)
    return write_new_version(stored, "run_types")


def classify_and_store_labels(spark: SparkSession, root: str,
                              now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Classify every run since 2020 and upsert the labels into a new
    version of ``run_types`` with one classification time."""
    return spark.read.parquet(write_labels(spark, root, now))


def write_labels(spark: SparkSession, root: str, now: dt.datetime) -> str:
    """Write ``run_types`` with a fresh label for every run since 2020; return its folder."""
    labels = classify_runs(spark, root)
    stored = merge.upsert_run_types(load_table(spark, root, "run_types"), labels, now)
    return write_version(stored, "run_types")


def dashboard_refresh(spark: SparkSession, root: str,
                      now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Refresh the whole dashboard and return its run listing.

    Classifies runs since 2020, stores the labels, and writes the listing,
    monthly trends, weekly distance, last run and route heat cells as new
    table versions. Runs and samples are each scanned at most once: the runs
    since the cutoff are persisted and shared by every output, and the
    classifier features are built from them (or reused while the tables are
    unchanged).
    """
    runs = trends.runs_since(load_table(spark, root, "runs")).persist(StorageLevel.MEMORY_AND_DISK)
    feats = stable_features(spark, root, runs)
    clusters = derived_table(spark, root, "residual_clusters", ["runs", "run_streams"],
                             lambda: ops.residual_clusters(feats), code=CODE)
    labels = ops.classify_runs(feats, assigned=clusters)
    stored = write_new_version(
        merge.upsert_run_types(load_table(spark, root, "run_types"), labels, now), "run_types")
    fresh = stored.join(runs.select("activity_id"), "activity_id", "left_semi")
    outputs = {
        "monthly_trends": trends.monthly_trends(runs),
        "weekly_distance": trends.weekly_distance(runs),
        "last_run": trends.last_run(runs),
        "route_heat_cells": routes.route_heat_cells(routes.route_point_units(runs)),
        "run_table": reports.run_table(runs, fresh),
    }
    # The five outputs are independent jobs over the cached runs; submitting
    # them together lets the scheduler fill the cluster with all of them.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        written = dict(zip(outputs, pool.map(lambda item: write_new_version(item[1], item[0]),
                                             outputs.items())))
    runs.unpersist()
    # A scan doesn't keep the order in which the files were written.
    return written["run_table"].orderBy(F.col("start_date_local").desc(), F.col("activity_id").desc())


# DuckDB statements of the same results, over views named like the tables.

_FEATURE_NAMES = ops.FEATURES

RUN_FEATURES_SQL = """
WITH k AS (
  SELECT *, heartrate - LAG(heartrate) OVER (PARTITION BY activity_id
                                             ORDER BY time_sec, stream_index) AS dhr,
         1000.0 / (60.0 * velocity_smooth) AS p
  FROM run_streams
  WHERE velocity_smooth > 0 AND velocity_smooth < 20 AND heartrate > 0 AND heartrate < 250),
a AS (
  SELECT activity_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE heartrate > 141) AS hi,
         COUNT(*) FILTER (WHERE dhr > 15) AS spikes, stddev_pop(p) AS sdp, AVG(p) AS mp,
         stddev_pop(heartrate) AS sdh, AVG(velocity_smooth) AS av, AVG(heartrate) AS ah
  FROM k GROUP BY activity_id),
s AS (
  SELECT activity_id, av, ah,
         CASE WHEN n > 10 THEN LEAST(sdp / mp, 2.0) END AS pace_cv,
         CASE WHEN n > 10 AND ah BETWEEN 50 AND 220 THEN LEAST(sdh / ah, 1.0) END AS hr_cv,
         spikes / n AS spike_rate, hi / n AS high_pct,
         CASE WHEN hi = 0 THEN 0.0 WHEN n - hi = 0 THEN NULL ELSE hi / (n - hi) END AS wrr
  FROM a),
j AS (
  SELECT r.activity_id, r.athlete_id, r.distance_km, r.moving_time_min AS duration_min,
         COALESCE(r.pace_min_per_km,
                  CASE WHEN s.av > 0 THEN 1000.0 / (60.0 * s.av) END) AS avg_pace,
         COALESCE(r.total_elevation_gain_m, 0.0) AS elevation_gain,
         COALESCE(r.average_heartrate, s.ah) AS avg_hr,
         COALESCE(s.pace_cv, 0.0) AS pace_variability, COALESCE(s.hr_cv, 0.0) AS hr_variability,
         COALESCE(s.spike_rate, 0.0) AS effort_spikes,
         COALESCE(s.high_pct, 0.0) AS high_intensity_time,
         COALESCE(s.wrr, 0.0) AS work_rest_ratio
  FROM runs r LEFT JOIN s USING (activity_id)
  WHERE r.start_date_local >= TIMESTAMP '2020-01-01 00:00:00'),
pm AS (SELECT athlete_id, median(avg_pace) AS m FROM j GROUP BY 1),
d AS (
  SELECT j.*, j.avg_pace / NULLIF(pm.m, 0) AS pace_per_km_norm,
         j.distance_km / NULLIF(j.duration_min / 60.0, 0) AS distance_duration_ratio,
         CASE WHEN j.avg_hr > 0 THEN j.avg_hr / 185.0 ELSE 0.0 END AS hr_intensity,
         0.4 * j.pace_variability + 0.3 * j.hr_variability + 0.3 * j.effort_spikes
           AS variability_score
  FROM j LEFT JOIN pm USING (athlete_id)),
f AS (SELECT *, 0.6 * hr_intensity + 0.4 * high_intensity_time AS intensity_score FROM d),
med AS (SELECT athlete_id, """ + ", ".join(
    f"median({c}) AS m_{c}" for c in _FEATURE_NAMES) + """ FROM f GROUP BY 1)
SELECT f.activity_id, f.athlete_id, """ + ", ".join(
    f"COALESCE(f.{c}, med.m_{c}) AS {c}" for c in _FEATURE_NAMES) + """
FROM f LEFT JOIN med USING (athlete_id)
"""

RULE_LABELS_SQL = f"""
WITH f AS ({RUN_FEATURES_SQL}),
c AS (
  SELECT activity_id, athlete_id,
    CASE
      WHEN distance_km >= 15 THEN 1
      WHEN distance_km <= 6 AND variability_score > 0.25 AND work_rest_ratio > 0.23
           AND high_intensity_time > 0.18 THEN 2
      WHEN distance_km <= 6 AND variability_score > 0.3 AND avg_pace < 5.5
           AND intensity_score < 0.5 THEN 3
      WHEN distance_km <= 6 AND variability_score < 0.2 AND intensity_score < 0.6 THEN 4
      WHEN distance_km >= 5 AND avg_pace >= 5.5 AND avg_pace <= 6.3
           AND variability_score < 0.25 THEN 5
      WHEN distance_km > 4 AND distance_km <= 12 AND variability_score > 0.4 THEN 6
      WHEN distance_km <= 8 AND intensity_score > 0.75 THEN 7
      WHEN distance_km > 6 AND variability_score > 0.3 AND intensity_score > 0.5 THEN 8
      WHEN distance_km <= 6 AND variability_score > 0.3 AND intensity_score < 0.5 THEN 9
    END AS rule
  FROM f)
SELECT activity_id, athlete_id, CAST(rule AS INTEGER) AS rule,
       CASE rule WHEN 1 THEN 'long run' WHEN 2 THEN 'interval' WHEN 3 THEN 'interval'
                 WHEN 4 THEN 'easy run' WHEN 5 THEN 'tempo run' WHEN 6 THEN 'tempo run'
                 WHEN 7 THEN 'speed work' WHEN 8 THEN 'tempo run' WHEN 9 THEN 'interval'
       END AS run_type
FROM c
"""

STORE_RULE_LABELS_SQL = f"""
WITH labels AS (SELECT * FROM ({RULE_LABELS_SQL}) WHERE run_type IS NOT NULL)
SELECT activity_id, athlete_id, run_type, classified_at FROM run_types
WHERE activity_id NOT IN (SELECT activity_id FROM labels)
UNION ALL
SELECT activity_id, athlete_id, run_type,
       TIMESTAMPTZ '2025-06-01 00:00:00+00' AS classified_at
FROM labels
"""
