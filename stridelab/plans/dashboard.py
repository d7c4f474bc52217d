"""Dashboard jobs over the stored tables under ``root``.

Each job reads the tables it needs with their fixed schemas, applies the
dashboard cutoff where the dashboard does, and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelab.operators import lookups, routes, trends
from stridelab.plans.sync import START_POINT_TEMPLATE_SQL
from stridelab.sources.tables import load_table


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "runs")


def _dashboard_runs(spark: SparkSession, root: str) -> DataFrame:
    return trends.runs_since(_runs(spark, root))


def runs_since_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Runs the dashboard and classifier consider: started on or after 2020-01-01."""
    return _dashboard_runs(spark, root)


def calendar_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Training week (Monday) and month of every stored run."""
    return trends.calendar_buckets(_runs(spark, root))


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distance and unweighted mean pace per athlete since 2020."""
    return trends.monthly_trends(_dashboard_runs(spark, root))


def weekly_distance(spark: SparkSession, root: str) -> DataFrame:
    """Weekly distance, run count and running total per athlete since 2020."""
    return trends.weekly_distance(_dashboard_runs(spark, root))


def training_load(spark: SparkSession, root: str) -> DataFrame:
    """Every athlete's distance day by day, rest days included, over 7 and 28 days."""
    return trends.training_load(_runs(spark, root))


def last_run(spark: SparkSession, root: str) -> DataFrame:
    """Most recent run start per athlete since 2020."""
    return trends.last_run(_dashboard_runs(spark, root))


def relative_pace(spark: SparkSession, root: str) -> DataFrame:
    """Pace relative to the athlete's exact median pace, runs since 2020."""
    return trends.relative_pace(_dashboard_runs(spark, root))


def relative_pace_approx(spark: SparkSession, root: str) -> DataFrame:
    """Pace relative to an approximate per-athlete median, runs since 2020."""
    return trends.relative_pace_approx(_dashboard_runs(spark, root))


def pace_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-athlete pace quartiles, runs since 2020."""
    return trends.pace_quartiles_approx(_dashboard_runs(spark, root))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return trends.labelled_runs(_dashboard_runs(spark, root), load_table(spark, root, "run_types"))


def run_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored-label counts per athlete since 2020."""
    return trends.run_type_counts(_labelled(spark, root))


def run_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-label distance, duration and pace summary per athlete since 2020."""
    return trends.run_type_summary(_labelled(spark, root))


def weekly_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Stored-label counts per athlete and week since 2020."""
    return trends.weekly_type_mix(_labelled(spark, root))


def start_points(spark: SparkSession, root: str) -> DataFrame:
    """Start coordinates of every stored run, from its route."""
    return routes.start_points(_runs(spark, root))


def route_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point of every stored well-formed route."""
    return routes.route_points(_runs(spark, root))


def route_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of every stored well-formed route."""
    return routes.route_bounds(_runs(spark, root))


def route_heat_cells(spark: SparkSession, root: str) -> DataFrame:
    """Route point density per athlete on a 0.01 degree grid, runs since 2020."""
    return routes.route_heat_cells(routes.route_point_units(_dashboard_runs(spark, root)))


def runs_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its stored weather measures."""
    return lookups.runs_with_weather(_runs(spark, root), load_table(spark, root, "weather_by_run"))


def runs_with_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Every run with the readiness scores of its calendar day."""
    return lookups.runs_with_readiness(_runs(spark, root), load_table(spark, root, "readiness"))


def run_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its stored label and complete weather."""
    return lookups.run_detail(_runs(spark, root), load_table(spark, root, "weather_by_run"),
                              load_table(spark, root, "run_types"))


# DuckDB statements of the same results, over views named like the tables.
# They state each result independently of the Spark plan and are compared with
# it in the tests.

RUNS_SINCE_CUTOFF_SQL = """
SELECT * FROM runs WHERE start_date_local >= TIMESTAMP '2020-01-01 00:00:00'
"""

CALENDAR_BUCKETS_SQL = """
SELECT activity_id, athlete_id,
       CAST(date_trunc('week', start_date_local) AS DATE) AS week_start,
       strftime(start_date_local, '%Y-%m') AS year_month
FROM runs WHERE start_date_local IS NOT NULL
"""

MONTHLY_TRENDS_SQL = """
SELECT athlete_id, strftime(start_date_local, '%Y-%m') AS year_month,
       COALESCE(SUM(distance_km), 0.0) AS total_km, AVG(pace_min_per_km) AS mean_pace
FROM runs WHERE start_date_local >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

WEEKLY_DISTANCE_SQL = """
WITH weekly AS (
  SELECT athlete_id, CAST(date_trunc('week', start_date_local) AS DATE) AS week_start,
         COALESCE(SUM(distance_km), 0.0) AS total_km, COUNT(distance_km) AS n_runs
  FROM runs WHERE start_date_local >= TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY 1, 2)
SELECT athlete_id, week_start, total_km, n_runs,
       SUM(total_km) OVER (PARTITION BY athlete_id ORDER BY week_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_km
FROM weekly
"""

TRAINING_LOAD_SQL = """
WITH daily AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS day, SUM(distance_km) AS km
  FROM runs WHERE start_date_local IS NOT NULL GROUP BY 1, 2),
span AS (SELECT athlete_id, MIN(day) AS a, MAX(day) AS b FROM daily GROUP BY 1),
days AS (
  SELECT athlete_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (
  SELECT athlete_id, day, COALESCE(km, 0.0) AS km FROM days LEFT JOIN daily USING (athlete_id, day)),
sums AS (
  SELECT f.athlete_id, f.day, f.km,
         SUM(p.km) FILTER (WHERE p.day > f.day - 7) AS km_7d, SUM(p.km) AS km_28d
  FROM filled f JOIN filled p
    ON p.athlete_id = f.athlete_id AND p.day BETWEEN f.day - 27 AND f.day
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN km_28d > 0 THEN (km_7d / 7) / (km_28d / 28) END AS load_ratio FROM sums
"""

LAST_RUN_SQL = """
SELECT athlete_id, MAX(start_date_local) AS last_start
FROM runs WHERE start_date_local >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1
"""

RELATIVE_PACE_SQL = """
WITH r AS (SELECT * FROM runs WHERE start_date_local >= TIMESTAMP '2020-01-01 00:00:00'),
     m AS (SELECT athlete_id, quantile_cont(pace_min_per_km, 0.5) AS m FROM r GROUP BY 1)
SELECT r.activity_id, r.athlete_id, r.pace_min_per_km,
       r.pace_min_per_km / NULLIF(m.m, 0) AS relative_pace
FROM r LEFT JOIN m USING (athlete_id)
"""

RUN_TYPE_COUNTS_SQL = """
SELECT r.athlete_id, t.run_type, COUNT(*) AS n_runs
FROM runs r JOIN run_types t USING (activity_id)
WHERE r.start_date_local >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

RUN_TYPE_SUMMARY_SQL = """
SELECT r.athlete_id, t.run_type, COUNT(*) AS n_runs,
       ROUND(SUM(r.distance_km), 2) AS total_km, ROUND(AVG(r.distance_km), 2) AS mean_km,
       ROUND(AVG(r.moving_time_min), 2) AS mean_minutes,
       ROUND(AVG(r.pace_min_per_km), 2) AS mean_pace
FROM runs r JOIN run_types t USING (activity_id)
WHERE r.start_date_local >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

WEEKLY_TYPE_MIX_SQL = """
SELECT r.athlete_id, CAST(date_trunc('week', r.start_date_local) AS DATE) AS week_start,
       t.run_type, COUNT(*) AS n_runs
FROM runs r JOIN run_types t USING (activity_id)
WHERE r.start_date_local >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2, 3
"""

RUNS_WITH_WEATHER_SQL = """
SELECT r.activity_id, r.athlete_id, r.start_date_local, w.temp_c, w.humidity_pct
FROM runs r LEFT JOIN weather_by_run w USING (activity_id)
"""

RUNS_WITH_READINESS_SQL = """
SELECT r.activity_id, r.athlete_id, CAST(r.start_date_local AS DATE) AS day, d.score
FROM runs r LEFT JOIN readiness d
  ON d.athlete_id = r.athlete_id
 AND CAST(d.timestamp AS DATE) = CAST(r.start_date_local AS DATE)
"""

RUN_DETAIL_SQL = """
SELECT r.activity_id, r.athlete_id, r.run_name, r.start_date_local,
       COALESCE(t.run_type, 'unknown') AS run_type,
       CASE WHEN w.temp_c IS NOT NULL AND w.humidity_pct IS NOT NULL THEN w.temp_c END AS temp_c,
       CASE WHEN w.temp_c IS NOT NULL AND w.humidity_pct IS NOT NULL
            THEN w.humidity_pct END AS humidity_pct
FROM runs r LEFT JOIN run_types t USING (activity_id)
LEFT JOIN weather_by_run w USING (activity_id)
"""

START_POINTS_SQL = START_POINT_TEMPLATE_SQL.replace("{source}", "runs")
