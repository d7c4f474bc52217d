"""Coaching jobs over the stored tables under ``root``: recent training,
recovery, prompt text, chat requests and run reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.operators import coaching as ops
from stridelab.operators import lookups, reports, trends
from stridelab.operators import predict as predict_ops
from stridelab.plans.predict import pace_model
from stridelab.sources.tables import load_table

DEFAULT_AS_OF = ops.DEFAULT_AS_OF


def recent_runs(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each athlete's runs of the last 28 days with weather, newest first."""
    return (ops.recent_runs(load_table(spark, root, "runs"),
                            load_table(spark, root, "weather_by_run"), as_of)
            .orderBy(F.col("start_date_local").desc(), F.col("activity_id").desc()))


def _recent(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return ops.recent_runs(load_table(spark, root, "runs"),
                           load_table(spark, root, "weather_by_run"), as_of)


def latest_runs(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each athlete's seven newest runs of the last 28 days."""
    return ops.latest_runs(_recent(spark, root, as_of))


def latest_sleep(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's five newest sleep records."""
    return ops.latest_sleep(load_table(spark, root, "sleep"))


def latest_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's seven newest readiness records."""
    return ops.latest_readiness(load_table(spark, root, "readiness"))


def training_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Longest run, fastest pace and mean heart rate over the last 28 days."""
    return ops.training_summary(_recent(spark, root, as_of))


def weather_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Temperature and humidity ranges over the last 28 days of runs."""
    return ops.weather_summary(_recent(spark, root, as_of))


def run_digest(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One prompt line per recent run."""
    return ops.run_digest(ops.latest_runs(_recent(spark, root, as_of)))


def recovery_digest(spark: SparkSession, root: str) -> DataFrame:
    """Recent sleep and readiness as prompt text per athlete."""
    return ops.recovery_digest(ops.latest_sleep(load_table(spark, root, "sleep")),
                               ops.latest_readiness(load_table(spark, root, "readiness")))


def prediction_intent(spark: SparkSession, root: str) -> DataFrame:
    """Flag user chat messages asking about pace or race prediction."""
    return ops.prediction_intent(load_table(spark, root, "chat_turns"))


def coach_context(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The coaching system prompt for every distinct user message.

    Race paces come from the saved pooled forest (fitted first if the
    training tables changed); they are added only to messages with
    prediction intent.
    """
    runs = load_table(spark, root, "runs")
    recent = ops.recent_runs(runs, load_table(spark, root, "weather_by_run"), as_of)
    base = ops.athlete_context(
        ops.training_summary(recent), ops.weather_summary(recent),
        ops.run_digest(ops.latest_runs(recent)), recovery_digest(spark, root), as_of)
    messages = ops.prediction_intent(load_table(spark, root, "chat_turns"))
    model = pace_model(spark, root)
    races = ops.race_lines(predict_ops.race_paces(model, messages.select("athlete_id")))
    return ops.coach_context(messages, base, races)


def chat_requests(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ordered message list for the coaching model, per user message."""
    contexts = coach_context(spark, root, as_of)
    return ops.chat_requests(load_table(spark, root, "chat_turns"), contexts)


def run_table(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's run listing with the stored labels, newest first."""
    runs = trends.runs_since(load_table(spark, root, "runs"))
    return reports.run_table(runs, load_table(spark, root, "run_types"))


def run_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every run's detail card."""
    runs = load_table(spark, root, "runs")
    detail = lookups.run_detail(runs, load_table(spark, root, "weather_by_run"),
                                load_table(spark, root, "run_types"))
    return reports.run_cards(detail, runs)


def run_summaries(spark: SparkSession, root: str) -> DataFrame:
    """A compact nine-field summary per run."""
    return reports.run_summaries(load_table(spark, root, "runs"),
                                 load_table(spark, root, "run_types"))


# DuckDB statements of the same results, over views named like the tables.

_RECENT = """
SELECT r.activity_id, r.athlete_id, r.start_date_local, r.distance_km, r.pace_min_per_km,
       r.average_heartrate, w.temp_c, w.humidity_pct
FROM runs r LEFT JOIN weather_by_run w USING (activity_id)
WHERE r.start_date_local >= TIMESTAMP '2025-05-04 00:00:00'
"""

RECENT_RUNS_SQL = _RECENT

LATEST_RUNS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY athlete_id
                                    ORDER BY start_date_local DESC, activity_id DESC) AS INTEGER)
         AS rank
  FROM ({_RECENT}))
WHERE rank <= 7
"""

TRAINING_SUMMARY_SQL = f"""
SELECT athlete_id, MAX(distance_km) AS longest_km, MIN(pace_min_per_km) AS fastest_pace,
       AVG(average_heartrate) AS mean_hr
FROM ({_RECENT}) GROUP BY athlete_id
"""

WEATHER_SUMMARY_SQL = f"""
SELECT athlete_id, MIN(temp_c) AS min_temp_c, MAX(temp_c) AS max_temp_c,
       MIN(humidity_pct) AS min_humidity_pct, MAX(humidity_pct) AS max_humidity_pct
FROM ({_RECENT}) GROUP BY athlete_id
"""

RUN_DIGEST_SQL = f"""
SELECT athlete_id, activity_id, rank,
       concat_ws(' | ',
         strftime(start_date_local, '%Y-%m-%d') || ': ' || CAST(distance_km AS VARCHAR) || ' km'
           || COALESCE(' @ ' || printf('%.2f', pace_min_per_km) || '/km', ''),
         'HR ' || CAST(CAST(trunc(average_heartrate) AS BIGINT) AS VARCHAR) || ' bpm',
         CASE WHEN temp_c IS NOT NULL AND humidity_pct IS NOT NULL
              THEN CAST(temp_c AS VARCHAR) || '°C, ' || CAST(humidity_pct AS VARCHAR) || '%'
         END) AS line
FROM ({LATEST_RUNS_SQL})
"""

PREDICTION_INTENT_SQL = """
SELECT conv_id, turn, athlete_id,
       COALESCE(lower(content) LIKE '%predict%' OR lower(content) LIKE '%pace%'
                OR lower(content) LIKE '%5k%' OR lower(content) LIKE '%10k%'
                OR lower(content) LIKE '%marathon%', false) AS intent
FROM (SELECT * FROM chat_turns WHERE role = 'user'
      QUALIFY row_number() OVER (PARTITION BY conv_id, turn
                                 ORDER BY sent_at DESC NULLS LAST, role DESC NULLS LAST,
                                          content DESC NULLS LAST) = 1)
"""

RUN_TABLE_SQL = """
WITH r AS (
  SELECT r.*, t.run_type AS label,
         CAST(floor(r.pace_min_per_km * 60.0) AS BIGINT) AS ps,
         CAST(floor(r.moving_time_min * 60.0) AS BIGINT) AS ts
  FROM runs r LEFT JOIN run_types t USING (activity_id)
  WHERE r.start_date_local >= TIMESTAMP '2020-01-01 00:00:00')
SELECT activity_id, athlete_id, start_date_local, run_name, distance_km,
       CASE WHEN ts IS NULL THEN ''
            WHEN ts // 3600 > 0
            THEN printf('%d hr %d min %d sec', ts // 3600, (ts % 3600) // 60, ts % 60)
            ELSE printf('%d min %d sec', ts // 60, ts % 60) END AS moving_time,
       CASE WHEN ps IS NULL THEN '' ELSE printf('%d min %d sec', ps // 60, ps % 60) END AS pace,
       total_elevation_gain_m, average_heartrate,
       array_to_string(list_transform(string_split(COALESCE(label, 'unknown'), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS run_type
FROM r
"""

RUN_CARDS_SQL = """
WITH r AS (
  SELECT r.*, COALESCE(t.run_type, 'unknown') AS label,
         w.temp_c IS NOT NULL AND w.humidity_pct IS NOT NULL AS complete, w.temp_c,
         w.humidity_pct,
         CAST(floor(r.pace_min_per_km) AS BIGINT) AS pm,
         CAST(floor(r.moving_time_min * 60.0) AS BIGINT) AS ts
  FROM runs r LEFT JOIN run_types t USING (activity_id)
  LEFT JOIN weather_by_run w USING (activity_id))
SELECT activity_id, athlete_id, run_name, label AS run_type,
       strftime(start_date_local, '%A, %B %d, %Y at %H:%M') AS date_text,
       printf('%.2f', distance_km) AS distance_text,
       CASE WHEN pace_min_per_km IS NOT NULL
            THEN printf('%d min %d sec/km', pm,
                        CAST(round_even((pace_min_per_km - pm) * 60.0, 0) AS BIGINT)) END
         AS pace_text,
       printf('%.0f', total_elevation_gain_m) AS elevation_text,
       printf('%d:%02d:%02d', ts // 3600, (ts % 3600) // 60, ts % 60) AS duration_text,
       CASE WHEN complete THEN printf('%.1f', temp_c) END AS temperature_text,
       CASE WHEN complete THEN printf('%.0f', humidity_pct) END AS humidity_text
FROM r
"""

RUN_SUMMARIES_SQL = """
SELECT r.activity_id, r.run_name AS name,
       CAST(printf('%.2f', r.distance_km) AS DOUBLE) AS distance_km,
       CAST(printf('%.2f', r.pace_min_per_km) AS DOUBLE) AS pace_min_per_km,
       CAST(printf('%.1f', r.moving_time_min) AS DOUBLE) AS duration_min,
       CAST(trunc(r.total_elevation_gain_m) AS BIGINT) AS elevation_gain_m,
       COALESCE(CAST(CAST(trunc(r.average_heartrate) AS BIGINT) AS VARCHAR), 'N/A') AS avg_hr,
       COALESCE(CAST(CAST(trunc(r.max_heartrate) AS BIGINT) AS VARCHAR), 'N/A') AS max_hr,
       COALESCE(t.run_type, 'unknown') AS run_type,
       strftime(r.start_date_local, '%Y-%m-%d') AS date
FROM runs r LEFT JOIN run_types t USING (activity_id)
"""
