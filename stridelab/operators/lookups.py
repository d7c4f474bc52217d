"""Run lookups joined to weather, readiness and stored labels.

All are equi-joins on ``activity_id`` or on (``athlete_id``, calendar day). The
side tables are keyed like the runs, so Spark's own join selection (broadcast
under the size threshold, else a shuffle join with AQE skew splitting) applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_runs(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` (runs, weather, labels or samples) whose ``activity_id``
    is in ``ids``; a semi join, so any number of ids stays distributed."""
    return df.join(ids.select("activity_id").distinct(), "activity_id", "left_semi")


def runs_with_weather(runs: DataFrame, weather: DataFrame) -> DataFrame:
    """Each run with its stored temperature and humidity (NULL without a row)."""
    w = weather.select("activity_id", "temp_c", "humidity_pct")
    return (runs.select("activity_id", "athlete_id", "start_date_local")
            .join(w, "activity_id", "left"))


def runs_with_readiness(runs: DataFrame, readiness: DataFrame) -> DataFrame:
    """Each run with the readiness scores of its calendar day.

    Two records on one day give two rows; a run without a record gives one row
    with a NULL score.
    """
    r = readiness.select("athlete_id", F.to_date("timestamp").alias("day"), "score")
    return (runs.select("activity_id", "athlete_id",
                        F.to_date("start_date_local").alias("day"))
            .join(r, ["athlete_id", "day"], "left")
            .select("activity_id", "athlete_id", "day", "score"))


def run_detail(runs: DataFrame, weather: DataFrame, run_types: DataFrame,
               ids: DataFrame | None = None) -> DataFrame:
    """Runs with their stored label ('unknown' when none) and their weather,
    the weather shown only when both measures exist.

    ``ids`` is an optional one-column DataFrame of ``activity_id`` to look up;
    it is applied as a semi join, so any number of ids stays distributed.
    """
    selected = runs if ids is None else select_runs(runs, ids)
    complete = (weather.filter(F.col("temp_c").isNotNull() & F.col("humidity_pct").isNotNull())
                .select("activity_id", "temp_c", "humidity_pct"))
    labels = run_types.select("activity_id", "run_type")
    return (selected.select("activity_id", "athlete_id", "run_name", "start_date_local")
            .join(labels, "activity_id", "left")
            .join(complete, "activity_id", "left")
            .select("activity_id", "athlete_id", "run_name", "start_date_local",
                    F.coalesce(F.col("run_type"), F.lit("unknown")).alias("run_type"),
                    "temp_c", "humidity_pct"))
