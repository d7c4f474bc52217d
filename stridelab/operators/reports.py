"""Report tables: the dashboard's run listing, detail cards and compact run
summaries. One row per run; all text is built with native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelab.functions.numbers import decimal_text, round_exact


def pace_text(pace: Column) -> Column:
    """'M min S sec' with the seconds truncated; empty text for NULL."""
    s = F.floor(pace * 60.0).cast("bigint")
    text = F.format_string("%d min %d sec", F.floor(s / 60).cast("bigint"), s % 60)
    return F.when(pace.isNotNull(), text).otherwise(F.lit(""))


def duration_text(minutes: Column) -> Column:
    """'H hr M min S sec' (hours only when non-zero); empty text for NULL."""
    t = F.floor(minutes * 60.0).cast("bigint")
    h = F.floor(t / 3600).cast("bigint")
    with_hours = F.format_string("%d hr %d min %d sec", h, F.floor((t % 3600) / 60).cast("bigint"),
                                 t % 60)
    no_hours = F.format_string("%d min %d sec", F.floor(t / 60).cast("bigint"), t % 60)
    return (F.when(minutes.isNull(), F.lit(""))
            .when(h > 0, with_hours).otherwise(no_hours))


def run_table(runs: DataFrame, labels: DataFrame) -> DataFrame:
    """The dashboard's run listing, newest first.

    ``labels`` holds (activity_id, run_type); a run without one is 'Unknown'.
    Labels are title-cased ('long run' -> 'Long Run').
    """
    lab = labels.select("activity_id", F.col("run_type").alias("_label"))
    return (runs.join(lab, "activity_id", "left")
            .select("activity_id", "athlete_id", "start_date_local", "run_name", "distance_km",
                    duration_text(F.col("moving_time_min")).alias("moving_time"),
                    pace_text(F.col("pace_min_per_km")).alias("pace"),
                    "total_elevation_gain_m", "average_heartrate",
                    F.initcap(F.coalesce(F.col("_label"), F.lit("unknown"))).alias("run_type"))
            .orderBy(F.col("start_date_local").desc(), F.col("activity_id").desc()))


def clock_text(minutes: Column) -> Column:
    """floor(minutes * 60) seconds as 'H:MM:SS' (hours unpadded)."""
    t = F.floor(minutes * 60.0).cast("bigint")
    return F.when(minutes.isNotNull(), F.format_string(
        "%d:%02d:%02d", F.floor(t / 3600).cast("bigint"),
        F.floor((t % 3600) / 60).cast("bigint"), t % 60))


def card_pace_text(pace: Column) -> Column:
    """'M min S sec/km' with the seconds rounded half to even (60 can occur)."""
    m = F.floor(pace).cast("bigint")
    sec = F.bround((pace - m) * 60.0, 0).cast("bigint")
    return F.when(pace.isNotNull(), F.format_string("%d min %d sec/km", m, sec))


def run_cards(detail: DataFrame, runs: DataFrame) -> DataFrame:
    """Every run's detail card from :func:`lookups.run_detail` and the run row."""
    r = runs.select("activity_id", "distance_km", "pace_min_per_km", "moving_time_min",
                    "total_elevation_gain_m")
    complete = F.col("temp_c").isNotNull() & F.col("humidity_pct").isNotNull()
    return detail.join(r, "activity_id", "inner").select(
        "activity_id", "athlete_id", "run_name", "run_type",
        F.date_format("start_date_local", "EEEE, MMMM dd, yyyy 'at' HH:mm").alias("date_text"),
        decimal_text(F.col("distance_km"), 2).alias("distance_text"),
        card_pace_text(F.col("pace_min_per_km")).alias("pace_text"),
        decimal_text(F.col("total_elevation_gain_m"), 0).alias("elevation_text"),
        clock_text(F.col("moving_time_min")).alias("duration_text"),
        F.when(complete, decimal_text(F.col("temp_c"), 1)).alias("temperature_text"),
        F.when(complete, decimal_text(F.col("humidity_pct"), 0)).alias("humidity_text"))


def _whole_text(col: Column) -> Column:
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("N/A"))


def run_summaries(runs: DataFrame, run_types: DataFrame) -> DataFrame:
    """A compact nine-field summary per run for coaching prompts."""
    lab = run_types.select("activity_id", "run_type")
    return runs.join(lab, "activity_id", "left").select(
        "activity_id", F.col("run_name").alias("name"),
        round_exact(F.col("distance_km"), 2).alias("distance_km"),
        round_exact(F.col("pace_min_per_km"), 2).alias("pace_min_per_km"),
        round_exact(F.col("moving_time_min"), 1).alias("duration_min"),
        F.col("total_elevation_gain_m").cast("bigint").alias("elevation_gain_m"),
        _whole_text(F.col("average_heartrate")).alias("avg_hr"),
        _whole_text(F.col("max_heartrate")).alias("max_hr"),
        F.coalesce(F.col("run_type"), F.lit("unknown")).alias("run_type"),
        F.date_format("start_date_local", "yyyy-MM-dd").alias("date"))
