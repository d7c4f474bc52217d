"""Run-level dashboard operators: the cutoff, calendar buckets, monthly and
weekly rollups, last run, medians of pace and the labelled-run summaries.

All grouping is per athlete. Rollups aggregate partially before the shuffle, so
a heavy account sends one partial row per (athlete, bucket) per task, not its
runs. Exact medians come from a sketch that brackets the middle ranks and a
count of the few values inside the bracket, so no athlete's values are ever
gathered in one task; the ``*_approx`` variants stop at the sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.functions.numbers import safe_div
from stridelab.functions.times import local_literal
from stridelab.operators.quantiles import exact_quantiles

DEFAULT_CUTOFF = dt.datetime(2020, 1, 1)


def runs_since(runs: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Runs starting at or after ``cutoff`` (local time, inclusive); NULL starts drop."""
    return runs.filter(F.col("start_date_local") >= local_literal(cutoff))


def week_start(ts: Column) -> Column:
    """The Monday on or before the local date of ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def year_month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def calendar_buckets(runs: DataFrame) -> DataFrame:
    """Each run's training week (Monday start) and calendar month 'yyyy-MM'."""
    ts = F.col("start_date_local")
    return runs.filter(ts.isNotNull()).select(
        "activity_id", "athlete_id", week_start(ts).alias("week_start"),
        year_month(ts).alias("year_month"))


def monthly_trends(runs: DataFrame) -> DataFrame:
    """Per athlete and month: total km (0 when all distances are NULL) and the
    unweighted mean of the runs' paces."""
    return (runs.groupBy("athlete_id", year_month(F.col("start_date_local")).alias("year_month"))
            .agg(F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"),
                 F.avg("pace_min_per_km").alias("mean_pace")))


def weekly_distance(runs: DataFrame) -> DataFrame:
    """Per athlete and Monday-based week: total km, runs with a distance, and
    the running total over the athlete's weeks so far."""
    weekly = (runs.groupBy("athlete_id", week_start(F.col("start_date_local")).alias("week_start"))
              .agg(F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"),
                   F.count("distance_km").alias("n_runs")))
    so_far = (Window.partitionBy("athlete_id").orderBy("week_start")
              .rowsBetween(Window.unboundedPreceding, 0))
    return weekly.withColumn("cumulative_km", F.sum("total_km").over(so_far))


def training_load(runs: DataFrame) -> DataFrame:
    """Distance of every calendar day from an athlete's first run to the last,
    over that day, 7 and 28 days, and the ratio of the two daily means.

    Days without a run hold 0 km. The ratio is NULL while the 28 days hold no
    distance. Runs are summed per day before an athlete's days meet in one task.
    """
    daily = (runs.filter(F.col("start_date_local").isNotNull())
             .groupBy("athlete_id", F.to_date("start_date_local").alias("run_day"))
             .agg(F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("run_km")))
    next_run = F.lead("run_day").over(Window.partitionBy("athlete_id").orderBy("run_day"))
    until = F.coalesce(F.date_sub(next_run, 1), F.col("run_day"))
    days = (daily.withColumn("days", F.sequence("run_day", until))
            .select("athlete_id", "run_km", F.posexplode("days").alias("rest", "day"))
            .select("athlete_id", "day",
                    F.when(F.col("rest") == 0, F.col("run_km")).otherwise(0.0).alias("km")))

    def total(n: int) -> Column:
        return F.sum("km").over(
            Window.partitionBy("athlete_id").orderBy("day").rowsBetween(1 - n, 0))

    return (days.withColumn("km_7d", total(7)).withColumn("km_28d", total(28))
            .withColumn("load_ratio", F.when(F.col("km_28d") > 0,
                                             F.col("km_7d") * (28 / 7) / F.col("km_28d"))))


def last_run(runs: DataFrame) -> DataFrame:
    """Each athlete's latest run start."""
    return runs.groupBy("athlete_id").agg(F.max("start_date_local").alias("last_start"))


def athlete_median(df: DataFrame, value: str, alias: str = "median") -> DataFrame:
    """Exact per-athlete median of ``value`` (NULLs skipped; mean of the two
    middle values for an even count), computed without gathering any
    athlete's values in one task (see :mod:`stridelab.operators.quantiles`)."""
    q = exact_quantiles(df, ["athlete_id"], value, [0.5])
    return q.select("athlete_id", F.col("quantiles")[0].alias(alias))


def relative_pace(runs: DataFrame) -> DataFrame:
    """Each run's pace divided by its athlete's exact median pace."""
    med = athlete_median(runs, "pace_min_per_km", "_median_pace")
    return (runs.select("activity_id", "athlete_id", "pace_min_per_km")
            .join(med, "athlete_id", "left")
            .select("activity_id", "athlete_id", "pace_min_per_km",
                    safe_div(F.col("pace_min_per_km"), F.col("_median_pace"))
                    .alias("relative_pace")))


def relative_pace_approx(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Each run's pace over an approximate per-athlete median pace.

    The median is a ``percentile_approx`` sketch (rank error about 1/accuracy of
    the athlete's run count), merged from partial sketches, so no athlete's
    values are ever gathered in one place.
    """
    med = runs.groupBy("athlete_id").agg(
        F.percentile_approx("pace_min_per_km", 0.5, accuracy).alias("median_pace"))
    return (runs.select("activity_id", "athlete_id", "pace_min_per_km")
            .join(med, "athlete_id", "left")
            .select("activity_id", "athlete_id", "pace_min_per_km", "median_pace",
                    safe_div(F.col("pace_min_per_km"), F.col("median_pace"))
                    .alias("relative_pace")))


def pace_quartiles_approx(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per athlete: exact count of paced runs and approximate pace quartiles."""
    paced = runs.filter(F.col("pace_min_per_km").isNotNull())
    q = (paced.groupBy("athlete_id")
         .agg(F.count(F.lit(1)).alias("n_runs"),
              F.percentile_approx("pace_min_per_km", [0.25, 0.5, 0.75], accuracy).alias("q")))
    return q.select("athlete_id", "n_runs", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def labelled_runs(runs: DataFrame, run_types: DataFrame) -> DataFrame:
    """Runs joined to their stored label; runs without one are left out."""
    return runs.join(run_types.select("activity_id", "run_type"), "activity_id", "inner")


def run_type_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("athlete_id", "run_type").agg(F.count(F.lit(1)).alias("n_runs"))


def run_type_summary(labelled: DataFrame) -> DataFrame:
    """Per athlete and label: count, total and mean km, mean minutes and pace
    (2 decimals, halves away from zero)."""
    return labelled.groupBy("athlete_id", "run_type").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.round(F.sum("distance_km"), 2).alias("total_km"),
        F.round(F.avg("distance_km"), 2).alias("mean_km"),
        F.round(F.avg("moving_time_min"), 2).alias("mean_minutes"),
        F.round(F.avg("pace_min_per_km"), 2).alias("mean_pace"))


def weekly_type_mix(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("athlete_id", week_start(F.col("start_date_local")).alias("week_start"),
                             "run_type")
            .agg(F.count(F.lit(1)).alias("n_runs")))
