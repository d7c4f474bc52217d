"""Sensor-sample operators: plausibility filters, pace, deltas, per-run statistics
and distance-indexed profiles.

Samples are the large table. Every operator here partitions by ``activity_id``
(never by athlete: one shared club account holds a large share of all samples,
but a single run is at most a few thousand samples), and orders within a run by
``time_sec`` then ``stream_index``. The filter always comes before the ordered
window, so a dropped sample never serves as "the previous sample". Windows and
the per-run aggregates that follow them share one exchange on ``activity_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.functions.numbers import safe_div
from stridelab.operators.trends import week_start


def run_order() -> Window:
    """Samples of one run in time order (stream position breaks ties)."""
    return Window.partitionBy("activity_id").orderBy("time_sec", "stream_index")


PROFILES = ("features", "strict", "detail", "chart")


def sample_pace(v: Column) -> Column:
    """Pace in min/km from velocity in m/s; NULL unless the velocity is positive."""
    return F.when(v > 0, F.lit(1000.0) / (F.lit(60.0) * v))


def plausible(profile: str = "features") -> Column:
    """Row predicate of a named plausibility profile (NULL in a tested column drops).

    * ``features``: 0 < v < 20 and 0 < hr < 250 (per-run statistics)
    * ``strict``:   0.5 < v < 15 and 60 <= hr <= 220 (strict statistics)
    * ``detail``:   v > 0, 2 < pace < 20 and 60 < hr < 220 (run profile)
    * ``chart``:    3 < pace < 12 (profile after distance integration)
    """
    v, hr = F.col("velocity_smooth"), F.col("heartrate")
    p = sample_pace(v)
    if profile == "features":
        cond = (v > 0) & (v < 20) & (hr > 0) & (hr < 250)
    elif profile == "strict":
        cond = (v > 0.5) & (v < 15) & (hr >= 60) & (hr <= 220)
    elif profile == "detail":
        cond = (v > 0) & (p > 2) & (p < 20) & (hr > 60) & (hr < 220)
    elif profile == "chart":
        cond = (p > 3) & (p < 12)
    else:
        raise ValueError(f"unknown plausibility profile {profile!r}; use one of {PROFILES}")
    return F.coalesce(cond, F.lit(False))


def valid_samples(samples: DataFrame, profile: str = "features") -> DataFrame:
    """Samples that pass ``profile``; rows unchanged, repeats kept."""
    return samples.filter(plausible(profile))


def stream_pace(samples: DataFrame) -> DataFrame:
    """Every sample with its pace in min/km (NULL for zero, negative or NULL velocity)."""
    return samples.select(
        "activity_id", "stream_index", "time_sec",
        sample_pace(F.col("velocity_smooth")).alias("pace_min_per_km"))


def heart_rate_deltas(samples: DataFrame) -> DataFrame:
    """Heart-rate change from the previous plausible sample of the same run."""
    kept = valid_samples(samples, "features")
    return kept.select(
        "activity_id", "stream_index", "time_sec", "heartrate",
        (F.col("heartrate") - F.lag("heartrate").over(run_order())).alias("hr_delta"))


def _cv(sd: Column, mean: Column) -> Column:
    return safe_div(sd, mean)


def stream_features(samples: DataFrame, high_hr: float = 141.0,
                    spike_bpm: float = 15.0, min_samples: int = 10) -> DataFrame:
    """Seven variability and intensity statistics per run.

    Over the ``features``-plausible samples of each run (n of them, hi above
    ``high_hr`` bpm): pace_cv = min(cv(pace), 2) and hr_cv = min(cv(hr), 1) when
    n > ``min_samples`` (hr_cv also needs a mean heart rate in 50..220);
    effort_spike_rate = share of samples whose heart rate rose more than
    ``spike_bpm`` since the previous kept sample; high_intensity_pct = hi / n;
    work_rest_ratio = hi / (n - hi), 0 without hard samples and NULL when every
    sample is hard; plus the mean velocity and heart rate.
    """
    kept = (valid_samples(samples, "features")
            .withColumn("dhr", F.col("heartrate") - F.lag("heartrate").over(run_order()))
            .withColumn("pace", sample_pace(F.col("velocity_smooth"))))
    n = F.count(F.lit(1))
    hi = F.count_if(F.col("heartrate") > high_hr)
    stats = kept.groupBy("activity_id").agg(
        F.max("athlete_id").alias("athlete_id"),
        n.alias("n"), hi.alias("hi"),
        F.count_if(F.col("dhr") > spike_bpm).alias("spikes"),
        F.stddev_pop("pace").alias("sd_pace"), F.avg("pace").alias("mean_pace"),
        F.stddev_pop("heartrate").alias("sd_hr"),
        F.avg("velocity_smooth").alias("avg_velocity_smooth"),
        F.avg("heartrate").alias("avg_heartrate_stream"),
    )
    n, hi = F.col("n"), F.col("hi")
    mean_hr = F.col("avg_heartrate_stream")
    return stats.select(
        "activity_id", "athlete_id",
        F.when(n > min_samples, F.least(_cv(F.col("sd_pace"), F.col("mean_pace")), F.lit(2.0)))
        .alias("pace_cv"),
        F.when((n > min_samples) & (mean_hr >= 50) & (mean_hr <= 220),
               F.least(_cv(F.col("sd_hr"), mean_hr), F.lit(1.0))).alias("hr_cv"),
        (F.col("spikes") / n).alias("effort_spike_rate"),
        (hi / n).alias("high_intensity_pct"),
        F.when(hi == 0, F.lit(0.0)).when(n - hi == 0, F.lit(None).cast("double"))
        .otherwise(hi / (n - hi)).alias("work_rest_ratio"),
        "avg_velocity_smooth", "avg_heartrate_stream",
    )


def stream_features_strict(samples: DataFrame, high_hr: float = 141.0,
                           spike_bpm: float = 10.0, min_samples: int = 20) -> DataFrame:
    """The stricter variant of :func:`stream_features`.

    ``strict``-plausible samples; only runs with more than ``min_samples`` of
    them. pace_cv is the cv of *velocity* capped at 1.5, hr_cv capped at 0.8,
    spikes are rises above ``spike_bpm``, and work_rest_ratio is 0 (not NULL)
    when every sample is hard.
    """
    kept = (valid_samples(samples, "strict")
            .withColumn("dhr", F.col("heartrate") - F.lag("heartrate").over(run_order())))
    stats = kept.groupBy("activity_id").agg(
        F.max("athlete_id").alias("athlete_id"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("heartrate") > high_hr).alias("hi"),
        F.count_if(F.col("dhr") > spike_bpm).alias("spikes"),
        F.stddev_pop("velocity_smooth").alias("sd_v"),
        F.stddev_pop("heartrate").alias("sd_hr"),
        F.avg("velocity_smooth").alias("avg_velocity_smooth"),
        F.avg("heartrate").alias("avg_heartrate_stream"),
    ).filter(F.col("n") > min_samples)
    n, hi = F.col("n"), F.col("hi")
    return stats.select(
        "activity_id", "athlete_id",
        F.least(_cv(F.col("sd_v"), F.col("avg_velocity_smooth")), F.lit(1.5)).alias("pace_cv"),
        F.least(_cv(F.col("sd_hr"), F.col("avg_heartrate_stream")), F.lit(0.8)).alias("hr_cv"),
        (F.col("spikes") / n).alias("effort_spike_rate"),
        (hi / n).alias("high_intensity_pct"),
        F.when(n - hi == 0, F.lit(0.0)).otherwise(hi / (n - hi)).alias("work_rest_ratio"),
        "avg_velocity_smooth", "avg_heartrate_stream",
    )


def samples_with_stats(samples: DataFrame, min_samples: int = 20) -> DataFrame:
    """Each ``strict``-plausible sample with its run's statistics.

    Runs with ``min_samples`` or fewer plausible samples are dropped. The
    statistics are whole-partition window aggregates over the same
    ``activity_id`` partitioning as the ordered delta, so samples are shuffled
    once and never joined back to an aggregate.
    """
    whole_run = Window.partitionBy("activity_id")
    kept = valid_samples(samples, "strict")
    out = kept.select(
        "activity_id", "time_sec", "heartrate", "velocity_smooth",
        (F.col("heartrate") - F.lag("heartrate").over(run_order())).alias("hr_change"),
        F.count(F.lit(1)).over(whole_run).alias("total_points"),
        F.avg("velocity_smooth").over(whole_run).alias("avg_velocity"),
        F.avg("heartrate").over(whole_run).alias("avg_hr"),
        F.stddev_pop("velocity_smooth").over(whole_run).alias("vel_stddev"),
        F.stddev_pop("heartrate").over(whole_run).alias("hr_stddev"),
    )
    return out.filter(F.col("total_points") > min_samples)


def run_profiles(samples: DataFrame, width: int = 7) -> DataFrame:
    """Distance-indexed, smoothed pace and heart-rate profile of every run.

    In order: keep ``detail``-plausible samples; integrate distance as the
    running sum of v * dt / 1000 km, dt being the gap to the previous kept
    sample (0 first; stored ``distance_m`` is ignored); keep ``chart`` samples;
    smooth pace and heart rate with a trailing mean over ``width`` rows (shorter
    frames at the start count). Both windows run on one ``activity_id``
    partitioning; the chart filter sits between them because Catalyst never
    moves a filter across a window.
    """
    integrated = (valid_samples(samples, "detail")
                  .withColumn("pace", sample_pace(F.col("velocity_smooth")))
                  .withColumn("dt", F.coalesce(
                      F.col("time_sec") - F.lag("time_sec").over(run_order()), F.lit(0)))
                  .withColumn("km", F.sum(F.col("velocity_smooth") * F.col("dt") / 1000.0)
                              .over(run_order().rowsBetween(Window.unboundedPreceding, 0))))
    trailing = run_order().rowsBetween(1 - width, 0)
    charted = integrated.filter(plausible("chart"))
    return charted.select(
        "activity_id", "athlete_id", "time_sec", "km", "pace", "heartrate",
        F.avg("pace").over(trailing).alias("smoothed_pace"),
        F.avg("heartrate").over(trailing).alias("smoothed_hr"),
    )


def weekly_profiles(profiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean smoothed pace and heart rate per athlete and training week.

    Every profile row weighs the same. Profiles are summed per run first, on the
    partitioning they already have, so only one row a run meets the runs table.
    Runs without a start time are left out.
    """
    per_run = profiles.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("smoothed_pace").alias("pace"),
        F.sum("smoothed_hr").alias("hr"))
    started = runs.filter(F.col("start_date_local").isNotNull()).select(
        "activity_id", "athlete_id", week_start(F.col("start_date_local")).alias("week_start"))
    return (per_run.join(started, "activity_id").groupBy("athlete_id", "week_start")
            .agg((F.sum("pace") / F.sum("n")).alias("avg_smoothed_pace"),
                 (F.sum("hr") / F.sum("n")).alias("avg_smoothed_hr")))
