"""Workout classification: features, ordered rules, robust scaling, cluster
profiles and the per-athlete composition.

The classifier works per athlete. Per-athlete statistics (medians, quartiles,
run counts) are grouped results joined back on ``athlete_id``; counts merge
partial aggregates and the exact medians and quartiles come from
:mod:`stridelab.operators.quantiles`, so a heavy account never lands in one
task as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelab.functions.numbers import nan_to_null, safe_div
from stridelab.operators import kmeans
from stridelab.operators.quantiles import exact_quantiles, grouped_quantiles

FEATURES = [
    "distance_km", "duration_min", "avg_pace", "elevation_gain", "avg_hr",
    "pace_variability", "hr_variability", "effort_spikes", "high_intensity_time",
    "work_rest_ratio", "pace_per_km_norm", "distance_duration_ratio", "hr_intensity",
    "variability_score", "intensity_score",
]

LABELS = ["long run", "interval", "easy run", "tempo run", "speed work",
          "recovery run", "unknown"]

# Heart rate that counts as full intensity when scaling average heart rate.
FULL_INTENSITY_HR = 185.0


def base_features(runs: DataFrame, stream_stats: DataFrame) -> DataFrame:
    """Per-run summary and sample statistics, before derived columns.

    Stored summaries win over sample statistics and missing variability
    statistics count as 0. This is the one step that reads the samples; the
    rest of :func:`run_features` works on its run-level rows, so a job that
    materialises it scans the samples once.
    """
    s = stream_stats.select(
        "activity_id", "pace_cv", "hr_cv", "effort_spike_rate", "high_intensity_pct",
        F.col("work_rest_ratio").alias("_wrr"), "avg_velocity_smooth", "avg_heartrate_stream")
    v = F.col("avg_velocity_smooth")
    base = runs.select("activity_id", "athlete_id", "distance_km", "moving_time_min",
                       "pace_min_per_km", "total_elevation_gain_m", "average_heartrate")
    return base.join(s, "activity_id", "left").select(
        "activity_id", "athlete_id", "distance_km",
        F.col("moving_time_min").alias("duration_min"),
        F.coalesce(F.col("pace_min_per_km"),
                   F.when(v > 0, F.lit(1000.0) / (F.lit(60.0) * v))).alias("avg_pace"),
        F.coalesce(F.col("total_elevation_gain_m"), F.lit(0.0)).alias("elevation_gain"),
        F.coalesce(F.col("average_heartrate"), F.col("avg_heartrate_stream")).alias("avg_hr"),
        F.coalesce(F.col("pace_cv"), F.lit(0.0)).alias("pace_variability"),
        F.coalesce(F.col("hr_cv"), F.lit(0.0)).alias("hr_variability"),
        F.coalesce(F.col("effort_spike_rate"), F.lit(0.0)).alias("effort_spikes"),
        F.coalesce(F.col("high_intensity_pct"), F.lit(0.0)).alias("high_intensity_time"),
        F.coalesce(F.col("_wrr"), F.lit(0.0)).alias("work_rest_ratio"),
    )


def derive_and_impute(base: DataFrame) -> DataFrame:
    """Derived classifier columns and per-athlete median imputation.

    ``pace_per_km_norm`` divides by the athlete's median pace taken before
    imputation; finally every remaining NULL becomes its column's median over
    the athlete's runs (a column that is NULL for all of them stays NULL).
    """
    pace_median = exact_quantiles(base, ["athlete_id"], "avg_pace", [0.5]).select(
        "athlete_id", F.col("quantiles")[0].alias("_pace_median"))
    hr = F.col("avg_hr")
    derived = base.join(pace_median, "athlete_id", "left").select(
        "activity_id", "athlete_id", "distance_km", "duration_min", "avg_pace",
        "elevation_gain", "avg_hr", "pace_variability", "hr_variability", "effort_spikes",
        "high_intensity_time", "work_rest_ratio",
        safe_div(F.col("avg_pace"), F.col("_pace_median")).alias("pace_per_km_norm"),
        safe_div(F.col("distance_km"), F.col("duration_min") / 60.0)
        .alias("distance_duration_ratio"),
        F.when(hr > 0, hr / FULL_INTENSITY_HR).otherwise(F.lit(0.0)).alias("hr_intensity"),
        (0.4 * F.col("pace_variability") + 0.3 * F.col("hr_variability")
         + 0.3 * F.col("effort_spikes")).alias("variability_score"),
    ).withColumn("intensity_score",
                 0.6 * F.col("hr_intensity") + 0.4 * F.col("high_intensity_time"))
    medians = grouped_quantiles(derived, "athlete_id", FEATURES, [0.5])
    return derived.join(medians, "athlete_id", "left").select(
        "activity_id", "athlete_id",
        *[F.coalesce(F.col(c), F.col(f"_q_{c}")[0]).alias(c) for c in FEATURES])


def run_features(runs: DataFrame, stream_stats: DataFrame) -> DataFrame:
    """The fifteen classifier features per run, median-imputed per athlete.

    ``runs`` are the runs to classify; ``stream_stats`` is
    :func:`stridelab.operators.samples.stream_features`.
    """
    return derive_and_impute(base_features(runs, stream_stats))


def _rules() -> list[tuple[int, Column, str]]:
    d, V, I = F.col("distance_km"), F.col("variability_score"), F.col("intensity_score")
    WR, H, P = F.col("work_rest_ratio"), F.col("high_intensity_time"), F.col("avg_pace")
    return [
        (1, d >= 15, "long run"),
        (2, (d <= 6) & (V > 0.25) & (WR > 0.23) & (H > 0.18), "interval"),
        (3, (d <= 6) & (V > 0.3) & (P < 5.5) & (I < 0.5), "interval"),
        (4, (d <= 6) & (V < 0.2) & (I < 0.6), "easy run"),
        (5, (d >= 5) & (P >= 5.5) & (P <= 6.3) & (V < 0.25), "tempo run"),
        (6, (d > 4) & (d <= 12) & (V > 0.4), "tempo run"),
        (7, (d <= 8) & (I > 0.75), "speed work"),
        (8, (d > 6) & (V > 0.3) & (I > 0.5), "tempo run"),
        (9, (d <= 6) & (V > 0.3) & (I < 0.5), "interval"),
    ]


def _rule_columns() -> tuple[Column, Column]:
    """(rule number, label) of the first matching rule, NULL when none matches."""
    number = F.lit(None).cast("int")
    label = F.lit(None).cast("string")
    for rule, cond, name in reversed(_rules()):
        number = F.when(cond, F.lit(rule)).otherwise(number)
        label = F.when(cond, F.lit(name)).otherwise(label)
    return number, label


def rule_labels(features: DataFrame) -> DataFrame:
    """The first of nine ordered rules that a run's features satisfy.

    A NULL comparison counts as false. Runs matching no rule get NULL rule and
    run_type and are left for clustering.
    """
    number, label = _rule_columns()
    return features.select("activity_id", "athlete_id", number.alias("rule"),
                           label.alias("run_type"))


def with_rule_labels(features: DataFrame) -> DataFrame:
    """Features plus ``rule`` and ``run_type`` columns (one pass, no join)."""
    number, label = _rule_columns()
    return features.withColumn("rule", number).withColumn("run_type", label)


def residual_runs(labelled_features: DataFrame, min_runs: int = 5,
                  min_residual: int = 4) -> DataFrame:
    """Rule-unmatched runs of athletes with at least ``min_runs`` runs and at
    least ``min_residual`` unmatched runs (the runs that get clustered)."""
    counts = labelled_features.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("run_type").isNull()).alias("_residual"))
    eligible = counts.filter((F.col("_n") >= min_runs) & (F.col("_residual") >= min_residual))
    return (labelled_features.filter(F.col("run_type").isNull())
            .join(eligible.select("athlete_id"), "athlete_id", "left_semi"))


def robust_scale(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """(x - median) / IQR per athlete and feature, fitted on ``rows`` themselves.

    Quartiles are exact and interpolate linearly between order statistics. A
    zero IQR divides by 1; a column with no values scales to 0,
    and so does a NaN, so clustering only ever sees finite numbers.
    """
    cols = features or FEATURES
    fits = grouped_quantiles(rows, "athlete_id", cols, [0.25, 0.5, 0.75])
    scaled = []
    for c in cols:
        q = F.col(f"_q_{c}")
        iqr = q[2] - q[0]
        div = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
        scaled.append(F.coalesce(nan_to_null((F.col(c) - q[1]) / div), F.lit(0.0)).alias(c))
    return rows.join(fits, "athlete_id", "left").select("activity_id", "athlete_id", *scaled)


def cluster_residual(scaled: DataFrame, k: int = 4, starts: int = 10,
                     seed: int = 42) -> DataFrame:
    """k-means per athlete on the scaled features; best of ``starts`` starts."""
    points = scaled.select("athlete_id", "activity_id",
                           F.array(*[F.col(c) for c in FEATURES]).alias("x"))
    assigned = kmeans.fit_assign(points, ks=[k], dim=len(FEATURES), starts=starts, seed=seed)
    return assigned.select("activity_id", "athlete_id", "cluster")


def _cluster_name() -> Column:
    d, V = F.col("mean_distance_km"), F.col("mean_variability_score")
    I, WR = F.col("mean_intensity_score"), F.col("mean_work_rest_ratio")
    return (F.when(d >= 15, "long run")
            .when((d <= 6) & (WR > 0.15) & (V > 0.3), "interval")
            .when(I > 0.7, "tempo run")
            .when((d < 8) & (V < 0.2) & (I < 0.5), "easy run")
            .otherwise("recovery run"))


def cluster_profiles(assigned: DataFrame, features: DataFrame) -> DataFrame:
    """Unscaled means per (athlete, cluster) and the cluster's name."""
    prof = (assigned.select("activity_id", "cluster")
            .join(features, "activity_id", "inner")
            .groupBy("athlete_id", "cluster")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.avg("distance_km").alias("mean_distance_km"),
                 F.avg("variability_score").alias("mean_variability_score"),
                 F.avg("intensity_score").alias("mean_intensity_score"),
                 F.avg("work_rest_ratio").alias("mean_work_rest_ratio")))
    return prof.withColumn("cluster_name", _cluster_name())


def residual_clusters(features: DataFrame, min_runs: int = 5, min_residual: int = 4,
                      k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster assignment of every rule-unmatched run that gets clustered."""
    residual = residual_runs(with_rule_labels(features), min_runs, min_residual)
    return cluster_residual(robust_scale(residual), k=k, starts=starts, seed=seed)


def classify_runs(features: DataFrame, min_runs: int = 5, min_residual: int = 4,
                  k: int = 4, starts: int = 10, seed: int = 42,
                  assigned: DataFrame | None = None) -> DataFrame:
    """Every run's workout type.

    Per athlete: with fewer than ``min_runs`` runs, all 'unknown'. Otherwise
    a rule label where a rule matches; if at least ``min_residual`` runs match
    none, they are clustered and take their cluster's name; any run still
    unlabelled is a 'recovery run'. ``assigned`` may supply the clusters of
    :func:`residual_clusters` computed earlier for the same features.
    """
    labelled = with_rule_labels(features)
    counts = labelled.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_n"))
    if assigned is None:
        assigned = residual_clusters(features, min_runs, min_residual, k, starts, seed)
    names = cluster_profiles(assigned, features).select("athlete_id", "cluster", "cluster_name")
    named = assigned.join(names, ["athlete_id", "cluster"], "left").select(
        "activity_id", "cluster_name")
    out = (labelled.select("activity_id", "athlete_id", "run_type")
           .join(counts, "athlete_id", "left")
           .join(named, "activity_id", "left"))
    run_type = (F.when(F.col("_n") < min_runs, F.lit("unknown"))
                .otherwise(F.coalesce(F.col("run_type"), F.col("cluster_name"),
                                      F.lit("recovery run"))))
    return out.select("activity_id", "athlete_id", run_type.alias("run_type"))


def choose_k(features: DataFrame, max_k: int = 6, min_k: int = 3, small_n: int = 10,
             small_k: int = 5, starts: int = 10, seed: int = 42) -> DataFrame:
    """Each athlete's cluster count with the best silhouette.

    Candidates are k = ``min_k`` .. min(``max_k``, n // 2 - 1) for an athlete
    with n runs; all candidates are fitted in the same k-means passes. The
    first k with the highest mean silhouette wins; an athlete with fewer than
    ``small_n`` runs gets ``small_k``. Silhouettes use squared Euclidean
    distance, which the per-cluster sums give exactly without pairing runs.
    """
    scaled = robust_scale(features)
    counts = features.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n_runs"))
    points = scaled.select("athlete_id", "activity_id",
                           F.array(*[F.col(c) for c in FEATURES]).alias("x"))
    big = counts.filter(F.col("n_runs") >= small_n)
    candidates = points.join(big.select("athlete_id"), "athlete_id", "left_semi")
    ks = list(range(min_k, max_k + 1))
    assigned = kmeans.fit_assign(candidates, ks=ks, dim=len(FEATURES), starts=starts, seed=seed,
                                 cap_by_half=True)
    sil = kmeans.silhouette(assigned, len(FEATURES))
    best = (sil.groupBy("athlete_id")
            .agg(F.min_by(F.struct(F.col("k"), F.col("silhouette")),
                          F.struct(-F.col("silhouette"), F.col("k"))).alias("b"))
            .select("athlete_id", F.col("b.k").alias("best_k"),
                    F.col("b.silhouette").alias("silhouette")))
    return (counts.join(best, "athlete_id", "left")
            .select("athlete_id", "n_runs",
                    F.when(F.col("n_runs") < small_n, F.lit(small_k))
                    .otherwise(F.col("best_k")).alias("best_k"),
                    F.when(F.col("n_runs") >= small_n, F.col("silhouette")).alias("silhouette")))
