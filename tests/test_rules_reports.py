"""Hand-worked cases for rules, calendar buckets, rounding and report text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridelab.functions.numbers import round_exact
from stridelab.operators import classify, reports, trends
from stridelab.operators.classify import FEATURES

# (d, V, I, WR, H, P) -> expected rule, label; one row per rule.
RULE_CASES = [
    ((15, 0, 0, 0, 0, 6), 1, "long run"),
    ((5, 0.26, 0.7, 0.24, 0.19, 6), 2, "interval"),
    ((5, 0.31, 0.4, 0, 0, 5), 3, "interval"),
    ((6, 0.1, 0.5, 0, 0, 6), 4, "easy run"),
    ((10, 0.1, 0.5, 0, 0, 6.3), 5, "tempo run"),
    ((5, 0.41, 0.4, 0, 0, 7), 6, "tempo run"),
    ((8, 0.1, 0.8, 0, 0, 5), 7, "speed work"),
    ((13, 0.31, 0.6, 0, 0, 7), 8, "tempo run"),
    ((4, 0.31, 0.4, 0, 0, 6), 9, "interval"),
    ((10, 0.1, 0.5, 0, 0, 7), None, None),
]


def _feature_rows(spark, cases):
    rows = []
    for i, ((d, v, i_score, wr, h, p), _, _) in enumerate(cases):
        values = dict.fromkeys(FEATURES, 0.0)
        values.update(distance_km=float(d), variability_score=float(v),
                      intensity_score=float(i_score), work_rest_ratio=float(wr),
                      high_intensity_time=float(h), avg_pace=float(p))
        rows.append((i, 1, *[values[c] for c in FEATURES]))
    cols = "activity_id bigint, athlete_id bigint, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, cols)


def test_every_rule_in_order(spark):
    out = {r.activity_id: (r.rule, r.run_type)
           for r in classify.rule_labels(_feature_rows(spark, RULE_CASES)).collect()}
    for i, (_, rule, label) in enumerate(RULE_CASES):
        assert out[i] == (rule, label)


def test_null_compares_false(spark):
    df = _feature_rows(spark, [((15, 0, 0, 0, 0, 6), 1, "long run")])
    df = df.withColumn("distance_km", F.lit(None).cast("double"))
    assert classify.rule_labels(df).first().rule is None


def test_week_start_and_month(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 3, 9, 7, 0)), (2, 1, dt.datetime(2025, 3, 10, 0, 0))],
        "activity_id bigint, athlete_id bigint, start_date_local timestamp_ntz")
    out = {r.activity_id: r for r in trends.calendar_buckets(df).collect()}
    assert out[1].week_start == dt.date(2025, 3, 3)
    assert out[2].week_start == dt.date(2025, 3, 10)
    assert out[1].year_month == "2025-03"


def test_exact_value_rounding(spark):
    df = spark.createDataFrame([(5.015,), (2.675,), (0.125,), (None,)], "x double")
    got = [r.r for r in df.select(round_exact(F.col("x"), 2).alias("r")).collect()]
    assert got == [round(5.015, 2), round(2.675, 2), round(0.125, 2), None]


def test_listing_and_card_text(spark):
    runs = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 3, 9, 7, 59), "Easy", 5.0, 61.5, 4.1, 12.5, 140.0),
         (2, 1, dt.datetime(2025, 3, 10, 7, 0), "Short", 1.0, 5.0, None, 0.0, None)],
        "activity_id bigint, athlete_id bigint, start_date_local timestamp_ntz, run_name string, "
        "distance_km double, moving_time_min double, pace_min_per_km double, "
        "total_elevation_gain_m double, average_heartrate double")
    labels = spark.createDataFrame([(1, "long run")], "activity_id bigint, run_type string")
    listing = {r.activity_id: r for r in reports.run_table(runs, labels).collect()}
    assert listing[1].pace == "4 min 5 sec"
    assert listing[1].moving_time == "1 hr 1 min 30 sec"
    assert listing[1].run_type == "Long Run"
    assert listing[2].pace == "" and listing[2].run_type == "Unknown"
    assert listing[2].moving_time == "5 min 0 sec"
    detail = runs.select("activity_id", "athlete_id", "run_name", "start_date_local",
                         F.lit("unknown").alias("run_type"),
                         F.lit(None).cast("double").alias("temp_c"),
                         F.lit(None).cast("double").alias("humidity_pct"))
    cards = {r.activity_id: r for r in reports.run_cards(
        detail, runs.withColumn("summary_polyline", F.lit(None))).collect()}
    assert cards[1].pace_text == "4 min 6 sec/km"
    assert cards[1].duration_text == "1:01:30"
    assert cards[1].date_text == "Sunday, March 09, 2025 at 07:59"
    assert cards[1].elevation_text == "12"
    assert cards[2].pace_text is None


@pytest.mark.parametrize("pace,expected", [(4.1, "4 min 6 sec/km"), (4.999, "4 min 60 sec/km")])
def test_card_pace_rounds_half_even(spark, pace, expected):
    df = spark.createDataFrame([(pace,)], "p double")
    assert df.select(reports.card_pace_text(F.col("p")).alias("t")).first().t == expected
