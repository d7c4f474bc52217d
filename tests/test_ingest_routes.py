"""Hand-worked cases for feed normalisation, merges, weather matching and routes."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stridelab import schemas
from stridelab.operators import ingest, merge, routes

FETCH = dt.datetime(2025, 5, 31, 12, 0)


def _feed(spark, rows):
    """rows: (id, type, start text, distance m, moving s, gain, route, fetched_at)."""
    data = [(i, 1, t, f"run {i}", s, d, m, g, 140.0, 170.0, None if r is None else (r,), f)
            for i, t, s, d, m, g, r, f in rows]
    return spark.createDataFrame(data, schemas.ACTIVITY_FEED)


def test_normalize_rounds_from_exact_values(spark):
    feed = _feed(spark, [
        (1, "Run", "2025-05-30T07:59:00Z", 5015.0, 1500.0, None, "_ulLnnqC", FETCH),
        (2, "Run", "2025-05-30T08:00:00Z", 4.0, 60.0, 3.333, None, FETCH),
        (3, "run", "2025-05-30T08:00:00Z", 5000.0, 1500.0, 1.0, None, FETCH),
        (4, "Run", "2025-13-30T08:00:00Z", 5000.0, 1500.0, 1.0, None, FETCH),
        (5, "Run", None, 5000.0, 1500.0, 1.0, None, FETCH),
    ])
    out = {r.activity_id: r for r in ingest.normalize_activities(feed).collect()}
    assert set(out) == {1, 2}
    assert (out[1].distance_km, out[1].moving_time_min, out[1].pace_min_per_km) == (5.01, 25.0, 4.99)
    assert out[1].total_elevation_gain_m == 0.0
    assert (out[1].latitude, out[1].longitude) == (2.2, -0.75)
    assert out[1].start_date_local == dt.datetime(2025, 5, 30, 7, 59)
    assert out[2].distance_km == 0.0 and out[2].pace_min_per_km is None
    assert out[2].total_elevation_gain_m == 3.33
    assert {r.id for r in ingest.rejected_activities(feed).collect()} == {4, 5}


def test_latest_fetch_wins_and_upsert_replays(spark):
    later = FETCH + dt.timedelta(hours=1)
    feed = _feed(spark, [
        (1, "Run", "2025-05-30T07:00:00Z", 5000.0, 1500.0, 1.0, None, later),
        (1, "Run", "2025-05-30T07:00:00Z", 9000.0, 1500.0, 1.0, None, FETCH),
    ])
    batch = ingest.normalize_activities(feed)
    assert batch.first().distance_km == 5.0
    stored = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 5, 30, 7), "old", 9.0, 25.0, 2.78, 0.0, None, None, None,
          None, None, dt.datetime(2025, 5, 1)),
         (2, 1, dt.datetime(2025, 5, 29, 7), "keep", 3.0, 15.0, 5.0, 0.0, None, None, None,
          None, None, dt.datetime(2025, 5, 1))], schemas.RUNS)
    now = dt.datetime(2025, 6, 1)
    once = ingest.upsert_runs(stored, batch, now)
    twice = ingest.upsert_runs(once, batch, now)
    rows = {r.activity_id: r for r in twice.collect()}
    assert twice.count() == 2
    assert rows[1].distance_km == 5.0 and rows[1].run_name == "run 1"
    assert rows[2].run_name == "keep"
    assert sorted(once.collect()) == sorted(twice.collect())


def test_explode_streams_cuts_to_shortest_channel(spark):
    payloads = spark.createDataFrame([
        (1, 1, [0, 1, 2], [120.0, 121.0], None, [], FETCH),
        (2, 1, [], [1.0], [1.0], [1.0], FETCH),
        (3, 1, None, [1.0], [1.0], [1.0], FETCH),
        (4, 1, [0, 5], [None, 130.0], [3.0, 3.0], [0.0, 15.0], FETCH),
    ], schemas.STREAM_PAYLOADS)
    rows = ingest.explode_streams(payloads).collect()
    one = sorted((r.stream_index, r.heartrate, r.velocity_smooth) for r in rows
                 if r.activity_id == 1)
    assert one == [(0, 120.0, None), (1, 121.0, None)]
    assert {r.activity_id for r in rows} == {1, 4}
    stored = spark.createDataFrame([(2, 1, 0, 100.0, 2.0, 0, 0.0), (1, 1, 0, 1.0, 1.0, 0, 0.0)],
                                   schemas.RUN_STREAMS)
    merged = ingest.replace_streams(stored, ingest.explode_streams(payloads))
    assert sorted(r.activity_id for r in merged.collect()) == [1, 1, 2, 4, 4]


def test_weather_hour_match_and_fill(spark):
    runs = spark.createDataFrame([
        (1, 1, dt.datetime(2025, 5, 30, 7, 59), 2.2, -0.75),
        (2, 1, dt.datetime(2025, 5, 30, 7, 10), 2.2, -0.75),
        (3, 1, dt.datetime(2025, 5, 30, 7, 10), 2.2, -0.75),
    ], "activity_id bigint, athlete_id bigint, start_date_local timestamp_ntz, "
       "latitude double, longitude double")
    weather = spark.createDataFrame([
        (1, 1, dt.datetime(2025, 5, 30, 7, 59), 2.2, -0.75, None, 50.0),
        (2, 1, dt.datetime(2025, 5, 30, 7, 10), 2.2, -0.75, 5.0, 50.0),
    ], schemas.WEATHER_BY_RUN)
    payloads = spark.createDataFrame([
        (2.2, -0.75, (["2025-05-30T07:00", "2025-05-30T08:00"], [10.0, 11.0], [60.0, None]),
         FETCH),
    ], schemas.WEATHER_PAYLOADS)
    backlog = ingest.weather_backlog(runs, weather)
    assert {(r.activity_id, r.reason) for r in backlog.collect()} == {(1, "incomplete"),
                                                                       (3, "missing")}
    matches = ingest.match_weather_hour(backlog, ingest.explode_weather_hourly(payloads))
    assert {(r.activity_id, r.hour_text, r.temp_c) for r in matches.collect()} == {
        (1, "2025-05-30T07:00", 10.0), (3, "2025-05-30T07:00", 10.0)}
    filled = {r.activity_id: r for r in ingest.fill_weather(weather, backlog, matches).collect()}
    assert (filled[1].temp_c, filled[1].humidity_pct) == (10.0, 60.0)
    assert (filled[2].temp_c, filled[2].humidity_pct) == (5.0, 50.0)
    assert (filled[3].temp_c, filled[3].humidity_pct) == (10.0, 60.0)


def test_group_replacement_keeps_other_groups(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c")], "k bigint, v string")
    batch = spark.createDataFrame([(1, "z")], "k bigint, v string")
    out = sorted(tuple(r) for r in merge.replace_groups(stored, batch, ["k"]).collect())
    assert out == [(1, "z"), (2, "c"), (2, "c")]


def _plain_decode(route: str) -> list[tuple[float, float]]:
    """Plain Python decoder used only to check the Spark decoder."""
    values, value, shift = [], 0, 0
    for ch in route:
        b = ord(ch) - 63
        value |= (b & 31) << shift
        shift += 5
        if b < 32:
            values.append(~(value >> 1) if value & 1 else value >> 1)
            value, shift = 0, 0
    lat = lon = 0
    points = []
    for i in range(0, len(values), 2):
        lat += values[i]
        lon += values[i + 1]
        points.append((lat / 1e5, lon / 1e5))
    return points


@pytest.mark.parametrize("route,points", [
    ("_ulLnnqCgEfEgEfE", [(2.2, -0.75), (2.201, -0.751), (2.202, -0.752)]),
    ("_p~iF~ps|U", [(38.5, -120.2)]),
])
def test_known_routes(spark, route, points):
    df = spark.createDataFrame([(1, 1, route)], "activity_id bigint, athlete_id bigint, "
                                                "summary_polyline string")
    got = [(r.lat, r.lon) for r in routes.route_points(df).orderBy("seq").collect()]
    assert got == points


def test_zero_padded_token_of_any_length(spark):
    df = spark.createDataFrame([(1, 1, "_" * 15 + "?" + "_ulL")], "activity_id bigint, athlete_id bigint, "
                                                                  "summary_polyline string")
    assert [(r.lat, r.lon) for r in routes.route_points(df).collect()] == [(0.0, 2.2)]
    assert [(r.latitude, r.longitude) for r in routes.start_points(df).collect()] == [(0.0, 2.2)]


def test_malformed_routes_give_nothing(spark):
    bad = ["", "_ulLnnqC\n", "_ulL nnqC", "_ulLnnqCg", "_ulLnnq", None, "_ulLnnqCé"]
    df = spark.createDataFrame([(i, 1, r) for i, r in enumerate(bad)],
                               "activity_id bigint, athlete_id bigint, summary_polyline string")
    assert routes.route_points(df).count() == 0
    starts = routes.start_points(df).collect()
    assert all(r.latitude is None and r.longitude is None for r in starts)


def test_heat_cells_sum_to_points(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/runs.parquet")
    units = routes.route_point_units(runs)
    cells = routes.route_heat_cells(units)
    assert cells.agg(F.sum("points")).first()[0] == units.count()


def test_samples_replaced_report_matches_the_merge(spark, sf001):
    from stridelab.plans import sync as sync_plan
    from stridelab.sources.tables import load_table

    report = sync_plan.samples_replaced(spark, sf001)
    fresh = ingest.explode_streams(load_table(spark, sf001, "stream_payloads"))
    stored = load_table(spark, sf001, "run_streams")
    merged = ingest.replace_streams(stored, fresh)
    totals = report.agg(F.sum("samples_before"), F.sum("samples_after"),
                        F.sum("activities_replaced")).first()
    assert merged.count() == stored.count() - totals[0] + totals[1]
    assert totals[2] == fresh.select("activity_id").distinct().count()


def test_incomplete_reading_adds_no_row(spark):
    runs = spark.createDataFrame([(5, 1, dt.datetime(2025, 5, 30, 9, 30), 2.2, -0.75)],
                                 "activity_id bigint, athlete_id bigint, "
                                 "start_date_local timestamp_ntz, latitude double, longitude double")
    weather = spark.createDataFrame([], schemas.WEATHER_BY_RUN)
    payloads = spark.createDataFrame(
        [(2.2, -0.75, (["2025-05-30T09:00"], [10.0], [None]), FETCH)], schemas.WEATHER_PAYLOADS)
    backlog = ingest.weather_backlog(runs, weather)
    matches = ingest.match_weather_hour(backlog, ingest.explode_weather_hourly(payloads))
    assert [r.complete for r in matches.collect()] == [False]
    assert ingest.fill_weather(weather, backlog, matches).count() == 0


def test_sync_window_ranks_all_sports_newest_first(spark):
    feed = _feed(spark, [
        (1, "Ride", "2025-05-30T07:00:00Z", 1.0, 1.0, None, None, FETCH),
        (2, "Run", "2025-05-31T07:00:00Z", 1.0, 1.0, None, None, FETCH),
        (3, "Run", None, 1.0, 1.0, None, None, FETCH),
        (4, "Walk", "2025-05-31T07:00:00Z", 1.0, 1.0, None, None, FETCH),
        (2, "Run", "2025-05-29T07:00:00Z", 1.0, 1.0, None, None, FETCH - dt.timedelta(days=1)),
    ])
    ranked = [(r.id, r.rank) for r in ingest.sync_window(feed, None).orderBy("rank").collect()]
    assert ranked == [(4, 1), (2, 2), (1, 3), (3, 4)]
    assert [r.id for r in ingest.sync_window(feed, 2).collect()] in ([4, 2], [2, 4])


def test_wearable_records_unwrap(spark):
    # Responses made up for the test.
    data = [
        (7, "readiness", [("2025-05-30", "2025-05-30T00:00:00.000+03:00", None, None, None, 80,
                           "8894848840313252807632"),
                          ("2025-05-20", "2025-05-20T00:00:00+03:00", None, None, None, 70, "1")],
         FETCH),
        (7, "sleep", [("2025-05-31", None, "2025-05-30T23:10:00+03:00", 27000, 25000, None, "2")],
         FETCH),
        (7, "sleep", [], FETCH + dt.timedelta(hours=1)),
        (8, "sleep", [(None, None, "2025-05-28T22:00:00+02:00", None, 20000, None, "3")], FETCH),
    ]
    feed = spark.createDataFrame(data, schemas.WEARABLE_FEED)
    out = {(r.athlete_id, r.kind, r.record_id): r
           for r in ingest.unwrap_wearable_records(feed).collect()}
    assert set(out) == {(7, "readiness", "8894848840313252807632"), (7, "sleep", "2"),
                        (8, "sleep", "3")}
    ready = out[(7, "readiness", "8894848840313252807632")]
    assert ready.timestamp == dt.datetime(2025, 5, 30) and ready.score == 80
    sleep = out[(7, "sleep", "2")]
    assert sleep.timestamp == dt.datetime(2025, 5, 31) and sleep.day == dt.date(2025, 5, 31)
    assert sleep.total_sleep_duration == 25000 and sleep.sleep_minutes == 450.0
    late = out[(8, "sleep", "3")]
    assert late.timestamp == dt.datetime(2025, 5, 28, 22, 0) and late.day == dt.date(2025, 5, 28)
    assert late.sleep_minutes is None


def test_local_times_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2025-03-30T02:30:00Z",), ("2025-02-30T02:30:00Z",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = [r.t for r in df.select(ingest.local_time(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2025, 3, 30, 2, 30), None]
