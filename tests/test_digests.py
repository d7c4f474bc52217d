"""Coaching digests and the trend tables they rest on, worked out by hand on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from stridelab import schemas
from stridelab.operators import  trends

DAY = dt.datetime(2025, 5, 30)


def rows(spark, name: str, data: list[tuple]):
    return spark.createDataFrame(data, schemas.TABLES[name])


def run(number: int, start: dt.datetime, km: float = 10.0, pace: float | None = 5.25, heart: float | None = 151.9) -> tuple:
    return number, 1, start, "run", km, 52.5, pace, 20.0, None, heart, 170.0, None, None, start


def test_weeks_start_on_monday_and_add_up(spark):
    runs = rows(spark, "runs", [run(1, dt.datetime(2025, 5, 25, 23, 59), km=3.0), run(2, dt.datetime(2025, 5, 26), km=4.0), run(3, dt.datetime(2025, 6, 1), km=5.0, pace=6.0)])
    weeks = trends.weekly_distance(runs).orderBy("week_start").collect()
    assert [(str(r.week_start), r.total_km, r.n_runs, r.cumulative_km) for r in weeks] == [("2025-05-19", 3.0, 1, 3.0), ("2025-05-26", 9.0, 2, 12.0)]
    months = trends.monthly_trends(runs).orderBy("year_month").collect()
    assert [(r.year_month, r.total_km, r.mean_pace) for r in months] == [("2025-05", 7.0, 5.25), ("2025-06", 5.0, 6.0)]
    assert trends.last_run(runs).first().last_start == dt.datetime(2025, 6, 1)
