"""Hand-worked cases of the training load."""

from __future__ import annotations

import datetime as dt

import pytest

from stridelab.operators.trends import training_load


def test_rest_days_count(spark):
    first = dt.datetime(2025, 3, 1, 7)
    runs = spark.createDataFrame(
        [(1, first, 10.0), (1, first + dt.timedelta(days=8), 5.0), (2, first, None), (3, None, 4.0)],
        "athlete_id long, start_date_local timestamp_ntz, distance_km double")
    days = {(r.athlete_id, (r.day - first.date()).days + 1): r for r in training_load(runs).collect()}
    assert sorted(days) == [*((1, n) for n in range(1, 10)), (2, 1)]
    assert days[1, 8].km_7d == 0 and days[1, 8].km_28d == 10
    assert (days[1, 9].km_7d, days[1, 9].km_28d) == (5, 15)
    assert days[1, 9].load_ratio == pytest.approx(4 / 3)
    assert days[2, 1].km == 0 and days[2, 1].load_ratio is None
