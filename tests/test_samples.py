"""Hand-worked cases for the sensor-sample operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stridelab import schemas
from stridelab.operators import efforts
from stridelab.operators import samples as ops
from stridelab.operators.efforts import best_efforts, shortest_time


def _samples(spark, rows):
    """rows: (activity_id, stream_index, time_sec, velocity, heartrate)."""
    data = [(a, 1, i, hr, v, t, None) for a, i, t, v, hr in rows]
    return spark.createDataFrame(data, schemas.RUN_STREAMS)


def _cycling(n, activity=1, hrs=(130.0, 150.0, 150.0)):
    vs = (2.0, 4.0, 4.0)
    return [(activity, i, 10 * i, vs[i % 3], hrs[i % 3]) for i in range(n)]


def test_stream_features_example(spark):
    row = ops.stream_features(_samples(spark, _cycling(24))).first()
    assert row.pace_cv == pytest.approx(0.353553, abs=1e-6)
    assert row.hr_cv == pytest.approx(0.065777, abs=1e-6)
    assert row.effort_spike_rate == pytest.approx(1 / 3)
    assert row.high_intensity_pct == pytest.approx(2 / 3)
    assert row.work_rest_ratio == pytest.approx(2.0)


def test_stream_features_strict_example(spark):
    row = ops.stream_features_strict(_samples(spark, _cycling(24))).first()
    assert row.pace_cv == pytest.approx(0.282843, abs=1e-6)
    assert row.work_rest_ratio == pytest.approx(2.0)


def test_small_runs(spark):
    ten = _samples(spark, _cycling(10))
    row = ops.stream_features(ten).first()
    assert row.pace_cv is None and row.hr_cv is None
    assert row.high_intensity_pct == pytest.approx(0.6)
    assert ops.stream_features_strict(ten).count() == 0


def test_all_hard_samples(spark):
    hard = _samples(spark, _cycling(24, hrs=(150.0, 150.0, 150.0)))
    assert ops.stream_features(hard).first().work_rest_ratio is None
    assert ops.stream_features_strict(hard).first().work_rest_ratio == 0.0


def test_filter_comes_before_the_previous_sample(spark):
    # The 255 bpm sample is dropped, so the next delta is taken from 120.
    rows = [(7, 0, 0, 3.0, 120.0), (7, 1, 10, 3.0, 255.0), (7, 2, 20, 3.0, 140.0)]
    deltas = {r.stream_index: r.hr_delta
              for r in ops.heart_rate_deltas(_samples(spark, rows)).collect()}
    assert deltas == {0: None, 2: 20.0}


def test_repeated_rows_count_separately(spark):
    rows = [(3, 0, 0, 3.0, 120.0), (3, 0, 0, 3.0, 120.0), (3, 1, 10, 3.0, 130.0)]
    assert ops.valid_samples(_samples(spark, rows)).count() == 3
    assert ops.heart_rate_deltas(_samples(spark, rows)).count() == 3


def test_run_profile_example(spark):
    rows = [(9, 0, 0, 4.0, 120.0), (9, 1, 10, 4.0, 130.0), (9, 2, 20, 0.0, 135.0),
            (9, 3, 30, 1.25, 140.0), (9, 4, 40, 2.5, 150.0)]
    out = sorted(ops.run_profiles(_samples(spark, rows)).collect(), key=lambda r: r.time_sec)
    assert [r.time_sec for r in out] == [0, 10, 40]
    assert [round(r.km, 4) for r in out] == [0.0, 0.04, 0.09]
    assert [round(r.smoothed_pace, 4) for r in out] == [4.1667, 4.1667, 5.0]
    assert [round(r.smoothed_hr, 2) for r in out] == [120.0, 125.0, 133.33]


def test_profiles_and_null_drops(spark):
    rows = [(5, 0, 0, None, 120.0), (5, 1, 10, 3.0, None), (5, 2, 20, 3.0, 130.0)]
    df = _samples(spark, rows)
    assert ops.valid_samples(df, "features").count() == 1
    assert ops.valid_samples(df, "strict").count() == 1
    assert ops.valid_samples(df, "detail").count() == 1
    with pytest.raises(ValueError):
        ops.valid_samples(df, "nonsense")


def test_stream_pace(spark):
    rows = [(1, 0, 0, 0.0, 120.0), (1, 1, 10, -1.0, 120.0), (1, 2, 20, None, 1.0),
            (1, 3, 30, 2.5, 120.0)]
    pace = {r.stream_index: r.pace_min_per_km
            for r in ops.stream_pace(_samples(spark, rows)).collect()}
    assert pace[0] is None and pace[1] is None and pace[2] is None
    assert pace[3] == pytest.approx(1000 / 150)


def test_samples_with_stats_threshold(spark):
    df = _samples(spark, _cycling(21) + _cycling(20, activity=2))
    out = ops.samples_with_stats(df)
    assert {r.activity_id for r in out.collect()} == {1}
    assert out.first().total_points == 21


def test_one_exchange_for_window_and_aggregate(spark):
    plan = ops.stream_features(_samples(spark, _cycling(24)))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_best_effort_example(spark):
    way = [(0, 0.0), (600, 2600.0), (1500, 5200.0), (1700, 7600.0)]
    glitch = [(1600, None, 25.0)]
    rows = [(1, 4, i, None, 3.0, t, d) for i, (t, d) in enumerate(way)]
    rows += [(2, 4, i, None, v, t, d) for i, (t, d, v) in enumerate([(t, d, 3.0) for t, d in way] + glitch)]
    samples = spark.createDataFrame(rows, schemas.RUN_STREAMS)
    runs = spark.createDataFrame([(1, 4), (2, 5), (3, 6)], "activity_id long, athlete_id long")
    found = {(r.athlete_id, r.race): (r.activity_id, r.seconds) for r in best_efforts(runs, samples).collect()}
    assert found == {(4, "5K"): (1, 1100), (5, "5K"): (2, 1500)}


@pytest.mark.parametrize("seed", range(20))
def test_shortest_time_equals_all_pairs(seed):
    rng = random.Random(seed)
    samples = [(t, low := rng.uniform(0, 30) + t, low + rng.choice([0, 5])) for t in range(0, 60, 2)]
    pairs = [b[0] - a[0] for a in samples for b in samples if b[0] > a[0] and b[2] - a[1] >= 25]
    assert shortest_time(samples, 25) == min(pairs, default=None)


@pytest.mark.parametrize("seed", range(20))
def test_all_ends_at_once_equal_one_after_another(seed):
    rng = random.Random(seed)
    low = [0.0]
    for _ in range(40):
        low.append(low[-1] + rng.choice([0, 0.1, 0.7, 3]))
    samples = [(2 * i, d, d + rng.choice([0, 5])) for i, d in enumerate(low)]
    times, low, high = (np.array(x) for x in zip(*samples))
    assert efforts._shortest_forward(times, low, high, 7) == shortest_time(samples, 7)


def test_runs_may_go_on_in_the_next_batch():
    rows = [(a, 10 * i, 100.0 * i * a, 3.0) for a in (1, 2, 3) for i in range(60)]
    table = pa.table(dict(zip(("activity_id", "time_sec", "distance_m", "velocity_smooth"), zip(*rows))))
    found = [sorted(tuple(r.values()) for b in efforts._efforts_by_run(iter(table.to_batches(size))) for r in b.to_pylist()) for size in (7, 1000)]
    assert found[0] == found[1] == [(1, "5K", 500), (2, "10K", 500), (2, "5K", 250), (3, "10K", 340), (3, "5K", 170)]
