"""Exact quantiles from sketches and brackets equal Spark's exact percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stridelab.operators.quantiles import exact_quantiles, grouped_quantiles


def _values(spark, seed=11):
    rnd = random.Random(seed)
    rows = []
    for g, n in [(1, 1), (2, 2), (3, 7), (4, 400), (5, 3000)]:
        for _ in range(n):
            # Repeats and NULLs on purpose: a coarse grid of values.
            v = None if rnd.random() < 0.05 else round(rnd.gauss(5, 2), 1)
            rows.append((g, v))
    rows += [(6, None), (6, None)]
    rows += [(7, 3.0)] * 500 + [(7, 4.0)] * 3
    return spark.createDataFrame(rows, "g bigint, v double")


@pytest.mark.parametrize("accuracy", [20, 10000])
def test_matches_exact_percentile(spark, accuracy):
    df = _values(spark)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", probs, accuracy).collect()}
    expected = {r.g: r.q for r in df.groupBy("g").agg(
        F.percentile("v", probs).alias("q")).collect() if r.q is not None}
    assert set(got) == set(expected)
    for g, qs in expected.items():
        assert got[g] == pytest.approx(qs, abs=1e-12)


def test_grouped_quantiles_pivot(spark):
    df = _values(spark).withColumn("w", F.col("v") * 2)
    out = {r.g: r for r in grouped_quantiles(df, "g", ["v", "w"], [0.5], accuracy=20).collect()}
    med = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    for g, m in med.items():
        if m is None:
            assert g not in out or out[g]._q_v is None
        else:
            assert out[g]._q_v[0] == pytest.approx(m)
            assert out[g]._q_w[0] == pytest.approx(2 * m)
