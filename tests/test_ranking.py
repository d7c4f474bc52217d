"""Spread row numbers equal window row numbers, heavy keys included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stridelab.operators.ranking import spread_row_number


def test_matches_window_row_number(spark):
    rnd = random.Random(5)
    # One key holds most rows; the order values are unique per key.
    rows = [(1 if i % 3 else rnd.randint(2, 30), i, rnd.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, v double")
    order = [F.col("v").desc(), F.col("id").desc()]
    got = spread_row_number(df, "k", order, partitions=7).select("id", "rank")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order))
                     .alias("rank"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == 5000


def test_ranks_hold_on_many_rows_with_other_columns(spark):
    df = spark.range(1_000_000).select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 50).alias("k"), "id",
        F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("spare"))
    got = spread_row_number(df, "k", [F.col("v").desc()], partitions=9).select("id", "rank")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc()))
                     .alias("plain"))
    both = got.join(want, "id")
    assert both.count() == 1_000_000 and both.filter("rank != plain").isEmpty()


def test_sync_window_without_cap(spark, sf001):
    from stridelab.operators import ingest
    from stridelab.sources.tables import load_table

    feed = load_table(spark, sf001, "activity_feed")
    spread = ingest.sync_window(feed, None)
    capped = ingest.sync_window(feed, 10 ** 9)
    cols = ["athlete_id", "id", "rank"]
    assert spread.select(*cols).exceptAll(capped.select(*cols)).count() == 0
    assert spread.count() == capped.count()
