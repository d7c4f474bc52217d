"""Keyed merges of a batch into a stored table.

Plain Parquet has no MERGE, so every merge is a pure function that returns the
new table: stored rows whose key the batch does not touch, plus the batch rows.
The caller writes the result to a new folder, never over the one it read, so a
failed or retried write leaves the stored version intact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.functions.times import utc_literal


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (e.g. latest ``fetched_at``).

    Written as a ``row_number() = 1`` filter, which Spark plans as a window
    group limit: every task keeps one row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key is in ``batch`` and insert new keys.

    ``batch`` must hold one row per key. Nothing is deleted.
    """
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def replace_groups(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace every target row of each group present in ``batch``.

    Used where a batch carries a group's full new contents (all samples of an
    activity, all wearable records of an athlete).
    """
    groups = batch.select(*keys).distinct()
    kept = target.join(groups, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def stamp(df: DataFrame, column: str, now: dt.datetime) -> DataFrame:
    """Set ``column`` to the single batch time ``now`` (UTC when naive) on every row."""
    return df.withColumn(column, utc_literal(now))


def upsert_run_types(run_types: DataFrame, labels: DataFrame, now: dt.datetime) -> DataFrame:
    """Store labels with one classification time for the whole batch."""
    batch = stamp(labels.select("activity_id", "athlete_id", "run_type"), "classified_at", now)
    return upsert(run_types, batch, ["activity_id"])
