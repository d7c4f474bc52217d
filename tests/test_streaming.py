"""Streaming jobs end where the batch jobs end, however the input is split,
and a restart from the checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stridelab.operators import ingest
from stridelab.plans import sync as sync_plan
from stridelab.sources.tables import load_table
from stridelab.streaming import sync


def _land(table, folder: str, parts: int, first: int = 0, count: int | None = None) -> None:
    """Write rows of ``table`` as ``parts`` files; only files first..first+count."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    last = parts if count is None else first + count
    for i in range(first, last):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:04d}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sample_stream_keeps_the_latest_payload(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "stream_payloads.parquet"))
    # Newest fetches land first, so older fetches of an activity arrive later.
    ordered = table.take(
        table.column("fetched_at").to_pandas().sort_values(ascending=False).index.to_numpy())
    source = str(tmp_path / "payloads")
    _land(ordered, source, 5)
    out = sync.replace_samples_from_stream(spark, sf001, source, str(tmp_path / "cp"),
                                           max_files_per_trigger=1)
    fresh = ingest.explode_streams(load_table(spark, sf001, "stream_payloads"))
    expected = ingest.replace_streams(load_table(spark, sf001, "run_streams"), fresh)
    cols = expected.columns
    assert _rows(out, cols) == _rows(expected, cols)


def test_incremental_sync_equals_one_batch(spark, sf001, tmp_path):
    sources = {}
    for name in ("activity_feed", "stream_payloads", "weather_payloads", "wearable_feed"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        order = table.column("fetched_at").to_pandas().sort_values(ascending=False).index
        sources[name] = str(tmp_path / name)
        _land(table.take(order.to_numpy()), sources[name], 3)
    tables = sync.sync_from_streams(spark, sf001, sources, str(tmp_path / "cp"),
                                    max_files_per_trigger=1)
    batch_runs = sync_plan.merged_runs(spark, sf001)
    cols = [c for c in batch_runs.columns if c != "updated_at"]
    assert _rows(tables["runs"], cols) == _rows(batch_runs, cols)
    stored = load_table(spark, sf001, "runs")
    untouched = stored.join(ingest.normalize_activities(load_table(spark, sf001, "activity_feed"))
                            .select("activity_id"), "activity_id", "left_anti")
    assert _rows(tables["runs"].join(untouched.select("activity_id"), "activity_id"),
                 ["activity_id", "updated_at"]) == _rows(untouched, ["activity_id", "updated_at"])
    batch_weather = sync_plan.merged_weather(spark, sf001)
    assert _rows(tables["weather_by_run"], batch_weather.columns) == _rows(
        batch_weather, batch_weather.columns)
    records = ingest.unwrap_wearable_records(load_table(spark, sf001, "wearable_feed"))
    batch_sleep = ingest.replace_sleep(load_table(spark, sf001, "sleep"), records)
    assert _rows(tables["sleep"], batch_sleep.columns) == _rows(batch_sleep, batch_sleep.columns)
    assert tables["runs"].filter(F.col("updated_at").isNull()).count() == 0


def test_incremental_sync_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    names = ("activity_feed", "stream_payloads", "weather_payloads", "wearable_feed")
    tables = {n: pq.read_table(os.path.join(sf001, f"{n}.parquet")) for n in names}
    sources = {n: str(tmp_path / n) for n in names}
    checkpoint = str(tmp_path / "cp")
    for n in names:
        _land(tables[n], sources[n], 4, 0, 2)
    sync.sync_from_streams(spark, sf001, sources, checkpoint, max_files_per_trigger=1)
    for n in names:
        _land(tables[n], sources[n], 4, 2, 2)
    after = sync.sync_from_streams(spark, sf001, sources, checkpoint, max_files_per_trigger=1)
    batch_runs = sync_plan.merged_runs(spark, sf001)
    cols = [c for c in batch_runs.columns if c != "updated_at"]
    assert _rows(after["runs"], cols) == _rows(batch_runs, cols)
    fresh = ingest.explode_streams(load_table(spark, sf001, "stream_payloads"))
    expected = ingest.replace_streams(load_table(spark, sf001, "run_streams"), fresh)
    assert _rows(after["run_streams"], expected.columns) == _rows(expected, expected.columns)
    records = ingest.unwrap_wearable_records(load_table(spark, sf001, "wearable_feed"))
    batch_ready = ingest.replace_readiness(load_table(spark, sf001, "readiness"), records)
    assert _rows(after["readiness"], batch_ready.columns) == _rows(batch_ready,
                                                                  batch_ready.columns)


def test_original_rows_are_looked_up_without_holding_the_table(spark):
    original = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "activity_id long, name string")
    rows = sync._originals(original, spark.createDataFrame([(1,), (3,)], "activity_id long"))
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, "a", True), (1, "b", True), (3, None, False)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("LeftAnti"):]  # missing keys are told from the rows found


def test_weather_changes_hold_no_readings(spark, sf001, monkeypatch):
    plans, store_changes = {}, sync.store_changes

    def watched(spark, store, step, changes, **known):
        plans[step] = "".join(rows._jdf.queryExecution().optimizedPlan().toString() for rows, _ in changes.values())
        return store_changes(spark, store, step, changes, **known)

    monkeypatch.setattr(sync, "store_changes", watched)
    sync.incremental_sync(spark, sf001)
    assert "temp_c" in plans["weather"] and "fetched_at" not in plans["weather"]
