"""Syncs write the rows they change, count them, and never let an older fetch win."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stridelab import schemas
from stridelab.plans import sync
from stridelab.sources import tables
from stridelab.streaming import sync as streaming

NOW = dt.datetime(2025, 6, 1)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 5, 31, hour)


def activity(number: int, hour: int, name: str = "a", start: str = "2025-05-30T07:10:00Z", kind: str = "Run") -> tuple:
    """A provider's activity summary, made up for the test."""
    return number, 1, kind, name, start, 5000.0, 1500.0, 10.0, 140.0, 160.0, None, at(hour)


def write(spark, folder, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(os.path.join(str(folder), f"{name}.parquet"))


@pytest.fixture()
def root(spark, tmp_path):
    runs = [(i, 1, dt.datetime(2025, 5, 1), "stored", 5.0, 25.0, 5.0, 0.0, None, None, None, 47.0, 8.0, NOW) for i in range(200)]
    write(spark, tmp_path, "runs", runs)
    write(spark, tmp_path, "run_streams", [(i, 1, k, 140.0, 3.0, k, 3.0 * k) for i in range(20) for k in range(5)])
    return str(tmp_path)


def change_rows(spark, store: str, name: str) -> int:
    return spark.read.parquet(*tables.current_parts(spark, store, tables.changes_of(name)).values()).count()


def test_a_sync_writes_what_it_changes_and_reports_it(spark, root):
    write(spark, root, "activity_feed", [activity(i, 1) for i in range(195, 205)] + [activity(300, 1, kind="Ride"), activity(7, 1, start="soon")])
    store = tables.open_store(spark, root, sync.STORED)
    merged = sync.sync_runs(spark, root, NOW, store)
    assert merged.count() == 205 and merged.filter("run_name = 'a'").count() == 10
    assert change_rows(spark, store, "runs") == 10
    report = {r.measure: r.value for r in sync.sync_reports(spark, store).collect()}
    assert report == {"activities_pulled": 12, "runs_new": 5, "runs_updated": 5}


def test_samples_weather_and_wearables_report_too(spark, root):
    write(spark, root, "stream_payloads", [(3, 1, [0, 1], [1.0, 2.0], None, None, at(1)), (4, 1, [], None, None, None, at(1)), (900, 1, [0], None, None, None, at(1))])
    write(spark, root, "weather_by_run", [(0, 1, dt.datetime(2025, 5, 1), 47.0, 8.0, None, 50.0)])
    write(spark, root, "weather_payloads", [(47.0, 8.0, (["2025-05-01T00:00"], [11.0], [60.0]), at(1))])
    day = ("2025-05-31", None, None, 600, 500, 80, "1")
    write(spark, root, "wearable_feed", [(1, "sleep", [day], at(1)), (1, "readiness", [day, day], at(1))])
    store = tables.open_store(spark, root, sync.STORED)
    assert sync.sync_samples(spark, root, store).count() == 100 - 5 + 2 + 1
    assert change_rows(spark, store, "run_streams") == 3
    assert sync.store_weather(spark, store, tables.load_table(spark, root, "weather_payloads")) == {"weather_inserted": 199, "weather_updated": 1}
    assert sync.sync_readiness(spark, root, store=store).count() == 2 and sync.sync_sleep(spark, root, store=store).first().sleep_minutes == 10
    report = {(r.step, r.measure): r.value for r in sync.sync_reports(spark, store).collect()}
    assert report["samples", "activities_replaced"] == 2 and report["wearable", "readiness_records"] == 2 and report["wearable", "activity_records"] == 0


def test_many_changes_are_written_into_their_buckets(spark, root, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_KEPT", 2)
    store = tables.open_store(spark, root, sync.STORED)
    for turn in range(5):
        sync.store_runs(spark, store, spark.createDataFrame([activity(i, turn, f"turn {turn}") for i in (1, 500 + turn)], schemas.TABLES["activity_feed"]), NOW)
        runs = tables.load_table(spark, store, "runs")
        assert runs.count() == 201 + turn and runs.filter("activity_id = 1").first().run_name == f"turn {turn}"
    assert len(tables.current_parts(spark, store, "runs")) > 1 and len(tables.current_parts(spark, store, "runs.changes")) == 2


def test_streams_keep_the_latest_fetch_and_undo_what_it_withdraws(spark, root, tmp_path):
    landing, checkpoint = tmp_path / "landing", str(tmp_path / "checkpoint")
    names = ("activity_feed", "stream_payloads", "weather_payloads", "wearable_feed")
    for name in names:
        write(spark, landing, name, [])
    sources = {name: str(landing / f"{name}.parquet") for name in names}

    def synced() -> tuple[dict, dict]:
        got = streaming.sync_from_streams(spark, root, sources, checkpoint)
        samples = got["run_streams"].groupBy("activity_id").count().collect()
        return {r.activity_id: r.run_name for r in got["runs"].collect()}, {r.activity_id: r["count"] for r in samples}

    write(spark, landing, "activity_feed", [activity(1, 5, "new"), activity(2, 5, "new"), activity(900, 5, "new"), activity(901, 5, "new")])
    write(spark, landing, "stream_payloads", [(1, 1, [0], None, None, None, at(5)), (2, 1, [0], None, None, None, at(5)), (900, 1, [0], None, None, None, at(5))])
    runs, samples = synced()
    assert (runs[1], runs[2], runs[900], len(runs)) == ("new", "new", "new", 202)
    assert (samples[1], samples[2], samples[900]) == (1, 1, 1)
    # An older fetch lands late; a newer one can't be read, so the stored rows count again.
    write(spark, landing, "activity_feed", [activity(1, 3, "old"), activity(2, 9, start="soon"), activity(900, 9, start="soon")])
    write(spark, landing, "stream_payloads", [(1, 1, [0, 1], None, None, None, at(3)), (2, 1, None, None, None, None, at(9)), (900, 1, [], None, None, None, at(9))])
    runs, samples = synced()
    assert (runs[1], runs[2], runs[901], len(runs)) == ("new", "stored", "new", 201) and 900 not in runs
    assert (samples[1], samples[2]) == (1, 5) and 900 not in samples
    assert synced() == (runs, samples)


def test_a_few_changed_runs_need_no_shuffle_of_all_samples(spark, root, tmp_path):
    landing, seconds = tmp_path / "landing", list(range(2000))
    # Made-up payloads: long ones, and empty ones that leave the stored samples.
    rows = [(i, 1, seconds, [100.0 + (i * k) % 97 for k in seconds], [1 + (i + k) % 89 / 7 for k in seconds], None, at(1)) for i in range(40)]
    write(spark, landing, "stream_payloads", rows + [(i, 1, [], None, None, None, at(2)) for i in range(5)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)  # less than the samples' size, more than the keys'
    try:
        samples = streaming.replace_samples_from_stream(spark, root, str(landing / "stream_payloads.parquet"), str(tmp_path / "checkpoint"))
        plan = samples._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r.activity_id: r["count"] for r in samples.groupBy("activity_id").count().collect()} == {i: 2000 if i >= 5 else 5 for i in range(40)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
