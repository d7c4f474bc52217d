"""Syncs that build on each other, day by day."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from stridelab import schemas
from stridelab.operators import classify as classify_ops
from stridelab.operators import ingest
from stridelab.operators.samples import stream_features
from stridelab.plans import classify, refresh, sync
from stridelab.session import fresh_path
from stridelab.sources import tables
from stridelab.sources.tables import current_parts, load_table, open_store, publish, replace_in_buckets


def test_each_day_starts_from_the_last(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(classify, "stream_features", None)  # no day goes through all samples again
    days = refresh.daily_refresh(spark, root).orderBy("sync_date").collect()
    feeds = [load_table(spark, root, name).select(F.to_date("fetched_at").alias("day")) for name in refresh.FEEDS]
    assert [r.sync_date for r in days] == sorted({r.day for feed in feeds for r in feed.distinct().collect()})
    assert all(value is not None for r in days for value in r)
    stored = {r.activity_id for r in load_table(spark, root, "runs").collect()}
    landed = load_table(spark, root, "activity_feed").withColumn("day", F.to_date("fetched_at"))
    for r in days:
        batch = ingest.normalize_activities(landed.filter(F.col("day") == r.sync_date)).collect()
        ids = {x.activity_id for x in batch}
        assert (r.runs_new, r.runs_updated) == (len(ids - stored), len(ids & stored))
        stored |= ids


def test_untouched_buckets_keep_their_files(spark, data_dir):
    root, store = f"{data_dir}/sf0.001", fresh_path(spark, "store")
    publish(spark, store, {"run_streams": current_parts(spark, root, "run_streams")})
    samples = load_table(spark, store, "run_streams")
    count, one = samples.count(), samples.select("activity_id").first().activity_id
    run = samples.filter(F.col("activity_id") == one)
    size = run.count()
    for repeats in range(2):
        before = current_parts(spark, store, "run_streams")
        after = replace_in_buckets(spark, store, "run_streams", "activity_id", run.select("activity_id").distinct(), run.limit(1))
        publish(spark, store, {"run_streams": after})
    assert sum(before[b] != after[b] for b in before) == 1 and before.keys() == after.keys()
    assert load_table(spark, store, "run_streams").count() == count - size + 1


def test_unreadable_lines_are_found_after_a_sync(spark, data_dir, tmp_path):
    root, day = f"{data_dir}/sf0.001", dt.date(2025, 5, 31)
    folder = tmp_path / "activity_feed" / f"sync_date={day}"
    folder.mkdir(parents=True)
    # Lines made up for the test: a whole one, one with a distance that is no number, and one cut off.
    whole = '{"id": 1, "athlete_id": 1, "type": "Run", "distance": 5000.0, "moving_time": 1500.0, "start_date_local": "2025-05-30T07:00:00Z", "fetched_at": "2025-05-31T08:00:00Z"}'
    lines = [whole, whole.replace('"id": 1', '"id": 2').replace("5000.0", '"far"'), whole[:40]]
    (folder / "part.json").write_text("\n".join(lines))
    store = open_store(spark, root, sync.STORED)
    report = refresh.sync_day(spark, store, str(tmp_path), day, day)
    assert report[:3] == (day, 2, 1)
    assert sorted(tuple(r) for r in refresh.rejected_lines(spark, store).collect()) == sorted(("activity_feed", x, day) for x in lines[1:])


def test_steps_side_by_side_keep_each_others_tables(spark):
    store, names = fresh_path(spark, "store"), [f"table{i}" for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda name: publish(spark, store, {name: {None: f"/{name}"}}), names))
    assert [current_parts(spark, store, name) for name in names] == [{None: f"/{name}"} for name in names]


def test_a_version_is_read_once(spark, data_dir):
    store, context = open_store(spark, f"{data_dir}/sf0.001", sync.STORED), spark.sparkContext
    parts = current_parts(spark, store, "runs")
    context.setJobGroup("read again", "the same version")
    assert current_parts(spark, store, "runs") == parts
    assert not context.statusTracker().getJobIdsForGroup("read again")
    context.setLocalProperty("spark.jobGroup.id", None)


def test_every_run_gets_a_new_label(spark, data_dir):
    store, day = open_store(spark, f"{data_dir}/sf0.001", sync.STORED), dt.date(2025, 5, 31)
    labelled = refresh.relabel(spark, store, open_store(spark, store, sync.STORED), day)
    expected = {(r.activity_id, r.run_type) for r in classify.classify_runs(spark, store).collect()}
    new = load_table(spark, store, "run_types").filter(F.to_date("classified_at") == dt.date(2025, 6, 1)).collect()
    assert {(r.activity_id, r.run_type) for r in new} == expected and len(new) == labelled


def test_kept_statistics_follow_the_samples(spark, data_dir, monkeypatch):
    store = open_store(spark, f"{data_dir}/sf0.001", sync.STORED)
    sync.keep_statistics(spark, store)
    runs = load_table(spark, store, "runs")
    ids = [r.activity_id for r in load_table(spark, store, "run_streams").select("activity_id").distinct().orderBy("activity_id").limit(3).collect()]
    now, steady = dt.datetime(2025, 5, 31), [3.0] * 20

    def payload(activity, speed, rate=150.0, times=range(20)):
        return (activity, 1, list(times), [rate] * 20, speed, None, now)

    monkeypatch.setattr(tables, "CHANGES_KEPT", 1)  # the second sync writes the changes into the table
    # Made-up payloads: new samples, implausible ones, equally late ones, one without an id and an empty one.
    for rows in ([payload(ids[0], steady), payload(ids[1], [0.0] * 20), payload(None, steady), payload(ids[2], steady, times=[])],
                 [payload(ids[1], steady, 130.0), payload(ids[1], steady, 170.0), payload(ids[0], [0.0] * 20)]):
        sync.store_samples(spark, store, spark.createDataFrame(rows, schemas.TABLES["stream_payloads"]))
        kept = classify.sample_statistics(spark, store)
        assert not any("run_streams" in path for path in kept.inputFiles())
        anew = stream_features(load_table(spark, store, "run_streams"))
        found, expected = (sorted(map(repr, classify_ops.base_features(runs, x).collect())) for x in (kept, anew))
        assert found == expected
