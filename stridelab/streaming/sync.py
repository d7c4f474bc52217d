"""Incremental sync as Structured Streaming jobs.

Each landed feed is read as a file stream, and every micro-batch is applied at once to a
store: the stored tables, laid over with the rows that syncs changed. The end state is
that of one batch sync over everything landed, however the input is split:

- The store knows the latest fetch applied of every activity, payload and wearable
  response, so an older one that lands later changes nothing.
- If the latest fetch is one that a sync sets aside, the original rows come back.
- Weather depends on runs and readings together. Hourly readings are stored as they
  land, and the weather rows that they change are written when all streams have caught up.

The query checkpoint records which files each micro-batch consumed. A restart reads
new files only and goes on from the published tables; a batch that is retried writes the
same rows again. A full sync is the same job with a new checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab import schemas
from stridelab.operators import ingest
from stridelab.operators.merge import latest_per_key, upsert
from stridelab.plans.sync import STORED, store_changes
from stridelab.sources.tables import complete_folders, current_parts, load_table, open_store, publish_more, write_new_version
from stridelab.streaming.landing import attempt_path, feed_source, new_checkpoint, processing_time, read_feed_stream, run_until_drained

DEFAULT_AS_OF = dt.date(2025, 6, 1)
HOURS = "weather_hours"


def _not_older(store: str, batch: DataFrame, feed: str, keys: list[str], path: str) -> DataFrame:
    """The latest row of each key in the batch, unless a later one has been applied.

    The rows are written to ``path``, as several tables are made from them; ``fetched`` names the key.
    """
    latest = latest_per_key(batch, keys, [F.col("fetched_at").desc()]).withColumn("fetched", F.concat_ws(":", F.lit(feed), *keys))
    applied = load_table(batch.sparkSession, store, "fetches").select("fetched", F.col("fetched_at").alias("applied_at"))
    (latest.join(applied, "fetched", "left").filter(F.col("applied_at").isNull() | (F.col("fetched_at") >= F.col("applied_at")))
     .drop("applied_at").write.parquet(path))
    return batch.sparkSession.read.parquet(path)


def _originals(original: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that a table first had for some keys; a key without any is marked as gone."""
    key = keys.columns[0]
    found = original.join(keys, key, "left_semi")
    # Compared with the rows found, not with the whole table, which no task could hold.
    gone = keys.join(found.select(key).distinct(), key, "left_anti")
    return found.withColumn("is_live", F.lit(True)).unionByName(gone.withColumn("is_live", F.lit(False)), allowMissingColumns=True)


def _with_originals(rows: DataFrame, original: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.withColumn("is_live", F.lit(True)).unionByName(_originals(original, keys), allowMissingColumns=True)


def _apply_runs(root: str, store: str, batch: DataFrame, path: str) -> None:
    spark = batch.sparkSession
    rows = _not_older(store, ingest.normalize_rows(ingest.only_runs(batch)), "activity", ["activity_id"], path)
    read = rows.filter("readable").drop("readable", "fetched", "fetched_at").withColumn("updated_at", processing_time())
    runs = _with_originals(read, load_table(spark, root, "runs"), rows.filter("not readable").select("activity_id"))
    store_changes(spark, store, "runs", {"runs": (runs, {"runs_applied": F.count_if("is_live")}), "fetches": (rows, {})})


def _apply_samples(root: str, store: str, batch: DataFrame, path: str) -> None:
    spark = batch.sparkSession
    rows = _not_older(store, batch, "samples", ["activity_id"], path)
    usable = F.coalesce(F.size("time") > 0, F.lit(False))
    # Stored first: Spark then sees how few keys there are and doesn't shuffle all samples to look them up, and it does so once.
    unusable = write_new_version(rows.filter(~usable).select("activity_id"), "unusable_payloads")
    original = write_new_version(load_table(spark, root, "run_streams").join(unusable, "activity_id", "left_semi"), "original_samples")
    samples = _with_originals(ingest.payload_samples(rows.filter(usable)), original, unusable)
    store_changes(spark, store, "samples", {"run_streams": (samples, {"samples_applied": F.count_if("is_live")}), "fetches": (rows, {})})


def _apply_wearable(as_of: dt.date) -> Callable:
    def apply(root: str, store: str, batch: DataFrame, path: str) -> None:
        spark = batch.sparkSession
        rows = _not_older(store, batch.filter(F.size("data") > 0), "wearable", ["athlete_id", "kind"], path)
        records, changes = ingest.unwrap_wearable_records(rows.drop("fetched"), as_of), {}
        for kind, (name, _) in ingest.WEARABLE_TABLES.items():
            landed = ingest.landed_records(records, kind)
            outdated = rows.filter(F.col("kind") == kind).select("athlete_id").join(landed, "athlete_id", "left_anti")
            changes[name] = _with_originals(landed, load_table(spark, root, name), outdated), {f"{kind}_records": F.count_if("is_live")}
        store_changes(spark, store, "wearable", changes | {"fetches": (rows, {})})

    return apply


def _keep_hours(root: str, store: str, batch: DataFrame, path: str) -> None:
    """Store the hourly readings of a batch beside the earlier ones."""
    spark = batch.sparkSession
    ingest.explode_weather_hourly(batch).write.parquet(path)
    publish_more(spark, store, HOURS, path)


def _refill_weather(spark: SparkSession, root: str, store: str) -> None:
    """Bring the weather up to date with the runs and readings so far; only rows that differ are written.

    The backlog and its fills are stored in between, so that no task holds the keys of every step at once.
    """
    folders = current_parts(spark, store, HOURS).values()
    if not folders:
        return
    original, stored = load_table(spark, root, "weather_by_run"), load_table(spark, store, "weather_by_run")
    backlog = write_new_version(ingest.weather_backlog(load_table(spark, store, "runs"), original), "weather_backlog")
    fills = ingest.weather_fills(original, backlog, ingest.match_weather_hour(backlog, spark.read.parquet(*folders)))
    due = upsert(original, write_new_version(fills, "weather_fills"), ["activity_id"])
    before = stored.select("activity_id", F.struct(*stored.columns).alias("before"))
    changed = due.join(before, "activity_id", "left").filter(~F.struct(*stored.columns).eqNullSafe(F.col("before"))).drop("before")
    gone = stored.join(due, "activity_id", "left_anti").select("activity_id")
    rows = _with_originals(changed, original, gone)
    store_changes(spark, store, "weather", {"weather_by_run": (rows, {"weather_applied": F.count_if("is_live")})})


def _drain(spark: SparkSession, root: str, store: str, source: str, name: str, checkpoint: str, apply: Callable, max_files: int | None) -> None:
    """Apply what has landed of one feed since the last time, batch by batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        apply(root, store, batch, attempt_path(f"{checkpoint}/batches/{name}", batch_id))

    run_until_drained(read_feed_stream(spark, source, name, max_files), f"{checkpoint}/query/{name}", write)


def _store_of(spark: SparkSession, root: str, checkpoint: str) -> str:
    """The store that belongs to a checkpoint; the first run opens it on the tables under ``root``."""
    store = f"{checkpoint}/store"
    return store if complete_folders(spark, f"{store}/versions") else open_store(spark, root, STORED, store)


def replace_samples_from_stream(spark: SparkSession, root: str, source: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply streamed payloads to the stored samples; return the new table."""
    store = _store_of(spark, root, checkpoint)
    _drain(spark, root, store, source, "stream_payloads", checkpoint, _apply_samples, max_files_per_trigger)
    return load_table(spark, store, "run_streams")


def streaming_sample_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace stored samples from the landed payloads read as a stream."""
    return replace_samples_from_stream(spark, root, feed_source(root, "stream_payloads"), new_checkpoint(spark, "sample_replace"))


def sync_from_streams(spark: SparkSession, root: str, sources: dict[str, str],
                      checkpoint: str, as_of: dt.date = DEFAULT_AS_OF,
                      max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Apply what has landed of all four feeds since the checkpoint's last run; return the stored tables.

    ``sources`` maps feed name (activity_feed, stream_payloads, weather_payloads,
    wearable_feed) to its streaming source path. ``root`` holds the tables as they were
    before the first run.
    """
    store = _store_of(spark, root, checkpoint)
    feeds = {"activity_feed": _apply_runs, "stream_payloads": _apply_samples, "weather_payloads": _keep_hours, "wearable_feed": _apply_wearable(as_of)}
    for name, apply in feeds.items():
        _drain(spark, root, store, sources[name], name, checkpoint, apply, max_files_per_trigger)
    _refill_weather(spark, root, store)
    synced = {"sleep": schemas.SYNCED_SLEEP}
    return {name: load_table(spark, store, name, synced.get(name)) for name in STORED if name != "run_types"}


def incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """Sync every landed feed under ``root`` as streams from a fresh checkpoint
    (a full sync) and return the new runs table."""
    sources = {name: feed_source(root, name) for name in
               ("activity_feed", "stream_payloads", "weather_payloads", "wearable_feed")}
    return sync_from_streams(spark, root, sources, new_checkpoint(spark, "incremental_sync"))["runs"]
