"""The daily refresh: sync what landed on each day, publish the tables, relabel all runs.

A store is a folder whose ``versions`` list the current files of every table. Each sync
reads the tables that the one before published and adds a version of its own; it
writes only new folders, so a failed day leaves the store as it was and can run again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab import schemas
from stridelab.operators.merge import stamp
from stridelab.plans import classify, sync
from stridelab.sources.tables import complete_folders, current_parts, load_table, open_store, path_exists, publish_more, split_json_feed
from stridelab.session import fresh_path

FEEDS = ["activity_feed", "stream_payloads", "weather_payloads", "wearable_feed"]
REJECTED = "rejected_lines"
REPORT = ("sync_date date, activities_pulled bigint, runs_new bigint, runs_updated bigint, "
          "activities_sampled bigint, weather_inserted bigint, weather_updated bigint, "
          "wearable_records bigint, runs_labelled bigint")


def land_by_day(spark: SparkSession, feeds: dict[str, DataFrame]) -> str:
    """Write feed rows as JSON lines, one folder per feed and UTC date of ``fetched_at``."""
    landing = fresh_path(spark, "landing")
    day = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    for name, feed in feeds.items():
        (feed.filter(F.col("fetched_at").isNotNull()).withColumn("sync_date", day)
         .write.partitionBy("sync_date").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .json(f"{landing}/{name}"))
    return landing


def landed_days(spark: SparkSession, landing: str) -> list[dt.date]:
    """The dates on which any feed has rows, in order."""
    folders = [f for name in FEEDS for f in complete_folders(spark, f"{landing}/{name}", marker="")]
    return sorted({dt.date.fromisoformat(f.rsplit("=", 1)[1]) for f in folders})


def sync_feeds(spark: SparkSession, store: str, landing: str, day: dt.date, as_of: dt.date) -> tuple:
    """Apply one day's landed feeds to the store and report the changes.

    Samples and wearable records need nothing from the runs, so they are synced beside them.
    """

    def feed(name: str) -> DataFrame:
        path = f"{landing}/{name}/sync_date={day}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], schemas.TABLES[name])
        rows, bad, n_bad = split_json_feed(spark, path, name)
        if n_bad:
            bad.withColumn("sync_date", F.lit(day)).write.parquet(folder := fresh_path(spark, REJECTED))
            publish_more(spark, store, REJECTED, folder)
        return rows

    with ThreadPoolExecutor(2) as beside:
        samples = beside.submit(lambda: sync.store_samples(spark, store, feed("stream_payloads")))
        wearable = beside.submit(lambda: sync.store_wearable(spark, store, feed("wearable_feed"), as_of))
        runs = sync.store_runs(spark, store, feed("activity_feed"), _end_of(day))
        weather = sync.store_weather(spark, store, feed("weather_payloads"))
    return (day, runs["activities_pulled"], runs["runs_new"], runs["runs_updated"], samples.result()["activities_replaced"],
            weather["weather_inserted"], weather["weather_updated"], sum(wearable.result().values()))


def _end_of(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)


def relabel(spark: SparkSession, store: str, tables: str, day: dt.date) -> int:
    """Classify every run of ``tables``, a store as a day's sync left it, and publish the labels to ``store``: runs labelled."""
    labels = stamp(classify.classify_runs(spark, tables), "classified_at", _end_of(day))
    return sync.store_changes(spark, store, "labels", {"run_types": (labels, {"runs_labelled": F.count("*")})})["runs_labelled"]


def sync_day(spark: SparkSession, store: str, landing: str, day: dt.date, as_of: dt.date) -> tuple:
    """Apply one day's landed feeds to the store, relabel its runs and report the changes."""
    return (*sync_feeds(spark, store, landing, day, as_of), relabel(spark, store, store, day))


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """The landed lines that syncs of the store couldn't read in full: feed, line and sync_date."""
    folders = current_parts(spark, store, REJECTED).values()
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], "feed string, line string, sync_date date")


def daily_refresh(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """Sync the landed feeds day by day and report what each day changed.

    No sync reads the labels, so a day's runs are classified while the next day is synced.
    The classifier needs statistics of all samples; they are kept in the store, so each day
    reads the samples that it changed.
    """
    store = open_store(spark, root, sync.STORED)
    sync.keep_statistics(spark, store)
    landing = land_by_day(spark, {name: load_table(spark, root, name) for name in FEEDS})
    days = []
    with ThreadPoolExecutor(1) as labeller:  # one day's labels after the other's
        for day in landed_days(spark, landing):
            changes = sync_feeds(spark, store, landing, day, as_of)
            days.append((changes, labeller.submit(relabel, spark, store, open_store(spark, store, [*sync.STORED, "run_statistics"]), day)))
    return spark.createDataFrame([(*changes, labelled.result()) for changes, labelled in days], REPORT)
