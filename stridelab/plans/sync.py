"""Sync jobs: merge one landed batch of feeds into the stored tables under ``root``.

Feeds are read with their fixed schemas. A job applies its batch to a store: a folder in
the session's shared checkpoint location whose versions list every table's files. It
writes the changed rows only and publishes them as a new version, together with
a report of what it counted while writing. The tables under ``root`` are never
written, so a retried sync starts again from the same version.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.operators import ingest
from stridelab.operators import records as records_ops
from stridelab.operators.merge import stamp
from stridelab.operators.samples import stream_features
from stridelab.schemas import SYNCED_SLEEP
from stridelab.session import fresh_path, ship_code
from stridelab.sources.tables import current_parts, load_table, open_store, publish, publish_more, table_path, write_changes, write_new_version, write_rows, write_table, write_version

DEFAULT_NOW = dt.datetime(2025, 6, 1, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2025, 6, 1)


def only_runs(spark: SparkSession, root: str) -> DataFrame:
    """Running activities of the landed activity feed."""
    return ingest.only_runs(load_table(spark, root, "activity_feed"))


def normalize_activities(spark: SparkSession, root: str) -> DataFrame:
    """Run rows normalised from the landed activity feed."""
    return ingest.normalize_activities(load_table(spark, root, "activity_feed"))


def rejected_activities(spark: SparkSession, root: str) -> DataFrame:
    """Landed runs set aside by normalisation, with the reason."""
    return ingest.rejected_activities(load_table(spark, root, "activity_feed"))


def sync_window(spark: SparkSession, root: str, limit: int | None = 30) -> DataFrame:
    """Each athlete's newest ``limit`` landed activities, all sports."""
    return ingest.sync_window(load_table(spark, root, "activity_feed"), limit)


def _batch_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    feed = load_table(spark, root, "activity_feed")
    runs = load_table(spark, root, "runs")
    batch = ingest.normalize_activities(feed)
    return feed, runs, batch


def split_new_existing(spark: SparkSession, root: str) -> DataFrame:
    """Landed runs marked new or already stored."""
    _, runs, batch = _batch_split(spark, root)
    return ingest.split_new_existing(batch, runs)


def sync_counts(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What one sync pulled and changed, per athlete."""
    feed, runs, batch = _batch_split(spark, root)
    wearable = load_table(spark, root, "wearable_feed")
    records = ingest.unwrap_wearable_records(wearable, as_of)
    return ingest.sync_counts(feed, ingest.split_new_existing(batch, runs), records, wearable)


def merged_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The runs table after the landed batch is applied (not written)."""
    _, runs, batch = _batch_split(spark, root)
    return ingest.upsert_runs(runs, batch, now)


STORED = ["runs", "run_streams", "weather_by_run", "readiness", "sleep", "daily_activity", "run_types"]
REPORTS = "sync_reports"
REPORT = "step string, measure string, value bigint"
REPORT_WRITTEN = pa.schema({"step": pa.string(), "measure": pa.string(), "value": pa.int64()})


def store_changes(spark: SparkSession, store: str, step: str, changes: dict[str, tuple[DataFrame, dict[str, Column]]],
                  **known: int) -> dict[str, int]:
    """Publish the changed rows of some tables at once, with a report of this step.

    ``changes`` has each table's rows and what to count while they are written;
    ``known`` are further measures of the report.
    """
    published, report = {}, dict(known)
    for name, (rows, counts) in changes.items():
        parts, seen = write_changes(spark, store, name, rows, SYNCED_SLEEP if name == "sleep" else None, **counts)
        published |= parts
        report |= {measure: seen[measure] for measure in counts}
    if report:
        write_rows(spark, [(step, *x) for x in report.items()], REPORT_WRITTEN, path := fresh_path(spark, REPORTS))
        publish_more(spark, store, REPORTS, path, published)
    else:
        publish(spark, store, published)
    return report


def sync_reports(spark: SparkSession, store: str) -> DataFrame:
    """What every sync of the store counted: step, measure and value."""
    folders = current_parts(spark, store, REPORTS).values()
    return spark.read.schema(REPORT).parquet(*folders) if folders else spark.createDataFrame([], REPORT)


def store_runs(spark: SparkSession, store: str, feed: DataFrame, now: dt.datetime) -> dict[str, int]:
    """Apply a batch of activity summaries: activities pulled, runs new and runs updated."""
    batch = ingest.normalize_activities(feed)
    marked = batch.join(ingest.split_new_existing(batch, load_table(spark, store, "runs")).drop("athlete_id"), "activity_id")
    counts = {"runs_new": F.count_if("is_new"), "runs_updated": F.count_if(~F.col("is_new"))}
    pulled = feed.agg(F.count_distinct("id")).first()[0]
    return store_changes(spark, store, "runs", {"runs": (stamp(marked, "updated_at", now), counts)}, activities_pulled=pulled)


def store_samples(spark: SparkSession, store: str, payloads: DataFrame) -> dict[str, int]:
    """Replace the samples of every activity with a usable payload: activities replaced.

    If the store keeps statistics (:func:`keep_statistics`), those of the same runs are replaced too.
    """
    changes = {}
    if current_parts(spark, store, "run_statistics"):
        # Written first, so that both tables take the same one of payloads that are equally late.
        payloads = write_new_version(ingest.usable_payloads(payloads), "usable_payloads")
        found = stream_features(ingest.payload_samples(payloads))
        # A run left without plausible samples gets a row of NULLs in place of its former statistics.
        changes["run_statistics"] = payloads.select("activity_id").join(found, "activity_id", "left"), {}
    samples = ingest.explode_streams(payloads), {"activities_replaced": F.count_if(F.col("stream_index") == 0)}
    return store_changes(spark, store, "samples", {"run_streams": samples} | changes)


def keep_statistics(spark: SparkSession, store: str) -> None:
    """Store the statistics of every run's samples; later syncs renew those of changed runs only."""
    found = stream_features(load_table(spark, store, "run_streams"))
    publish(spark, store, {"run_statistics": {None: write_version(found, "run_statistics")}})


def store_weather(spark: SparkSession, store: str, payloads: DataFrame) -> dict[str, int]:
    """Fill missing or incomplete weather: rows inserted and updated."""
    weather = load_table(spark, store, "weather_by_run")
    backlog = write_new_version(ingest.weather_backlog(load_table(spark, store, "runs"), weather), "weather_backlog")
    fills = ingest.weather_fills(weather, backlog, ingest.match_weather_hour(backlog, ingest.explode_weather_hourly(payloads)))
    return store_changes(spark, store, "weather", {"weather_by_run": (fills, {
        "weather_inserted": F.count_if(F.col("reason") == "missing"), "weather_updated": F.count_if(F.col("reason") == "incomplete")})})


def store_wearable(spark: SparkSession, store: str, feed: DataFrame, as_of: dt.date, kinds: tuple[str, ...] = tuple(ingest.WEARABLE_TABLES)) -> dict[str, int]:
    """Replace each athlete's wearable records of some kinds: records loaded per kind."""
    records = ingest.unwrap_wearable_records(feed, as_of)
    return store_changes(spark, store, "wearable", {
        ingest.WEARABLE_TABLES[kind][0]: (ingest.landed_records(records, kind), {f"{kind}_records": F.count("*")}) for kind in kinds})


def sync_runs(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, store: str | None = None) -> DataFrame:
    """Merge the landed activity batch into ``runs``; return the merged table.

    ``store`` is the store to apply it to, by default a new one of the tables under
    ``root``. This and the other syncs leave their report there (:func:`sync_reports`).
    """
    store = store or open_store(spark, root, STORED)
    store_runs(spark, store, load_table(spark, root, "activity_feed"), now)
    return load_table(spark, store, "runs")


def explode_streams(spark: SparkSession, root: str) -> DataFrame:
    """Sample rows of each activity's latest usable landed payload."""
    return ingest.explode_streams(load_table(spark, root, "stream_payloads"))


def sync_samples(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace stored samples from the landed payloads; return the new ``run_streams``."""
    store = store or open_store(spark, root, STORED)
    store_samples(spark, store, load_table(spark, root, "stream_payloads"))
    return load_table(spark, store, "run_streams")


def samples_replaced(spark: SparkSession, root: str) -> DataFrame:
    """What a sample sync replaces, per athlete: activities replaced, and
    their stored and new sample counts."""
    fresh = ingest.explode_streams(load_table(spark, root, "stream_payloads"))
    new = fresh.groupBy("athlete_id", "activity_id").agg(F.count(F.lit(1)).alias("n_new"))
    stored = (load_table(spark, root, "run_streams")
              .join(new.select("activity_id"), "activity_id", "left_semi")
              .groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_old")))
    return (new.join(stored, "activity_id", "left")
            .groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("activities_replaced"),
                 F.coalesce(F.sum("n_old"), F.lit(0)).cast("bigint").alias("samples_before"),
                 F.sum("n_new").cast("bigint").alias("samples_after")))


def explode_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Landed hourly weather as one row per place and hour."""
    return ingest.explode_weather_hourly(load_table(spark, root, "weather_payloads"))


def weather_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs whose weather is missing or incomplete."""
    return ingest.weather_backlog(load_table(spark, root, "runs"),
                                  load_table(spark, root, "weather_by_run"))


def match_weather_hour(spark: SparkSession, root: str) -> DataFrame:
    """The landed reading for each stored run in the weather backlog."""
    backlog = weather_backlog(spark, root)
    hourly = ingest.explode_weather_hourly(load_table(spark, root, "weather_payloads"))
    return ingest.match_weather_hour(backlog, hourly)


def merged_weather(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Stored weather with the landed readings for the synced runs (not written)."""
    runs = merged_runs(spark, root, now)
    weather = load_table(spark, root, "weather_by_run")
    backlog = ingest.weather_backlog(runs, weather)
    hourly = ingest.explode_weather_hourly(load_table(spark, root, "weather_payloads"))
    return ingest.fill_weather(weather, backlog, ingest.match_weather_hour(backlog, hourly))


def sync_weather(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, store: str | None = None) -> DataFrame:
    """Sync the runs, then fill their missing or incomplete weather; return the new ``weather_by_run``."""
    store = store or open_store(spark, root, STORED)
    store_runs(spark, store, load_table(spark, root, "activity_feed"), now)
    store_weather(spark, store, load_table(spark, root, "weather_payloads"))
    return load_table(spark, store, "weather_by_run")


def unwrap_wearable_records(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typed records of the landed wearable responses within the last week."""
    return ingest.unwrap_wearable_records(load_table(spark, root, "wearable_feed"), as_of)


def sync_readiness(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Replace readiness and daily activity from the landed records; return the new ``readiness``."""
    store = store or open_store(spark, root, STORED)
    store_wearable(spark, store, load_table(spark, root, "wearable_feed"), as_of, ("readiness", "activity"))
    return load_table(spark, store, "readiness")


def sync_sleep(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Replace sleep from the landed records; return the new ``sleep``."""
    store = store or open_store(spark, root, STORED)
    store_wearable(spark, store, load_table(spark, root, "wearable_feed"), as_of, ("sleep",))
    return load_table(spark, store, "sleep", SYNCED_SLEEP)


def wearable_records_loaded(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Landed wearable records per athlete and kind."""
    return ingest.records_loaded(unwrap_wearable_records(spark, root, as_of))


def weather_changes(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Weather rows a sync would insert and update, per athlete."""
    runs = merged_runs(spark, root, now)
    weather = load_table(spark, root, "weather_by_run")
    backlog = ingest.weather_backlog(runs, weather)
    hourly = ingest.explode_weather_hourly(load_table(spark, root, "weather_payloads"))
    accepted = ingest.match_weather_hour(backlog, hourly).filter(F.col("complete"))
    return (backlog.join(accepted.select("activity_id"), "activity_id", "left_semi")
            .groupBy("athlete_id")
            .agg(F.count_if(F.col("reason") == "missing").alias("inserted"),
                 F.count_if(F.col("reason") == "incomplete").alias("updated")))


def write_wearable_tables(responses: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Write one table per kind of wearable response, with the fields that its records hold.

    Returns how every field is stored and filled, and each kind's folder.
    """
    spark = responses.sparkSession
    records = records_ops.latest_records(responses)
    records.write.partitionBy("kind").parquet(path := fresh_path(spark, "wearable_records"))
    # As text again: a folder's name alone would make a kind such as '2025' a number.
    records = spark.read.schema(records.schema).parquet(path)
    write_table(records_ops.field_types(records), path := fresh_path(spark, "wearable_fields"))
    fields = spark.read.parquet(path)
    types: dict[str, dict[str, str]] = {}
    for row in fields.collect():  # one for each field that the provider knows
        types.setdefault(row.kind, {})[row.field] = row.sql_type
    tables = {kind: fresh_path(spark, "wearable") for kind in types}
    for kind, folder in tables.items():
        records_ops.typed_records(records.filter(F.col("kind") == kind), types[kind]).write.parquet(folder)
    return fields, tables


def load_wearable_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed wearable responses into one table per kind; report each field's type and fill."""
    ship_code(spark)
    fields, _ = write_wearable_tables(spark.read.parquet(table_path(root, "wearable_feed")))
    return fields.drop("sql_type")


# DuckDB statements of the same results, over views named like the tables.

_BATCH_IDS = """
SELECT * FROM (
  SELECT * FROM activity_feed WHERE type = 'Run'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
WHERE length(start_date_local) >= 19
  AND try_strptime(substr(start_date_local, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  AND distance IS NOT NULL AND moving_time IS NOT NULL
"""

_UNWRAPPED = """
SELECT athlete_id, kind, day, ts AS timestamp, score, total_sleep_duration, sleep_minutes,
       record_id
FROM (
  SELECT athlete_id, kind,
         COALESCE(CAST(try_strptime(r['day'], '%Y-%m-%d') AS DATE), CAST(ts AS DATE)) AS day,
         ts, r['score'] AS score, r['total_sleep_duration'] AS total_sleep_duration,
         r['duration'] / 60.0 AS sleep_minutes, r['record_id'] AS record_id
  FROM (
    SELECT athlete_id, kind, r,
           COALESCE(
             CASE WHEN length(r['timestamp']) >= 19 THEN
               try_strptime(substr(r['timestamp'], 1, 19), '%Y-%m-%dT%H:%M:%S') END,
             try_strptime(r['day'], '%Y-%m-%d'),
             CASE WHEN length(r['bedtime_start']) >= 19 THEN
               try_strptime(substr(r['bedtime_start'], 1, 19), '%Y-%m-%dT%H:%M:%S') END) AS ts
    FROM (
      SELECT athlete_id, kind, unnest(data) AS r
      FROM wearable_feed WHERE len(data) > 0
      QUALIFY row_number() OVER (PARTITION BY athlete_id, kind ORDER BY fetched_at DESC) = 1)))
WHERE day BETWEEN DATE '2025-05-25' AND DATE '2025-06-01'
"""

_EXPLODED_STREAMS = """
SELECT activity_id, athlete_id, CAST(i AS INTEGER) AS stream_index,
       heartrate[i + 1] AS heartrate, velocity_smooth[i + 1] AS velocity_smooth,
       time[i + 1] AS time_sec, distance[i + 1] AS distance_m
FROM (
  SELECT *, unnest(range(n)) AS i FROM (
    SELECT *, LEAST(len(time),
                    CASE WHEN len(heartrate) > 0 THEN len(heartrate) END,
                    CASE WHEN len(velocity_smooth) > 0 THEN len(velocity_smooth) END,
                    CASE WHEN len(distance) > 0 THEN len(distance) END) AS n
    FROM stream_payloads
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1)
  WHERE len(time) > 0)
"""

_HOURLY = """
SELECT lat, lon, fetched_at, CAST(i AS INTEGER) AS pos, hourly.time[i + 1] AS hour_text,
       try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') AS hour,
       hourly.temperature_2m[i + 1] AS temp_c,
       hourly.relative_humidity_2m[i + 1] AS humidity_pct
FROM (SELECT *, unnest(range(len(hourly.time))) AS i
      FROM (SELECT DISTINCT * FROM weather_payloads))
"""

_BACKLOG = """
SELECT r.activity_id, r.athlete_id, r.start_date_local, r.latitude, r.longitude,
       CASE WHEN w.activity_id IS NULL THEN 'missing' ELSE 'incomplete' END AS reason
FROM runs r LEFT JOIN weather_by_run w USING (activity_id)
WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND r.start_date_local IS NOT NULL
  AND (w.activity_id IS NULL OR w.temp_c IS NULL OR w.humidity_pct IS NULL)
"""

ONLY_RUNS_SQL = "SELECT * FROM activity_feed WHERE type = 'Run'"

SYNC_WINDOW_SQL = """
SELECT athlete_id, id, type, rank FROM (
  SELECT athlete_id, id, type,
         CAST(row_number() OVER (PARTITION BY athlete_id
                                 ORDER BY substr(start_date_local, 1, 19) DESC NULLS LAST,
                                          id DESC) AS INTEGER) AS rank
  FROM (SELECT * FROM activity_feed
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1))
WHERE rank <= 30
"""

SPLIT_NEW_EXISTING_SQL = f"""
SELECT b.id AS activity_id, b.athlete_id,
       NOT EXISTS (SELECT 1 FROM runs r WHERE r.activity_id = b.id) AS is_new
FROM ({_BATCH_IDS}) b
"""

SYNC_COUNTS_SQL = f"""
WITH athletes AS (SELECT athlete_id FROM activity_feed
                  UNION SELECT athlete_id FROM wearable_feed),
pulled AS (SELECT athlete_id, COUNT(DISTINCT id) AS n FROM activity_feed GROUP BY 1),
split AS ({SPLIT_NEW_EXISTING_SQL}),
runs_changed AS (SELECT athlete_id, COUNT(*) FILTER (WHERE is_new) AS new_runs,
                        COUNT(*) FILTER (WHERE NOT is_new) AS updated_runs
                 FROM split GROUP BY 1),
records AS (SELECT athlete_id, COUNT(*) AS n FROM ({_UNWRAPPED}) GROUP BY 1)
SELECT a.athlete_id,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS activities_pulled,
       CAST(COALESCE(c.new_runs, 0) AS BIGINT) AS runs_new,
       CAST(COALESCE(c.updated_runs, 0) AS BIGINT) AS runs_updated,
       CAST(COALESCE(w.n, 0) AS BIGINT) AS wearable_records
FROM athletes a LEFT JOIN pulled p USING (athlete_id)
LEFT JOIN runs_changed c USING (athlete_id) LEFT JOIN records w USING (athlete_id)
"""

EXPLODE_STREAMS_SQL = _EXPLODED_STREAMS

SYNC_SAMPLES_SQL = f"""
WITH fresh AS ({_EXPLODED_STREAMS})
SELECT activity_id, athlete_id, stream_index, heartrate, velocity_smooth, time_sec, distance_m
FROM run_streams WHERE activity_id NOT IN (SELECT activity_id FROM fresh)
UNION ALL SELECT * FROM fresh
"""

EXPLODE_WEATHER_HOURLY_SQL = _HOURLY

WEATHER_BACKLOG_SQL = _BACKLOG

MATCH_WEATHER_HOUR_SQL = f"""
SELECT activity_id, athlete_id, hour_text, temp_c, humidity_pct,
       temp_c IS NOT NULL AND humidity_pct IS NOT NULL AS complete
FROM (
  SELECT b.activity_id, b.athlete_id, h.hour_text, h.temp_c, h.humidity_pct
  FROM ({_BACKLOG}) b JOIN ({_HOURLY}) h
    ON h.lat = b.latitude AND h.lon = b.longitude
   AND starts_with(h.hour_text, strftime(b.start_date_local, '%Y-%m-%dT%H'))
  QUALIFY row_number() OVER (PARTITION BY b.activity_id ORDER BY h.fetched_at DESC, h.pos) = 1)
"""

UNWRAP_WEARABLE_RECORDS_SQL = _UNWRAPPED

SYNC_READINESS_SQL = f"""
WITH landed AS (SELECT athlete_id, timestamp, score FROM ({_UNWRAPPED})
                WHERE kind = 'readiness')
SELECT athlete_id, timestamp, score FROM readiness
WHERE athlete_id NOT IN (SELECT athlete_id FROM landed)
UNION ALL SELECT * FROM landed
"""

SYNC_SLEEP_SQL = f"""
WITH landed AS (SELECT athlete_id, day, total_sleep_duration, sleep_minutes
                FROM ({_UNWRAPPED}) WHERE kind = 'sleep')
SELECT athlete_id, day, total_sleep_duration, CAST(NULL AS DOUBLE) AS sleep_minutes FROM sleep
WHERE athlete_id NOT IN (SELECT athlete_id FROM landed)
UNION ALL SELECT * FROM landed
"""

# First route point: validity as in the decoder, then the first two tokens,
# each the sum of ((c - 63) mod 32) * 32^k, zig-zag signed, in 1e-5 degrees.
START_POINT_TEMPLATE_SQL = """
SELECT activity_id,
       CASE WHEN ok THEN (CASE WHEN v1 % 2 = 1 THEN -(v1 // 2) - 1 ELSE v1 // 2 END) / 100000.0
       END AS latitude,
       CASE WHEN ok THEN (CASE WHEN v2 % 2 = 1 THEN -(v2 // 2) - 1 ELSE v2 // 2 END) / 100000.0
       END AS longitude
FROM (
  SELECT activity_id, ok,
         CAST(list_sum(list_transform(range(length(t1)), lambda i:
              ((ascii(t1[i + 1]) - 63) % 32) * CAST(32 ** i AS BIGINT))) AS BIGINT) AS v1,
         CAST(list_sum(list_transform(range(length(t2)), lambda i:
              ((ascii(t2[i + 1]) - 63) % 32) * CAST(32 ** i AS BIGINT))) AS BIGINT) AS v2
  FROM (
    SELECT activity_id,
           COALESCE(regexp_full_match(route, '[?-~]+') AND regexp_matches(route, '[?-^]$')
                    AND NOT regexp_matches(route, '[_-~]{12}')
                    AND length(regexp_replace(route, '[_-~]', '', 'g')) % 2 = 0, false) AS ok,
           regexp_extract(route, '^([_-~]*[?-^])([_-~]*[?-^])', 1) AS t1,
           regexp_extract(route, '^([_-~]*[?-^])([_-~]*[?-^])', 2) AS t2
    FROM (SELECT activity_id, summary_polyline AS route FROM {source})))
"""

_NORMALIZED = """
WITH b AS (
  SELECT id AS activity_id, athlete_id,
         strptime(substr(start_date_local, 1, 19), '%Y-%m-%dT%H:%M:%S') AS start_date_local,
         name AS run_name, CAST(printf('%.2f', distance / 1000.0) AS DOUBLE) AS distance_km,
         CAST(printf('%.2f', moving_time / 60.0) AS DOUBLE) AS moving_time_min,
         COALESCE(CAST(printf('%.2f', total_elevation_gain) AS DOUBLE), 0.0)
           AS total_elevation_gain_m,
         map.summary_polyline AS summary_polyline, average_heartrate, max_heartrate
  FROM (""" + _BATCH_IDS + """)),
p AS (""" + START_POINT_TEMPLATE_SQL.replace("{source}", "b") + """)
SELECT b.activity_id, b.athlete_id, b.start_date_local, b.run_name, b.distance_km,
       b.moving_time_min,
       CASE WHEN b.distance_km > 0
            THEN CAST(printf('%.2f', b.moving_time_min / b.distance_km) AS DOUBLE) END
         AS pace_min_per_km,
       b.total_elevation_gain_m, b.summary_polyline, b.average_heartrate, b.max_heartrate,
       p.latitude, p.longitude
FROM b JOIN p USING (activity_id)
"""

NORMALIZE_ACTIVITIES_SQL = _NORMALIZED

_MERGED_RUNS = """
WITH batch AS (""" + _NORMALIZED + """)
SELECT * FROM runs WHERE activity_id NOT IN (SELECT activity_id FROM batch)
UNION ALL
SELECT *, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS updated_at FROM batch
"""

SYNC_RUNS_SQL = _MERGED_RUNS

SYNC_WEATHER_SQL = """
WITH merged AS (""" + _MERGED_RUNS + """),
backlog AS (""" + _BACKLOG.replace("FROM runs r", "FROM merged r") + """),
accepted AS (
  SELECT activity_id, temp_c AS t, humidity_pct AS h FROM (
    SELECT b.activity_id, h.temp_c, h.humidity_pct
    FROM backlog b JOIN (""" + _HOURLY + """) h
      ON h.lat = b.latitude AND h.lon = b.longitude
     AND starts_with(h.hour_text, strftime(b.start_date_local, '%Y-%m-%dT%H'))
    QUALIFY row_number() OVER (PARTITION BY b.activity_id ORDER BY h.fetched_at DESC, h.pos) = 1)
  WHERE temp_c IS NOT NULL AND humidity_pct IS NOT NULL)
SELECT w.activity_id, w.athlete_id, w.timestamp, w.lat, w.lon,
       CASE WHEN a.t IS NOT NULL THEN a.t ELSE w.temp_c END AS temp_c,
       CASE WHEN a.t IS NOT NULL THEN a.h ELSE w.humidity_pct END AS humidity_pct
FROM weather_by_run w LEFT JOIN accepted a USING (activity_id)
UNION ALL
SELECT b.activity_id, b.athlete_id, b.start_date_local AS timestamp, b.latitude AS lat,
       b.longitude AS lon, a.t AS temp_c, a.h AS humidity_pct
FROM backlog b JOIN accepted a USING (activity_id) WHERE b.reason = 'missing'
"""
