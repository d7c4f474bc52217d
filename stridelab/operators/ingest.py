"""Sync operators: normalise landed feeds and merge them into the stored tables.

A sync lands raw provider responses (activity summaries, sensor arrays, hourly
weather, wearable records), each stamped with ``fetched_at``. Within a batch
the latest fetch of a key wins; rows that cannot be read are set aside rather
than failing the batch. Every merge is a pure DataFrame function (see
:mod:`stridelab.operators.merge`), so replaying a batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.functions import polyline
from stridelab.functions.numbers import round_exact
from stridelab.operators.merge import latest_per_key, replace_groups, stamp, upsert
from stridelab.operators.ranking import spread_row_number
from stridelab.operators.records import is_date_text

LOCAL_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
LOCAL_HOUR = "yyyy-MM-dd'T'HH:mm"
RUN_TYPE = "Run"
SYNC_LIMITS = (30, 50, 200, None)


def local_time(text: Column, fmt: str = LOCAL_SECONDS, width: int = 19) -> Column:
    """Parse the first ``width`` characters of ``text`` as local wall-clock time.

    A trailing zone letter or offset is ignored. Unreadable text gives NULL.
    """
    head = F.substr(text, F.lit(1), F.lit(width))
    # The zoned parse only checks readability; the wall-clock value comes from
    # the zone-free parse, so no session time zone (or its clock changes) can
    # shift it.
    readable = (F.length(text) >= width) & F.try_to_timestamp(head, F.lit(fmt)).isNotNull()
    return F.when(readable, F.to_timestamp_ntz(head, F.lit(fmt)))


# -- activities ---------------------------------------------------------------

def only_runs(feed: DataFrame) -> DataFrame:
    """Feed rows whose type is exactly 'Run' (case and spaces count)."""
    return feed.filter(F.col("type") == RUN_TYPE)


def _latest_runs(feed: DataFrame) -> DataFrame:
    return latest_per_key(only_runs(feed), ["id"], [F.col("fetched_at").desc()])


def _readable(rows: DataFrame) -> Column:
    return (local_time(F.col("start_date_local")).isNotNull()
            & F.col("distance").isNotNull() & F.col("moving_time").isNotNull())


def rejected_activities(feed: DataFrame) -> DataFrame:
    """Latest run fetches that are set aside: unreadable start time, or no
    distance or moving time. Kept for inspection; they change nothing."""
    latest = _latest_runs(feed)
    reason = (F.when(local_time(F.col("start_date_local")).isNull(), "unreadable start time")
              .when(F.col("distance").isNull(), "no distance")
              .otherwise("no moving time"))
    return latest.filter(~_readable(latest)).withColumn("reason", reason)


def normalize_rows(rows: DataFrame) -> DataFrame:
    """Run-row columns for raw activity rows, plus ``fetched_at`` and ``readable``.

    Metric units are rounded as stored (exact binary value to 2 decimals, ties
    to even), pace comes from the rounded values, missing elevation is 0 and
    the start point comes from the route. ``readable`` is false when the start
    time cannot be read or distance or moving time is missing; such rows are
    set aside by the merge.
    """
    km = round_exact(F.col("distance") / 1000.0, 2)
    minutes = round_exact(F.col("moving_time") / 60.0, 2)
    shaped = rows.select(
        F.col("id").alias("activity_id"), "athlete_id",
        local_time(F.col("start_date_local")).alias("start_date_local"),
        F.col("name").alias("run_name"), km.alias("distance_km"),
        minutes.alias("moving_time_min"),
        F.coalesce(round_exact(F.col("total_elevation_gain"), 2), F.lit(0.0))
        .alias("total_elevation_gain_m"),
        F.col("map.summary_polyline").alias("summary_polyline"),
        "average_heartrate", "max_heartrate", "fetched_at",
        _readable(rows).alias("readable"))
    lat, lon = polyline.first_point(F.col("summary_polyline"))
    return shaped.select(
        "activity_id", "athlete_id", "start_date_local", "run_name", "distance_km",
        "moving_time_min",
        F.when(F.col("distance_km") > 0,
               round_exact(F.col("moving_time_min") / F.col("distance_km"), 2))
        .alias("pace_min_per_km"),
        "total_elevation_gain_m", "summary_polyline", "average_heartrate", "max_heartrate",
        lat.alias("latitude"), lon.alias("longitude"), "fetched_at", "readable")


RUN_COLUMNS = ["activity_id", "athlete_id", "start_date_local", "run_name", "distance_km",
               "moving_time_min", "pace_min_per_km", "total_elevation_gain_m",
               "summary_polyline", "average_heartrate", "max_heartrate", "latitude",
               "longitude"]


def normalize_activities(feed: DataFrame) -> DataFrame:
    """Run rows from raw activity summaries: runs only, the latest fetch per id,
    readable rows only (see :func:`normalize_rows`)."""
    rows = normalize_rows(_latest_runs(feed))
    return rows.filter(F.col("readable")).select(*RUN_COLUMNS)


def sync_window(feed: DataFrame, limit: int | None = 30) -> DataFrame:
    """Cap a sync to each athlete's ``limit`` newest activities, all sports.

    The latest fetch per id is ranked newest first by the start text's first 19
    characters (NULL last, ties by larger id). ``None`` keeps everything.
    """
    latest = latest_per_key(feed, ["id"], [F.col("fetched_at").desc()])
    start_text = F.substr(F.col("start_date_local"), F.lit(1), F.lit(19))
    order = [start_text.desc_nulls_last(), F.col("id").desc()]
    if limit is None:
        # Every id is kept, so a window group limit cannot trim the rows; number
        # them without sorting any athlete's feed in one task.
        shaped = latest.select("athlete_id", "id", "type", start_text.alias("_start"))
        ranked = spread_row_number(shaped, "athlete_id",
                                   [F.col("_start").desc_nulls_last(), F.col("id").desc()])
        return ranked.select("athlete_id", "id", "type", "rank")
    w = Window.partitionBy("athlete_id").orderBy(*order)
    ranked = latest.select("athlete_id", "id", "type", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= limit)


def split_new_existing(batch: DataFrame, runs: DataFrame) -> DataFrame:
    """Mark each batch run as new (no stored row) or existing.

    The stored table is only semi-joined with the batch's ids (the small side,
    which Spark may broadcast), so the stored runs are scanned once and never
    shuffled or shipped whole.
    """
    ids = batch.select("activity_id")
    stored = (runs.select("activity_id").join(ids, "activity_id", "left_semi").distinct()
              .withColumn("_stored", F.lit(True)))
    return (batch.select("activity_id", "athlete_id")
            .join(stored, "activity_id", "left")
            .select("activity_id", "athlete_id", F.col("_stored").isNull().alias("is_new")))


def upsert_runs(runs: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert new ids; for known ids overwrite every attribute (NULLs included)
    and stamp ``updated_at``. Nothing is deleted."""
    return upsert(runs, stamp(batch, "updated_at", now), ["activity_id"])


# -- sensor samples -----------------------------------------------------------

def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Each activity's latest payload, unless its ``time`` is NULL or empty."""
    latest = latest_per_key(payloads, ["activity_id"], [F.col("fetched_at").desc()])
    return latest.filter(F.size("time") > 0)


def explode_streams(payloads: DataFrame) -> DataFrame:
    """One row per sample of each activity's latest usable payload."""
    return payload_samples(usable_payloads(payloads))


def payload_samples(usable: DataFrame) -> DataFrame:
    """One row per sample of usable payloads.

    A run is cut to the shortest of ``time`` and the channels that are present
    and non-empty; absent channels and NULL elements give NULL.
    """

    def present(name: str) -> Column:
        return F.when(F.size(name) > 0, F.size(name))

    n = F.least(F.size("time"), present("heartrate"), present("velocity_smooth"),
                present("distance"))
    rows = usable.select("activity_id", "athlete_id", "heartrate", "velocity_smooth",
                         "distance", F.posexplode(F.slice("time", 1, n)).alias("pos", "t"))
    at = F.col("pos") + 1
    return rows.select(
        "activity_id", "athlete_id", F.col("pos").cast("int").alias("stream_index"),
        F.try_element_at("heartrate", at).alias("heartrate"),
        F.try_element_at("velocity_smooth", at).alias("velocity_smooth"),
        F.col("t").cast("int").alias("time_sec"),
        F.try_element_at("distance", at).alias("distance_m"))


def replace_streams(stored: DataFrame, samples: DataFrame) -> DataFrame:
    """Replace every stored sample of each activity present in ``samples``."""
    return replace_groups(stored, samples, ["activity_id"])


# -- weather ------------------------------------------------------------------

def explode_weather_hourly(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload and hourly position."""
    distinct = payloads.dropDuplicates()
    rows = distinct.select("lat", "lon", "fetched_at", "hourly",
                           F.posexplode("hourly.time").alias("pos", "hour_text"))
    at = F.col("pos") + 1
    return rows.select(
        "lat", "lon", "fetched_at", F.col("pos").cast("int").alias("pos"), "hour_text",
        local_time(F.col("hour_text"), LOCAL_HOUR, 16).alias("hour"),
        F.try_element_at("hourly.temperature_2m", at).alias("temp_c"),
        F.try_element_at("hourly.relative_humidity_2m", at).alias("humidity_pct"))


def weather_backlog(runs: DataFrame, weather: DataFrame) -> DataFrame:
    """Runs with a place and start time whose weather is missing or incomplete."""
    w = weather.select(
        "activity_id",
        (F.col("temp_c").isNotNull() & F.col("humidity_pct").isNotNull()).alias("_complete"))
    located = runs.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("start_date_local").isNotNull())
    return (located.select("activity_id", "athlete_id", "start_date_local", "latitude",
                           "longitude")
            .join(w, "activity_id", "left")
            .filter(F.col("_complete").isNull() | ~F.col("_complete"))
            .select("activity_id", "athlete_id", "start_date_local", "latitude", "longitude",
                    F.when(F.col("_complete").isNull(), "missing").otherwise("incomplete")
                    .alias("reason")))


def match_weather_hour(backlog: DataFrame, hourly: DataFrame) -> DataFrame:
    """The reading of each backlog run: same place exactly, same start hour.

    Among payloads for the run's place with an hour entry starting with its
    start as 'YYYY-MM-DDTHH', the latest fetch wins and in it the first such
    position. No interpolation: 07:59 takes the 07:00 reading.
    """
    h = hourly.select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                      F.substr("hour_text", F.lit(1), F.lit(13)).alias("_hour"),
                      "fetched_at", "pos", "hour_text", "temp_c", "humidity_pct")
    runs = backlog.select("activity_id", "athlete_id", "latitude", "longitude",
                          F.date_format("start_date_local", "yyyy-MM-dd'T'HH").alias("_hour"))
    # One reading per place and hour before the join, however often it was fetched.
    latest = latest_per_key(h, ["latitude", "longitude", "_hour"],
                            [F.col("fetched_at").desc(), F.col("pos").asc()])
    return runs.join(latest, ["latitude", "longitude", "_hour"], "inner").select(
        "activity_id", "athlete_id", "hour_text", "temp_c", "humidity_pct",
        (F.col("temp_c").isNotNull() & F.col("humidity_pct").isNotNull()).alias("complete"))


def weather_fills(weather: DataFrame, backlog: DataFrame, matches: DataFrame) -> DataFrame:
    """The weather rows that accepted readings (both measures present) change, each with its ``reason``.

    Incomplete rows get both measures replaced, other columns kept; runs without a row
    get one.
    """
    accepted = matches.filter(F.col("complete")).select("activity_id", "temp_c", "humidity_pct")
    due = backlog.join(accepted, "activity_id")
    updated = (weather.drop("temp_c", "humidity_pct")
               .join(due.filter(F.col("reason") == "incomplete").select("activity_id", "temp_c", "humidity_pct", "reason"), "activity_id"))
    inserted = due.filter(F.col("reason") == "missing").select(
        "activity_id", "athlete_id", F.col("start_date_local").alias("timestamp"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), "temp_c", "humidity_pct", "reason")
    return updated.select(*inserted.columns).unionByName(inserted)


def fill_weather(weather: DataFrame, backlog: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored weather with the rows of :func:`weather_fills`; complete rows are never touched."""
    return upsert(weather, weather_fills(weather, backlog, matches), ["activity_id"])


# -- wearable records ---------------------------------------------------------

def unwrap_wearable_records(feed: DataFrame, as_of: dt.date = dt.date(2025, 6, 1),
                            days: int = 7) -> DataFrame:
    """Typed daily records from the latest non-empty response per (athlete, kind).

    Keeps records dated ``as_of`` minus ``days`` through ``as_of``. The record
    time is its timestamp text (zone offset ignored), else its day at midnight,
    else its bedtime start; durations stay in seconds and ``sleep_minutes`` is
    added; ``record_id`` stays text.
    """
    latest = latest_per_key(feed.filter(F.size("data") > 0), ["athlete_id", "kind"],
                            [F.col("fetched_at").desc()])
    recs = latest.select("athlete_id", "kind", F.explode("data").alias("r"))
    day_text = F.col("r.day")
    day_midnight = F.when(F.try_to_timestamp(day_text, F.lit("yyyy-MM-dd")).isNotNull(),
                          F.to_timestamp_ntz(day_text, F.lit("yyyy-MM-dd")))
    ts = F.coalesce(local_time(F.col("r.timestamp")), day_midnight,
                    local_time(F.col("r.bedtime_start")))
    day = F.coalesce(day_midnight.cast("date"), F.to_date(ts))
    typed = recs.select(
        "athlete_id", "kind", day.alias("day"), ts.alias("timestamp"),
        F.col("r.score").alias("score"),
        F.col("r.total_sleep_duration").alias("total_sleep_duration"),
        (F.col("r.duration") / 60.0).alias("sleep_minutes"),
        F.col("r.record_id").alias("record_id"))
    lo = F.lit(as_of - dt.timedelta(days=days))
    return typed.filter((F.col("day") >= lo) & (F.col("day") <= F.lit(as_of)))


# The stored table of each kind of wearable record, and its columns. Sleep durations stay in
# seconds as given; ``sleep_minutes`` comes from the record's time in bed.
WEARABLE_TABLES = {
    "readiness": ("readiness", ["athlete_id", "timestamp", "score"]),
    "sleep": ("sleep", ["athlete_id", "day", "total_sleep_duration", "sleep_minutes"]),
    "activity": ("daily_activity", ["athlete_id", "day", "timestamp", "score", "record_id"]),
}


def landed_records(records: DataFrame, kind: str) -> DataFrame:
    """Landed records of one kind, as the rows of its stored table."""
    return records.filter(F.col("kind") == kind).select(*WEARABLE_TABLES[kind][1])


def replace_records(stored: DataFrame, records: DataFrame, kind: str) -> DataFrame:
    """Replace each athlete's stored rows with its landed records of the kind.

    Other athletes keep theirs; a column that the table lacks so far is NULL in them.
    """
    landed = landed_records(records, kind)
    missing = {c: F.lit(None).cast(landed.schema[c].dataType) for c in landed.columns if c not in stored.columns}
    return replace_groups(stored.withColumns(missing).select(*landed.columns), landed, ["athlete_id"])


def replace_readiness(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Replace each athlete's readiness rows with its landed readiness records."""
    return replace_records(stored, records, "readiness")


def replace_sleep(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Replace each athlete's sleep rows with its landed sleep records; rows that an
    earlier sync stored keep what it gave them."""
    return replace_records(stored, records, "sleep")


def records_loaded(records: DataFrame) -> DataFrame:
    """Landed wearable records per athlete and kind."""
    return records.groupBy("athlete_id", "kind").agg(F.count(F.lit(1)).alias("records"))


def sync_counts(feed: DataFrame, split: DataFrame, records: DataFrame,
                wearable_feed: DataFrame) -> DataFrame:
    """Per athlete found in either feed: activities pulled (distinct ids, all
    sports), runs new and updated, and wearable records loaded; 0 where nothing
    applies."""
    pulled = feed.groupBy("athlete_id").agg(F.count_distinct("id").alias("activities_pulled"))
    runs = split.groupBy("athlete_id").agg(
        F.count_if(F.col("is_new")).alias("runs_new"),
        F.count_if(~F.col("is_new")).alias("runs_updated"))
    wear = records.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("wearable_records"))
    athletes = feed.select("athlete_id").unionByName(
        wearable_feed.select("athlete_id")).distinct()
    out = (athletes.join(pulled, "athlete_id", "left").join(runs, "athlete_id", "left")
           .join(wear, "athlete_id", "left"))
    cols = ["activities_pulled", "runs_new", "runs_updated", "wearable_records"]
    return out.select("athlete_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in cols])


# -- schema coercion for inferred payloads ------------------------------------

def _profile(df: DataFrame, exprs: dict[str, Column]) -> dict:
    """One aggregate pass over ``df`` returning a dict of named flags."""
    if not exprs:
        return {}
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict() if row else {}


def coerce_date_columns(df: DataFrame) -> DataFrame:
    """Turn text columns that hold dates into timestamps.

    A text column becomes a timestamp when it has values and each is a whole date,
    alone or with a time; otherwise it stays text. The decision takes one profiling
    aggregate over all text columns.
    """
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    flags = _profile(df, {c: F.bool_and(is_date_text(F.col(c))) for c in text})
    cast = {c for c in text if flags.get(c)}
    return df.select(*[F.try_to_timestamp(F.col(c)).alias(c) if c in cast else F.col(c)
                       for c in df.columns])


def protect_long_digits(df: DataFrame, digits: int = 20) -> DataFrame:
    """Turn numeric columns holding any value of ``digits`` or more digits into
    text, so identifiers too long for a 64-bit integer keep every digit."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("decimal", "long", "integer", "double")]
    flags = _profile(df, {c: F.bool_or(F.abs(F.col(c)) >= F.lit(str(10 ** (digits - 1))).cast("decimal(38,0)")) for c in numeric})

    def whole(c: str) -> Column:
        return F.when(F.col(c) % 1 == 0, F.col(c).try_cast("decimal(38,0)").cast("string"))

    return df.select(*[F.coalesce(whole(c), F.col(c).cast("string")).alias(c) if flags.get(c) else F.col(c)
                       for c in df.columns])
