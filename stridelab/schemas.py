"""Fixed schemas of the stored tables and the landed feeds.

All ids are BIGINT. ``TIMESTAMP_NTZ`` columns hold local wall-clock time with no
zone; ``TIMESTAMP`` columns are UTC audit times.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_NTZ = T.TimestampNTZType()
_TS = T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RUNS = _struct(
    ("activity_id", _ID), ("athlete_id", _ID), ("start_date_local", _NTZ),
    ("run_name", _S), ("distance_km", _D), ("moving_time_min", _D),
    ("pace_min_per_km", _D), ("total_elevation_gain_m", _D),
    ("summary_polyline", _S), ("average_heartrate", _D), ("max_heartrate", _D),
    ("latitude", _D), ("longitude", _D), ("updated_at", _TS),
)

# The eleven attributes a sync overwrites for a known activity id.
RUN_ATTRIBUTES = [
    "start_date_local", "run_name", "distance_km", "moving_time_min",
    "pace_min_per_km", "total_elevation_gain_m", "summary_polyline",
    "average_heartrate", "max_heartrate", "latitude", "longitude",
]

RUN_STREAMS = _struct(
    ("activity_id", _ID), ("athlete_id", _ID), ("stream_index", T.IntegerType()),
    ("heartrate", _D), ("velocity_smooth", _D), ("time_sec", T.IntegerType()),
    ("distance_m", _D),
)

WEATHER_BY_RUN = _struct(
    ("activity_id", _ID), ("athlete_id", _ID), ("timestamp", _NTZ),
    ("lat", _D), ("lon", _D), ("temp_c", _D), ("humidity_pct", _D),
)

RUN_TYPES = _struct(
    ("activity_id", _ID), ("athlete_id", _ID), ("run_type", _S),
    ("classified_at", _TS),
)

READINESS = _struct(("athlete_id", _ID), ("timestamp", _NTZ), ("score", _ID))

SLEEP = _struct(("athlete_id", _ID), ("day", T.DateType()),
                ("total_sleep_duration", _ID))

# Sleep as syncs store it: records with a time in bed have its minutes.
SYNCED_SLEEP = _struct(("athlete_id", _ID), ("day", T.DateType()),
                       ("total_sleep_duration", _ID), ("sleep_minutes", _D))

DAILY_ACTIVITY = _struct(("athlete_id", _ID), ("day", T.DateType()),
                         ("timestamp", _NTZ), ("score", _ID), ("record_id", _S))

ACTIVITY_FEED = _struct(
    ("id", _ID), ("athlete_id", _ID), ("type", _S), ("name", _S),
    ("start_date_local", _S), ("distance", _D), ("moving_time", _D),
    ("total_elevation_gain", _D), ("average_heartrate", _D), ("max_heartrate", _D),
    ("map", _struct(("summary_polyline", _S))), ("fetched_at", _TS),
)

STREAM_PAYLOADS = _struct(
    ("activity_id", _ID), ("athlete_id", _ID),
    ("time", T.ArrayType(T.IntegerType())), ("heartrate", T.ArrayType(_D)),
    ("velocity_smooth", T.ArrayType(_D)), ("distance", T.ArrayType(_D)),
    ("fetched_at", _TS),
)

WEATHER_PAYLOADS = _struct(
    ("lat", _D), ("lon", _D),
    ("hourly", _struct(("time", T.ArrayType(_S)),
                       ("temperature_2m", T.ArrayType(_D)),
                       ("relative_humidity_2m", T.ArrayType(_D)))),
    ("fetched_at", _TS),
)

WEARABLE_RECORD = _struct(
    ("day", _S), ("timestamp", _S), ("bedtime_start", _S), ("duration", _ID),
    ("total_sleep_duration", _ID), ("score", _ID), ("record_id", _S),
)

WEARABLE_FEED = _struct(
    ("athlete_id", _ID), ("kind", _S), ("data", T.ArrayType(WEARABLE_RECORD)),
    ("fetched_at", _TS),
)

CHAT_TURNS = _struct(
    ("conv_id", _ID), ("athlete_id", _ID), ("turn", _ID), ("role", _S),
    ("content", _S), ("sent_at", _TS),
)

RACE_SCENARIOS = _struct(
    ("scenario_id", _ID), ("athlete_id", _ID), ("distance_km", _D), ("hr", _D),
    ("elev", _D), ("temp", _D), ("humid", _D), ("readiness", _D),
    ("requested_at", _TS),
)

# What ``operators.samples.stream_features`` finds in each run's samples.
RUN_STATISTICS = _struct(
    ("activity_id", _ID), ("athlete_id", _ID), ("pace_cv", _D), ("hr_cv", _D),
    ("effort_spike_rate", _D), ("high_intensity_pct", _D), ("work_rest_ratio", _D),
    ("avg_velocity_smooth", _D), ("avg_heartrate_stream", _D),
)

# The latest fetch of each activity, payload or wearable response that streams have applied.
FETCHES = _struct(("fetched", _S), ("fetched_at", _TS))

TABLES: dict[str, T.StructType] = {
    "fetches": FETCHES,
    "runs": RUNS,
    "run_streams": RUN_STREAMS,
    "run_statistics": RUN_STATISTICS,
    "weather_by_run": WEATHER_BY_RUN,
    "run_types": RUN_TYPES,
    "readiness": READINESS,
    "sleep": SLEEP,
    "daily_activity": DAILY_ACTIVITY,
    "activity_feed": ACTIVITY_FEED,
    "stream_payloads": STREAM_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "wearable_feed": WEARABLE_FEED,
    "chat_turns": CHAT_TURNS,
    "race_scenarios": RACE_SCENARIOS,
}
