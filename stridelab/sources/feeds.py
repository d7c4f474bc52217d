"""Readers for provider responses landed as JSON lines.

A sync lands each provider response as it came (activity summaries, sensor
arrays, hourly weather, wearable records), one JSON object per line, stamped
with ``fetched_at``. These readers apply the feed's fixed schema, so a field
that drifts in type reads as NULL instead of changing the table, and drop
malformed lines instead of failing the batch; :func:`malformed_lines` returns
what was dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.operators import ingest
from stridelab.sources.tables import read_json_feed, split_json_feed


def read_activities(spark: SparkSession, path: str) -> DataFrame:
    """Raw activity summaries (all sports) from landed JSON lines."""
    return read_json_feed(spark, path, "activity_feed")


def read_stream_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Raw sensor arrays per fetched activity; an absent channel is NULL."""
    return read_json_feed(spark, path, "stream_payloads")


def read_weather_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Raw hourly weather responses for one place and day."""
    return read_json_feed(spark, path, "weather_payloads")


def read_weather_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Landed hourly weather as one row per place and hour."""
    return ingest.explode_weather_hourly(read_weather_payloads(spark, path))


def read_wearable(spark: SparkSession, path: str, kind: str | None = None,
                  as_of: dt.date = dt.date(2025, 6, 1), days: int = 7) -> DataFrame:
    """Typed wearable records of the landed responses, optionally of one kind
    (readiness, sleep or activity), dated ``as_of`` minus ``days`` to ``as_of``."""
    records = ingest.unwrap_wearable_records(read_json_feed(spark, path, "wearable_feed"),
                                             as_of, days)
    return records if kind is None else records.filter(F.col("kind") == kind)


def read_wearable_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed wearable responses with their records as JSON text, whatever fields those hold."""
    return spark.read.schema("athlete_id bigint, kind string, data array<string>, fetched_at timestamp").json(path)


def read_chat_turns(spark: SparkSession, path: str) -> DataFrame:
    """Chat turns landed as JSON lines."""
    return read_json_feed(spark, path, "chat_turns")


def malformed_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The landed lines of feed ``name`` with anything that the readers can't read, so that
    they can be inspected, or landed again after a fix."""
    return split_json_feed(spark, path, name)[1].select("line")
