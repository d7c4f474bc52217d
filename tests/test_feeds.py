"""Landed JSON feeds read back exactly, and inferred payloads are coerced."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from stridelab.operators import ingest, lookups
from stridelab.sources import feeds
from stridelab.sources.tables import load_table


def test_activity_feed_json_round_trip(spark, sf001, tmp_path):
    stored = load_table(spark, sf001, "activity_feed")
    path = str(tmp_path / "activities")
    stored.write.json(path)
    # One made-up malformed line, which the reader sets aside.
    with open(tmp_path / "activities" / "part-bad.json", "w") as fh:
        fh.write('{"id": 1, "type": "Run", "distance": \n')
    back = feeds.read_activities(spark, path)
    cols = [c for c in stored.columns if c != "map"]
    assert sorted(back.select(*cols).collect()) == sorted(stored.select(*cols).collect())
    bad = feeds.malformed_lines(spark, path, "activity_feed").collect()
    assert [r.line.strip() for r in bad] == ['{"id": 1, "type": "Run", "distance":']


def test_unreadable_field_is_null_and_its_record_stays(spark, tmp_path):
    # An activity made up for the test, with text in a numeric field.
    path = tmp_path / "activities.json"
    path.write_text('{"id": 7, "type": "Run", "average_heartrate": "n/a", "distance": 5000.0}\n')
    row = feeds.read_activities(spark, str(path)).first()
    assert (row.id, row.distance, row.average_heartrate) == (7, 5000.0, None)
    assert feeds.read_activities(spark, str(path)).count() == 1


def test_wearable_json_round_trip(spark, sf001, tmp_path):
    stored = load_table(spark, sf001, "wearable_feed")
    path = str(tmp_path / "wearable")
    stored.write.json(path)
    got = feeds.read_wearable(spark, path, "sleep")
    expected = ingest.unwrap_wearable_records(stored).filter(F.col("kind") == "sleep")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_coercions(spark, tmp_path):
    # Records made up for the test: a date column, a mixed text column and a
    # 22-digit identifier that JSON inference reads as a decimal.
    rows = [{"day": "2025-05-30", "note": "2025-05-30 ok", "rid": 8894848840313252807632},
            {"day": "2025-05-31", "note": "fine", "rid": 1}]
    path = tmp_path / "payload.json"
    path.write_text("\n".join(json.dumps(r) for r in rows))
    df = spark.read.json(str(path))
    coerced = ingest.protect_long_digits(ingest.coerce_date_columns(df))
    types = dict(coerced.dtypes)
    assert types["day"] == "timestamp" and types["note"] == "string"
    assert types["rid"] == "string"
    assert {r.rid for r in coerced.collect()} == {"8894848840313252807632", "1"}


def test_select_runs(spark, sf001):
    runs = load_table(spark, sf001, "runs")
    ids = runs.select("activity_id").limit(3).union(spark.createDataFrame([(-1,)], "activity_id bigint"))
    assert lookups.select_runs(runs, ids).count() == 3


def test_payload_json_round_trips(spark, sf001, tmp_path):
    for name, reader in (("stream_payloads", feeds.read_stream_payloads),
                         ("weather_payloads", feeds.read_weather_payloads),
                         ("chat_turns", feeds.read_chat_turns)):
        stored = load_table(spark, sf001, name)
        path = str(tmp_path / name)
        stored.write.json(path)
        back = reader(spark, path)
        assert back.count() == stored.count()
        assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    hourly = feeds.read_weather_hourly(spark, str(tmp_path / "weather_payloads"))
    assert hourly.count() == ingest.explode_weather_hourly(
        load_table(spark, sf001, "weather_payloads")).count()
