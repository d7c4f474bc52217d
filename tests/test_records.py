"""Wearable responses become tables whatever fields their records hold."""

from __future__ import annotations

import json

import pytest

from stridelab.operators import ingest
from stridelab.operators.records import column_names
from stridelab.plans import sync
from stridelab.sources.feeds import read_wearable_responses

# Responses made up for the test.
LONG = 7168285343936913743074
RESPONSES = [
    (1, "readiness", "2025-05-30T08:00:00Z", [{"day": "1999-01-01", "old": 1}]),
    (1, "readiness", "2025-05-31T08:00:00Z", [
        {"day": "2025-05-30", "score": 81, "id": str(LONG), "rid": LONG, "half": 0.5, "at": "2025-05-30T07:00:01.5+02:00", "none": None},
        {"day": "2025-05-31", "score": 9, "id": "12", "rid": 7, "half": 2, "at": "2025-05-31", "Day": "x", "tags": ["a"]}]),
    (1, "readiness", "2025-06-01T08:00:00Z", []),
    (2, "readiness", "2025-05-31T09:00:00Z", [{"day": "2025-02-30", "score": 70, "ok": True}, {"day": "", "athlete_id": 5}]),
    (2, "2025", "2025-05-31T09:00:00Z", [{"year": "2025", "month": "2025-05", "big": 9223372036854775808, "mixed": 1}, {"mixed": "1"}]),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("landing") / "wearable.json"
    path.write_text("\n".join(json.dumps({"athlete_id": a, "kind": k, "fetched_at": t, "data": d}) for a, k, t, d in RESPONSES))
    fields, folders = sync.write_wearable_tables(read_wearable_responses(spark, str(path)))
    return {(r.kind, r.field): (r.stored_type, r.n_records, r.n_filled) for r in fields.collect()}, folders


def test_types_follow_from_all_values(loaded):
    fields, _ = loaded
    assert fields == {
        ("readiness", "day"): ("text", 4, 4),  # one isn't a date
        ("readiness", "score"): ("number", 4, 3),
        ("readiness", "id"): ("text", 4, 2),
        ("readiness", "rid"): ("text", 4, 2),
        ("readiness", "half"): ("number", 4, 2),
        ("readiness", "at"): ("timestamp", 4, 2),
        ("readiness", "Day"): ("text", 4, 1),
        ("readiness", "tags"): ("text", 4, 1),
        ("readiness", "ok"): ("text", 4, 1),
        ("readiness", "athlete_id"): ("number", 4, 1),
        ("2025", "year"): ("text", 2, 1),
        ("2025", "month"): ("text", 2, 1),
        ("2025", "big"): ("number", 2, 1),
        ("2025", "mixed"): ("text", 2, 2),
    }


def test_tables_keep_every_value(spark, loaded):
    _, folders = loaded
    table = spark.read.parquet(folders["readiness"])
    types = dict(table.dtypes)
    assert (types["score"], types["half"], types["at"], types["rid"]) == ("bigint", "double", "timestamp_ntz", "string")
    rows = {(r.athlete_id, r.score): r for r in table.collect()}
    assert rows[1, 81].rid == str(LONG) and rows[1, 9].half == 2.0
    assert str(rows[1, 81]["at"]) == "2025-05-30 07:00:01.500000"
    assert rows[2, None].athlete_id_2 == 5
    assert {str(r.big) for r in spark.read.parquet(folders["2025"]).collect()} == {"9223372036854775808", "None"}


def test_names_that_differ_in_case_only():
    assert column_names(["day", "Day", "athlete_id"]) == {"Day": "Day", "athlete_id": "athlete_id_2", "day": "day_2"}


def test_stored_feed_reports_the_same_as_its_json(spark, sf001, tmp_path):
    got = sync.load_wearable_tables(spark, sf001)
    assert got.columns == ["kind", "field", "stored_type", "n_records", "n_filled"]
    spark.read.parquet(f"{sf001}/wearable_feed.parquet").write.json(path := str(tmp_path / "feed"))
    again, _ = sync.write_wearable_tables(read_wearable_responses(spark, path))
    assert sorted(got.collect()) == sorted(again.drop("sql_type").collect())
    types = {(r.kind, r.field): r.stored_type for r in got.collect()}
    assert types["readiness", "record_id"] == "text" and types["readiness", "timestamp"] == "timestamp" and types["readiness", "score"] == "number"


def test_coercions_take_whole_dates_and_digits_only(spark):
    df = spark.createDataFrame([("2025", "2025-05-30", 0.5), ("2025-05", "2025-05-31T10:00:00", 1e21), (None, None, 3.0)], "year string, day string, size double")
    coerced = ingest.protect_long_digits(ingest.coerce_date_columns(df))
    assert dict(coerced.dtypes) == {"year": "string", "day": "timestamp", "size": "string"}
    assert [r["size"] for r in coerced.collect()] == ["0.5", "1" + "0" * 21, "3"]
