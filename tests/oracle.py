"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["runs", "run_streams", "weather_by_run", "run_types", "readiness", "sleep",
          "activity_feed", "stream_payloads", "weather_payloads", "wearable_feed",
          "chat_turns", "race_scenarios"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    text = _norm_value(value)
    if isinstance(text, str) and text.endswith("T00:00:00"):
        return text[:-9]
    return text


def _norm_value(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(value, "isoformat"):
        try:
            if getattr(value, "tzinfo", None) is not None:
                value = value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            pass
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm_value(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not hasattr(value, "item")):
        return tuple(_norm(v) for v in (value.tolist() if hasattr(value, "tolist") else value))
    if hasattr(value, "item"):
        return _norm_value(value.item())
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    data = [tuple(_norm(v) for v in r) for r in sdf.collect()]
    return cols, sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return abs(a - b) <= tol
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return abs(a - b) <= tol
    return a == b


def assert_same(sdf, root: str, sql: str, tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows (floats within ``tol``)."""
    cols, got = spark_rows(sdf)
    expected_df = duck(root, sql)
    assert sorted(expected_df.columns) == sorted(cols), (list(expected_df.columns), cols)
    expected = rows(expected_df, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    mismatches = [(g, e) for g, e in zip(got, expected)
                  if len(g) != len(e) or not all(_close(x, y, tol) for x, y in zip(g, e))]
    assert not mismatches, mismatches[:5]
