"""Time literals that mean the same thing in every session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_literal(value: dt.datetime) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` literal (no zone is ever applied)."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP`` literal for an instant; a naive ``value`` is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
