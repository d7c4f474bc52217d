"""Numeric column expressions.

Stored measures are rounded the way Python's ``round(x, n)`` does: the exact
binary value of the double is rounded to n decimals, exact ties to even.
Spark's ``round``/``bround`` first turn the double into its shortest decimal
text, which rounds 2.675 up where the exact value (2.67499...) rounds down.
``format_number`` with a pattern works on the exact value with half-even
rounding, so it is the building block here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(places: int) -> str:
    return "0" if places == 0 else "0." + "0" * places


def decimal_text(col: Column, places: int) -> Column:
    """Text of ``col`` with exactly ``places`` decimals, exact-value half-even."""
    return F.call_function("format_number", col, F.lit(_pattern(places)))


def round_exact(col: Column, places: int) -> Column:
    """Round the exact binary value of ``col`` to ``places`` decimals, ties to even."""
    return decimal_text(col, places).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error, never infinity)."""
    return F.try_divide(num, F.nullif(den, F.lit(0)))


def nan_to_null(col: Column) -> Column:
    """NaN compares above every number in Spark; treat it as missing."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
