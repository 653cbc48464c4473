"""Tolerant parsing of raw text fields into typed values.

Every parser here returns NULL for text it cannot read instead of raising, so a
single malformed line never aborts a job; quality checks then count the nulls.
All expressions are built-in Spark functions and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is accepted only when, after trimming spaces, it is ASCII digits only.
_DIGITS_ONLY = r"^[0-9]+\z"
# A plain decimal number with an optional sign, as found in the bank-rate file.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

SALE_DATE_PATTERN = "yyyy-MM-dd[ HH:mm]"
RATE_DATE_PATTERN = "d MMM yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c: Column | str) -> Column:
    """Whole number from digit-only text (spaces trimmed); anything else is NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_DIGITS_ONLY), t.try_cast("long"))


def digits_to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Like :func:`digits_to_long` but typed as a decimal (the staged price type)."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_DIGITS_ONLY), t.try_cast(f"decimal({precision},{scale})"))


def number_to_double(c: Column | str) -> Column:
    """Double from plain decimal text; empty, junk, NaN or Infinity text is NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))


def sale_date(c: Column | str) -> Column:
    """Date of ``yyyy-MM-dd`` text, optionally followed by `` HH:mm``; else NULL."""
    return F.try_to_date(_col(c).cast("string"), SALE_DATE_PATTERN)


def rate_date(c: Column | str) -> Column:
    """Date of ``d MMM yyyy`` text such as ``2 Aug 2024`` (month in any case)."""
    return F.try_to_date(F.trim(_col(c).cast("string")), RATE_DATE_PATTERN)


def timestamp_ntz_literal(ts) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``) that no session time zone
    can shift: built from its text rather than from a Python datetime, which Spark
    would read as an instant in the local zone."""
    if getattr(ts, "tzinfo", None) is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
