"""Address text cleaning and postcode parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address columns that are trimmed and blank-to-null cleaned (postcode is handled
# separately because it is also upper-cased).
ADDRESS_TEXT_COLUMNS = ("paon", "saon", "street", "locality", "town_city", "district", "county")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim leading and trailing spaces; empty text becomes NULL. Case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_postcode(c: Column | str) -> Column:
    """:func:`clean_text` followed by upper-casing; inner spaces are kept."""
    return F.upper(clean_text(c))


def outward_code(postcode: Column | str) -> Column:
    """Postcode text before its first space, or the whole value without a space."""
    return F.split_part(_col(postcode), F.lit(" "), F.lit(1))


def postcode_sector(postcode: Column | str) -> Column:
    """First run of non-whitespace characters, upper-cased; '' for blank input."""
    return F.upper(F.regexp_extract(_col(postcode), r"\S+", 0))
