"""Hashed surrogate and natural keys (MD5, 32 lower-case hex digits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(c: Column | str) -> Column:
    """MD5 of the text; NULL stays NULL."""
    return F.md5(_col(c).cast("string"))


def property_key(paon, saon, street, postcode) -> Column:
    """Natural key of a property: MD5 of the four cleaned address parts joined by '-'.

    NULL parts are taken as empty text first (``concat_ws`` would skip them and shift
    the separators), so the key is never NULL; all-null parts hash ``'---'``. The
    formula is kept even though ('1-2', '3') and ('1', '2-3') collide.
    """
    parts = [F.coalesce(_col(p), F.lit("")) for p in (paon, saon, street, postcode)]
    return F.md5(F.concat_ws("-", *parts))
