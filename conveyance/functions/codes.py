"""Decoding of the register's one-letter codes.

Matching of raw codes is exact: case-sensitive and untrimmed, so ``'d'`` or ``' D'``
decode to the unknown value. User-supplied property types (API parameters,
valuation requests) are looser: a code or a label in any case, outer spaces ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property type codes of the price-paid register and their labels.
PROPERTY_TYPE_LABELS = {
    "D": "Detached",
    "S": "Semi-Detached",
    "T": "Terraced",
    "F": "Flat/Maisonette",
    "O": "Other",
}
# Tenure ("duration") codes and their labels.
ESTATE_TYPE_LABELS = {
    "F": "Freehold",
    "L": "Leasehold",
}
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decode(c: Column, mapping: dict[str, str], default: str | None) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(default))


def property_type_label(code: Column | str) -> Column:
    """D/S/T/F/O to its label; anything else, including NULL, is 'Unknown'."""
    return _decode(_col(code), PROPERTY_TYPE_LABELS, UNKNOWN)


def estate_type_label(code: Column | str) -> Column:
    """F/L to Freehold/Leasehold; anything else, including NULL, is 'Unknown'."""
    return _decode(_col(code), ESTATE_TYPE_LABELS, UNKNOWN)


def new_build_flag(code: Column | str) -> Column:
    """Y is true, N is false, anything else NULL."""
    c = _col(code)
    return F.when(c == F.lit("Y"), F.lit(True)).when(c == F.lit("N"), F.lit(False))


def requested_type_label(value: Column | str) -> Column:
    """Label named by a user-supplied code or label, ignoring case and outer spaces.

    Returns NULL when the text names no known type (``'Bungalow'``), so callers can
    report the request as invalid.
    """
    u = F.upper(F.trim(_col(value)))
    expr = None
    for code, label in PROPERTY_TYPE_LABELS.items():
        cond = (u == F.lit(code)) | (u == F.lit(label.upper()))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def requested_type_label_py(value: str | None) -> str | None:
    """Driver-side twin of :func:`requested_type_label` for scalar parameters."""
    if value is None:
        return None
    u = value.strip().upper()
    for code, label in PROPERTY_TYPE_LABELS.items():
        if u in (code, label.upper()):
            return label
    return None
