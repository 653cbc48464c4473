"""Role-masked projections of the property register.

Masking is a projection whose expressions depend on the role, passed as an
argument; it never changes the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.functions.masking import mask_address_value, mask_postcode_value

ADDRESS_COLUMNS = ("paon", "saon", "street")
VIEW_COLUMNS = ("property_sk", "property_nk", "property_type", "old_new", "duration", "paon",
                "saon", "street", "postcode", "town_city", "district", "county", "valid_from",
                "valid_to", "is_current")


def mask_address(register: DataFrame, role: str | None) -> DataFrame:
    return register.select(
        "property_sk", *[mask_address_value(F.col(c), role).alias(c) for c in ADDRESS_COLUMNS])


def mask_postcode(register: DataFrame, role: str | None) -> DataFrame:
    return register.select("property_sk", mask_postcode_value(F.col("postcode"), role).alias("postcode"))


def masked_property_view(register: DataFrame, role: str | None) -> DataFrame:
    """The register as ``role`` may see it: address and postcode masked by tier and
    the load timestamp hidden."""
    masked = {c: mask_address_value(F.col(c), role) for c in ADDRESS_COLUMNS}
    masked["postcode"] = mask_postcode_value(F.col("postcode"), role)
    return register.select(*[masked[c].alias(c) if c in masked else F.col(c)
                             for c in VIEW_COLUMNS])


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the 'ANALYST' role

MASK_ADDRESS_SQL = """
SELECT property_sk, '***MASKED***' AS paon, '***MASKED***' AS saon, '***MASKED***' AS street
FROM property_register
"""

MASK_POSTCODE_SQL = """
SELECT property_sk, split_part(postcode, ' ', 1) || ' ***' AS postcode FROM property_register
"""

MASKED_PROPERTY_VIEW_SQL = """
SELECT property_sk, property_nk, property_type, old_new, duration,
       '***MASKED***' AS paon, '***MASKED***' AS saon, '***MASKED***' AS street,
       split_part(postcode, ' ', 1) || ' ***' AS postcode, town_city, district, county,
       valid_from, valid_to, is_current
FROM property_register
"""
