"""Role-tiered masking of address columns.

The viewer's role is an argument (Spark has no session role), and it is a literal
in the plan, so Catalyst folds the tier test away: a fully masked column is not
even read from storage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see stored values unchanged.
FULL_ACCESS_ROLES = ("DATA_ENGINEER", "DATA_GOVERNANCE", "SYSADMIN", "ACCOUNTADMIN")
# Roles that see masked values.
MASKED_ROLES = ("ANALYST", "TRANSFORMER")
MASKED_TEXT = "***MASKED***"
REDACTED_TEXT = "***REDACTED***"


def role_tier(role: str | None) -> str:
    """'full', 'masked' or 'redacted'. Names compare exactly; NULL is redacted."""
    if role in FULL_ACCESS_ROLES:
        return "full"
    if role in MASKED_ROLES:
        return "masked"
    return "redacted"


def mask_address_value(c: Column, role: str | None) -> Column:
    """The value, '***MASKED***' or '***REDACTED***' by tier; NULLs replaced too."""
    tier = role_tier(role)
    if tier == "full":
        return c
    return F.lit(MASKED_TEXT if tier == "masked" else REDACTED_TEXT)


def mask_postcode_value(c: Column, role: str | None) -> Column:
    """Full postcode, outward part plus ' ***', or '***REDACTED***' by tier.

    In the masked tier a NULL postcode stays NULL (``concat`` propagates NULL).
    """
    tier = role_tier(role)
    if tier == "full":
        return c
    if tier == "masked":
        return F.concat(F.split_part(c, F.lit(" "), F.lit(1)), F.lit(" ***"))
    return F.lit(REDACTED_TEXT)
