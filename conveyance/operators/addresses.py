"""Addresses that are written differently but denote one property."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conveyance.operators import staging

ADDRESS = ("paon", "saon", "street", "postcode")


def _spelling(c: str) -> Column:
    """Text without differences in case and in the length of inner runs of spaces."""
    return F.lower(F.regexp_replace(c, " +", " "))


def merge_split_properties(staged: DataFrame) -> DataFrame:
    """Map each distinct address to the smallest property key among the spellings of its property.

    Addresses are one property when house, flat, street and postcode agree but for case and
    spaces. One without a street joins the only street known for its house, flat and postcode,
    and stays apart where there are several. Addresses without house or postcode are never
    merged. Groups hold the addresses of one flat or house, so they stay small.
    """
    addresses = staging.with_sale_keys(staged.select(*ADDRESS).distinct())
    complete = F.col("paon").isNotNull() & F.col("postcode").isNotNull()
    addresses = addresses.withColumns({
        "_house": _spelling("paon"), "_flat": _spelling("saon"), "_street": _spelling("street"),
        "_postcode": F.lower(F.regexp_replace("postcode", " ", "")),
        # Gives every address that is never merged a group of its own.
        "_alone": F.when(~complete, F.col("property_nk"))})
    house = ["_house", "_flat", "_postcode", "_alone"]
    streets = Window.partitionBy(*house)
    first, last = F.min("_street").over(streets), F.max("_street").over(streets)
    one = Window.partitionBy(*house, "_property_street")
    return (addresses.withColumn("_property_street", F.coalesce("_street", F.when(first == last, first)))
            .select(*ADDRESS, "property_nk",
                    F.when(complete, F.min("property_nk").over(one)).otherwise(F.col("property_nk")).alias("common_nk"),
                    F.when(complete, F.count("*").over(one)).otherwise(F.lit(1)).cast("long").alias("spellings")))


# Expected rows in DuckDB SQL.
MERGE_SPLIT_PROPERTIES_SQL = f"""
WITH a AS (
  SELECT DISTINCT paon, saon, street, postcode, property_nk,
         lower(regexp_replace(paon, ' +', ' ', 'g')) AS h, lower(regexp_replace(saon, ' +', ' ', 'g')) AS f,
         lower(regexp_replace(street, ' +', ' ', 'g')) AS s, lower(replace(postcode, ' ', '')) AS p
  FROM ({staging.KEYED_SALES_SQL})
),
only_street AS (
  SELECT h, f, p, min(s) AS street_found FROM a WHERE h IS NOT NULL AND p IS NOT NULL
  GROUP BY h, f, p HAVING count(DISTINCT s) = 1
),
placed AS (
  SELECT a.*, coalesce(a.s, o.street_found) AS st
  FROM a LEFT JOIN only_street o ON a.h = o.h AND a.p = o.p AND a.f IS NOT DISTINCT FROM o.f
),
merged AS (
  SELECT h, f, p, st, min(property_nk) AS common_nk, count(*) AS spellings FROM placed
  WHERE h IS NOT NULL AND p IS NOT NULL GROUP BY h, f, p, st
)
SELECT x.paon, x.saon, x.street, x.postcode, x.property_nk,
       coalesce(m.common_nk, x.property_nk) AS common_nk, coalesce(m.spellings, 1) AS spellings
FROM placed x LEFT JOIN merged m ON x.h = m.h AND x.p = m.p AND x.f IS NOT DISTINCT FROM m.f
     AND x.st IS NOT DISTINCT FROM m.st
"""
