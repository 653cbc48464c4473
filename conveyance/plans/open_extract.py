"""Sales for open use, with places coarse enough that none points to a single home."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.functions.text import outward_code
from conveyance.operators import addresses, staging
from conveyance.sources import lake

LEAST_PROPERTIES = 10
GROUP = ("place", "year", "property_type")
# Levels of place, finest first. A sale without a place at one level goes on to the next.
LEVELS = {
    "postcode": F.col,
    "outward": outward_code,
    "area": lambda postcode: F.nullif(F.regexp_extract(postcode, "^[A-Z]+", 0), F.lit("")),
    "country": lambda postcode: F.lit("All"),
}


def covered_places(homes: DataFrame, root: str, least: int = LEAST_PROPERTIES) -> DataFrame:
    """The finest ``level`` and ``place`` at which each postcode's sales of a year and type may appear.

    ``homes`` holds ``postcode``, ``year``, ``property_type`` and ``common_nk``, without repeats.
    Sales of one postcode, year and type are published together, so levels are settled over these
    rows, not over sales. Each level's outcome is written below ``root`` and read by the next.
    Properties are counted in two steps, so a group with most of the rows is spread over many tasks.
    """
    spark, left, found = homes.sparkSession, homes, None
    for level, place in LEVELS.items():
        placed = left.withColumn("place", place("postcode"))
        groups = (placed.where("place is not null").select(*GROUP, "common_nk").distinct()
                  .groupBy(*GROUP).count().where(F.col("count") >= least).select(*GROUP, F.lit(True).alias("covered")))
        lake.publish_table(placed.join(groups, list(GROUP), "left"), f"{root}/{level}")
        settled = lake.read_published(spark, f"{root}/{level}")
        here = settled.where("covered").select("postcode", "year", "property_type", F.lit(level).alias("level"), "place").distinct()
        found = here if found is None else found.unionByName(here)
        left = settled.where("covered is null").select(*homes.columns)
    return found


def publish_extract(staged: DataFrame, root: str, least: int = LEAST_PROPERTIES) -> tuple[DataFrame, DataFrame]:
    """Publish one row for each dated sale whose place, year and type at least ``least`` properties share.

    Rows carry ``level``, ``place``, ``year``, ``property_type`` and ``price_paid``: no id, address or
    day. Spellings of one address count as one property, and repeated sales stay repeated. Returns the
    extract and a report of all, published and ``withheld`` sales for each year, both as published
    below ``root``.
    """
    spark = staged.sparkSession
    sales = staged.where("date_of_transfer is not null").withColumn("year", F.year("date_of_transfer"))
    common = addresses.merge_split_properties(staged).select(*[F.col(c).alias(f"_{c}") for c in addresses.ADDRESS], "common_nk")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in addresses.ADDRESS]
    homes = (sales.select(*addresses.ADDRESS, "year", "property_type").distinct().join(common, same)
             .select("postcode", "year", "property_type", "common_nk").distinct())
    places = covered_places(homes, f"{root}/levels", least).withColumnsRenamed(
        {"postcode": "_postcode", "year": "_year", "property_type": "_type"})
    extract = sales.join(places, F.col("postcode").eqNullSafe(F.col("_postcode")) & (F.col("year") == F.col("_year"))
                         & (F.col("property_type") == F.col("_type")))
    lake.publish_table(extract.select("level", *GROUP, "price_paid"), f"{root}/extract")
    published = lake.read_published(spark, f"{root}/extract")
    report = (sales.groupBy("year").agg(F.count("*").alias("sales"))
              .join(published.groupBy("year").agg(F.count("*").alias("published")), "year", "left").fillna(0, ["published"])
              .withColumn("withheld", F.col("sales") - F.col("published")))
    lake.publish_table(report, f"{root}/report")
    return published, lake.read_published(spark, f"{root}/report")


def _level_sql(level: str, place: str, before: str) -> str:
    return f"""
{level}_rows AS (SELECT * EXCLUDE (place, homes), {place} AS place FROM {before} WHERE place IS NULL OR homes < {LEAST_PROPERTIES}),
{level}_homes AS (SELECT place, year, property_type, count(DISTINCT common_nk) AS homes FROM {level}_rows GROUP BY ALL),
{level}_level AS (SELECT r.*, h.homes FROM {level}_rows r JOIN {level}_homes h
  ON r.place IS NOT DISTINCT FROM h.place AND r.year = h.year AND r.property_type = h.property_type)"""


# Expected rows in DuckDB SQL.
OPEN_EXTRACT_SQL = f"""
WITH sales AS (
  SELECT s.*, year(date_of_transfer)::INT AS year, m.common_nk, NULL::VARCHAR AS place, 0 AS homes
  FROM ({staging.STAGED_SALES_SQL}) s JOIN ({addresses.MERGE_SPLIT_PROPERTIES_SQL}) m
    ON s.paon IS NOT DISTINCT FROM m.paon AND s.saon IS NOT DISTINCT FROM m.saon
   AND s.street IS NOT DISTINCT FROM m.street AND s.postcode IS NOT DISTINCT FROM m.postcode
  WHERE date_of_transfer IS NOT NULL
),{_level_sql("postcode", "postcode", "sales")},{_level_sql("outward", "split_part(postcode, ' ', 1)", "postcode_level")},
{_level_sql("area", "nullif(regexp_extract(postcode, '^[A-Z]+'), '')", "outward_level")},
{_level_sql("country", "'All'", "area_level")}
""" + " UNION ALL ".join(
    f"SELECT '{level}' AS level, place, year, property_type, price_paid FROM {level}_level "
    f"WHERE place IS NOT NULL AND homes >= {LEAST_PROPERTIES}" for level in LEVELS)
