"""Star schema marts: location dimension, property state, sales fact, star rows.

Join strategy: the location dimension is bounded by the national postcode list
and is left to adaptive execution, which broadcasts it once its measured size is
under the threshold and otherwise splits the hot postcode's partition (skew join).
The property dimension grows with the fact and is shuffle-joined on its key. The
rate calendar is broadcast behind an explicit size bound (see ``temporal``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions import text
from conveyance.operators import staging, temporal
from conveyance.sources import tables

LOCATION_COLUMNS = ("location_sk", "postcode", "outward_code", "town_city", "locality",
                    "district", "county")
PROPERTY_KIND_COLUMNS = ("property_type", "is_new_build", "estate_type")
PROPERTY_STATE_COLUMNS = (*PROPERTY_KIND_COLUMNS, "paon", "saon", "street", "locality",
                          "town_city", "district", "county", "postcode", "price_paid", "update_date")
FACT_COLUMNS = ("transaction_sk", "original_transaction_id", "date_of_transfer", "price_paid",
                "location_sk", "property_nk", "boe_rate_at_sale_decimal")


def build_dim_location(staged: DataFrame) -> DataFrame:
    """Each distinct place tuple seen with a postcode, keyed by the postcode's hash.

    A postcode seen with two localities gives two rows with one key; use
    :func:`location_per_postcode` for a dimension with one row per postcode.
    """
    return (staged.where(F.col("postcode").isNotNull())
            .select("postcode", text.outward_code("postcode").alias("outward_code"),
                    "town_city", "locality", "district", "county")
            .distinct()
            .select(F.md5("postcode").alias("location_sk"), "postcode", "outward_code",
                    "town_city", "locality", "district", "county"))


def location_per_postcode(staged: DataFrame) -> DataFrame:
    """One location row per postcode, from its latest sale (NULL dates last, ties by
    smallest transaction key). ``location_sk`` is unique."""
    located = (staged.where(F.col("postcode").isNotNull())
               .select("postcode", "date_of_transfer", "transaction_sk",
                       "town_city", "locality", "district", "county"))
    latest = temporal.latest_per_key(located, ["postcode"], "date_of_transfer",
                                     ["transaction_sk"],
                                     ["town_city", "locality", "district", "county"])
    return latest.select(F.md5("postcode").alias("location_sk"), "postcode",
                         text.outward_code("postcode").alias("outward_code"),
                         "town_city", "locality", "district", "county")


def latest_per_property(keyed: DataFrame, columns: tuple[str, ...] = PROPERTY_STATE_COLUMNS) -> DataFrame:
    """Latest sale of each property address as the property's current state.

    ``keyed`` is staged sales with ``property_nk``. The latest date wins (NULL dates
    last), ties go to the smallest transaction key; every address appears, even one
    whose sales all lack a date (its ``update_date`` is NULL). Equal keys and dates are told
    apart by the state's columns in turn, so the first few ``columns`` alone give the same values.
    """
    rows = keyed.withColumn("update_date", F.col("date_of_transfer"))
    return temporal.latest_per_key(rows, ["property_nk"], "date_of_transfer",
                                   ["transaction_sk"], list(columns))


def build_fct_transactions(keyed: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """One row per dated sale with both dimension keys and the rate in force."""
    dated = keyed.where(F.col("date_of_transfer").isNotNull())
    with_rate = temporal.asof_by_day(
        dated, "date_of_transfer", staged_rates, "rate_date", "rate_value_decimal",
        out_date="_rate_date", out_value="boe_rate_at_sale_decimal")
    return with_rate.select(*FACT_COLUMNS)


def star_rows(fct: DataFrame, locations: DataFrame, properties: DataFrame) -> DataFrame:
    """Fact joined to one location per postcode and to the current property version.

    Inner joins: sales without a postcode drop out. Type, new-build flag and tenure
    come from the property version, not from the sale.
    """
    loc = locations.select(*LOCATION_COLUMNS)
    prop = properties.select("property_nk", *PROPERTY_KIND_COLUMNS)
    return fct.join(loc, "location_sk", "inner").join(prop, "property_nk", "inner")


def date_dimension(staged: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last sale date, no gaps."""
    bounds = staged.agg(F.min("date_of_transfer").alias("lo"),
                        F.max("date_of_transfer").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100
         + F.dayofmonth("full_date")).cast("int").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )


@dataclass
class SalesModel:
    """The staged inputs and marts of one data folder, built lazily on demand."""

    raw_sales: DataFrame
    rate_obs: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "SalesModel":
        return cls(tables.transfer_records(spark, data_dir),
                   tables.bank_rate_obs(spark, data_dir))

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_sales(self.raw_sales)

    @cached_property
    def keyed(self) -> DataFrame:
        return staging.with_sale_keys(self.staged)

    @cached_property
    def staged_rates(self) -> DataFrame:
        if "rate_date" in self.rate_obs.columns:  # already parsed (landed raw rates)
            return staging.stage_rates(staging.drop_incomplete(self.rate_obs))
        return staging.staged_rates_from_obs(self.rate_obs)

    @cached_property
    def fct(self) -> DataFrame:
        return build_fct_transactions(self.keyed, self.staged_rates)

    @cached_property
    def locations(self) -> DataFrame:
        return location_per_postcode(self.staged)

    @cached_property
    def properties(self) -> DataFrame:
        return latest_per_property(self.keyed)

    @cached_property
    def star(self) -> DataFrame:
        return star_rows(self.fct, self.locations, latest_per_property(self.keyed, PROPERTY_KIND_COLUMNS))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB)

_PROPERTY_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in PROPERTY_STATE_COLUMNS)

MART_CTES = f"""
s AS ({staging.KEYED_SALES_SQL}),
r AS ({staging.STAGED_RATES_SQL}),
rd AS (SELECT rate_date, max(rate_value_decimal) AS rate_value_decimal FROM r GROUP BY rate_date),
fct AS (
  SELECT s.transaction_sk, s.original_transaction_id, s.date_of_transfer, s.price_paid,
         s.location_sk, s.property_nk, rd.rate_value_decimal AS boe_rate_at_sale_decimal,
         rd.rate_date AS rate_date
  FROM s ASOF LEFT JOIN rd ON s.date_of_transfer >= rd.rate_date
  WHERE s.date_of_transfer IS NOT NULL
),
loc AS (
  SELECT md5(postcode) AS location_sk, postcode, split_part(postcode, ' ', 1) AS outward_code,
         town_city, locality, district, county
  FROM s WHERE postcode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY date_of_transfer DESC NULLS LAST,
      transaction_sk, town_city NULLS FIRST, locality NULLS FIRST, district NULLS FIRST,
      county NULLS FIRST) = 1
),
prop AS (
  SELECT property_nk, property_type, is_new_build, estate_type, paon, saon, street, locality,
         town_city, district, county, postcode, price_paid, date_of_transfer AS update_date
  FROM (SELECT *, date_of_transfer AS update_date FROM s)
  QUALIFY row_number() OVER (PARTITION BY property_nk ORDER BY date_of_transfer DESC NULLS LAST,
      transaction_sk, {_PROPERTY_ORDER}) = 1
),
star AS (
  SELECT f.transaction_sk, f.original_transaction_id, f.date_of_transfer, f.price_paid,
         f.location_sk, f.property_nk, f.boe_rate_at_sale_decimal,
         l.postcode, l.outward_code, l.town_city, l.locality, l.district, l.county,
         p.property_type, p.is_new_build, p.estate_type
  FROM fct f JOIN loc l ON f.location_sk = l.location_sk
             JOIN prop p ON f.property_nk = p.property_nk
)
"""

BUILD_DIM_LOCATION_SQL = f"""
WITH s AS ({staging.STAGED_SALES_SQL})
SELECT DISTINCT md5(postcode) AS location_sk, postcode, split_part(postcode, ' ', 1) AS outward_code,
       town_city, locality, district, county
FROM s WHERE postcode IS NOT NULL
"""

BUILD_FCT_TRANSACTIONS_SQL = f"""
WITH {MART_CTES}
SELECT transaction_sk, original_transaction_id, date_of_transfer, price_paid, location_sk,
       property_nk, boe_rate_at_sale_decimal FROM fct
"""

ASOF_RATE_SQL = f"""
WITH {MART_CTES}
SELECT transaction_sk, date_of_transfer, rate_date, boe_rate_at_sale_decimal AS rate_value_decimal
FROM fct
"""

LOCATION_PER_POSTCODE_SQL = f"WITH {MART_CTES} SELECT * FROM loc"

LATEST_PER_PROPERTY_SQL = f"WITH {MART_CTES} SELECT * FROM prop"

JOIN_LOCATION_SQL = f"""
WITH {MART_CTES}
SELECT f.transaction_sk, l.location_sk, l.postcode, l.outward_code, l.town_city, l.locality,
       l.district, l.county
FROM fct f JOIN loc l ON f.location_sk = l.location_sk
"""

JOIN_PROPERTY_SQL = f"""
WITH {MART_CTES}
SELECT f.transaction_sk, p.property_nk, p.property_type, p.is_new_build, p.estate_type
FROM fct f JOIN prop p ON f.property_nk = p.property_nk
"""

MARKET_SLICE_SQL = f"""
WITH {MART_CTES}
SELECT transaction_sk, county, town_city, property_type, price_paid, date_of_transfer FROM star
"""

DATE_DIMENSION_SQL = f"""
WITH s AS ({staging.STAGED_SALES_SQL}),
b AS (SELECT min(date_of_transfer) AS lo, max(date_of_transfer) AS hi FROM s),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
      FROM b WHERE lo IS NOT NULL)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_sk,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
"""


def enrich_locations(locations: DataFrame, area_obs: DataFrame, national_obs: DataFrame, area_series: str = "hpi",
                     dataset_id: str = "cpx01", national_series: str = "cpx01.00") -> DataFrame:
    """Attach to each location its latest index figure.

    Takes the last year with a value of the location's outward code, or the last month of
    the national series where the code has none. ``index_area`` tells which: the outward
    code or ``national``.
    """
    latest = (area_obs.where((F.col("aggid") == F.lit(area_series)) & F.col("v4_0").isNotNull())
              .groupBy(F.col("postcode_outward").alias("_area")).agg(F.max(F.struct("time", "v4_0")).alias("_latest")))
    national = (national_obs.where((F.col("dataset_id") == F.lit(dataset_id)) & F.col("v4_0").isNotNull()
                                   & (F.col("aggid") == F.lit(national_series)))
                .agg(F.max(F.struct("time", "v4_0")).alias("_national")))
    figure = F.coalesce("_latest", "_national")
    return (locations.join(latest, locations["outward_code"] == latest["_area"], "left").crossJoin(F.broadcast(national))
            .select(*LOCATION_COLUMNS, F.coalesce("_area", F.when(F.col("_national").isNotNull(), "national")).alias("index_area"),
                    figure["time"].alias("index_period"), figure["v4_0"].alias("index_value")))
