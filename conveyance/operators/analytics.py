"""Market figures over the star rows: medians, trends, shares, rankings, filters.

Each function takes a DataFrame and returns a lazy DataFrame; only the caller
collects. Aggregations pre-combine map-side, and top-k figures plan as
``TakeOrderedAndProject`` (a per-task top-k, then a merge of the small heads).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.functions import codes, stats, text
from conveyance.operators import temporal
from conveyance.operators.marts import MART_CTES
from conveyance.operators.staging import STAGED_SALES_SQL

ALL_COUNTIES = "All UK"
ALL_TYPES = "All"
DASHBOARD_ROW_CAP = 200_000
PREVIEW_ROWS = 500
TOP_TOWNS = 10


# ---------------------------------------------------------------------------
# Filters


def year_range(date_col: str, year: int):
    """``date_col`` within calendar ``year``, written as a range so it can reach
    the Parquet scan and partition pruning (``year(d) = y`` cannot)."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))


def filter_year(df: DataFrame, year: int = 2024, date_col: str = "date_of_transfer") -> DataFrame:
    """Rows whose date falls in one calendar year; NULL dates never match."""
    return df.where(year_range(date_col, year))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` (``postcode`` or ``date_of_transfer``) is present."""
    return df.where(F.col(column).isNotNull())


def type_pattern(value: str) -> str:
    """A property-type parameter as a match pattern: a code stands for its label."""
    return codes.requested_type_label_py(value) if value.strip().upper() in codes.PROPERTY_TYPE_LABELS else value


def filter_ilike(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Whole-value, case-insensitive match with ``%`` and ``_`` wildcards.

    ``column`` is ``county``, ``outward_code`` or ``property_type``; for the type a
    code such as ``'D'`` matches its label. NULL never matches.
    """
    if column == "property_type":
        pattern = type_pattern(pattern)
    return df.where(F.col(column).ilike(pattern))


def filter_optional_equals(df: DataFrame, county: str | None = None,
                           is_new_build: bool | None = None) -> DataFrame:
    """Exact county match (skipped when absent or 'All UK') and exact new-build
    match (skipped when absent; a NULL flag matches neither value)."""
    if county is not None and county != ALL_COUNTIES:
        df = df.where(F.col("county") == F.lit(county))
    if is_new_build is not None:
        df = df.where(F.col("is_new_build") == F.lit(is_new_build))
    return df


def with_outward_code(staged: DataFrame) -> DataFrame:
    return staged.withColumn("outward_code", text.outward_code("postcode"))


# ---------------------------------------------------------------------------
# The dashboard's slice and its figures


def market_slice(star: DataFrame, county: str | None = None) -> DataFrame:
    """Star rows projected to county, town, type, price and date; optional county."""
    rows = filter_optional_equals(star, county=county)
    return rows.select("transaction_sk", "county", "town_city", "property_type",
                       "price_paid", "date_of_transfer")


def market_slice_capped(slice_: DataFrame, cap: int = DASHBOARD_ROW_CAP) -> DataFrame:
    """At most ``cap`` arbitrary rows of the slice (the whole slice when smaller)."""
    return slice_.limit(cap)


def market_kpis(slice_: DataFrame) -> DataFrame:
    """Median price, number of sales and highest price (prices truncated)."""
    out = stats.summarize_values(stats.value_counts(slice_, [], "price_paid"), [])
    return out.select(stats.truncate_to_long("median").alias("median_price"),
                      F.col("rows").alias("sales_count"),
                      stats.truncate_to_long("max_value").alias("max_price"))


def _monthly(slice_: DataFrame) -> DataFrame:
    rows = slice_.withColumn("month", F.date_format("date_of_transfer", "yyyy-MM"))
    out = stats.summarize_values(stats.value_counts(rows, ["month"], "price_paid"), ["month"])
    return out.select("month", F.col("rows").alias("sales_count"),
                      F.col("median").alias("median_price"))


def monthly_median(slice_: DataFrame) -> DataFrame:
    """Exact median price per ``yyyy-MM`` month with sales, in month order."""
    return _monthly(slice_).select("month", "median_price").orderBy("month")


def type_distribution(slice_: DataFrame) -> DataFrame:
    """Sales and share of sales per property type, largest first."""
    counts = slice_.groupBy("property_type").agg(F.count(F.lit(1)).alias("sales_count"))
    # The window runs over the aggregated counts (one row per type), not the sales.
    total = F.sum("sales_count").over(Window.partitionBy())
    return (counts.select("property_type", "sales_count",
                          (F.col("sales_count") / total).alias("share"))
            .orderBy(F.desc("sales_count"), F.asc("property_type")))


def town_performance(slice_: DataFrame) -> DataFrame:
    """Exact median price and number of priced sales per town (NULL towns dropped)."""
    rows = slice_.where(F.col("town_city").isNotNull())
    out = stats.summarize_values(stats.value_counts(rows, ["town_city"], "price_paid"),
                                 ["town_city"])
    return out.select("town_city", F.col("median").alias("median_price"),
                      F.col("valued").alias("sales_count"))


def top_towns(slice_: DataFrame, n: int = TOP_TOWNS) -> DataFrame:
    """The ``n`` towns with the highest median price, ties by name; no volume floor."""
    towns = town_performance(slice_)
    top = towns.orderBy(F.desc_nulls_last("median_price"), F.asc("town_city")).limit(n)
    # Ranking the n kept rows; the window sees at most n rows.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("median_price"),
                                              F.asc("town_city")))
    return top.select(rank.cast("int").alias("rank"), "town_city", "median_price",
                      "sales_count")


def preview_rows(slice_: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` most recent sales, ties by transaction key."""
    return (slice_.orderBy(F.desc_nulls_last("date_of_transfer"), F.asc("transaction_sk"),
                           F.asc_nulls_first("price_paid"))
            .limit(n)
            .select("transaction_sk", "date_of_transfer", "town_city", "county",
                    "property_type", "price_paid"))


def county_list(dim_location: DataFrame) -> DataFrame:
    """Distinct counties of the location dimension, sorted, NULL last."""
    return dim_location.select("county").distinct().orderBy(F.asc_nulls_last("county"))


# ---------------------------------------------------------------------------
# The median-price question


def median_price_query(star: DataFrame, county: str, year: int = 2024,
                       property_type: str | None = None) -> DataFrame:
    """Exact median and sales count for a county pattern, a year and an optional type.

    Always exactly one row: the parameters are echoed (type 'All' when unset), the
    count includes sales with a NULL price, and the median is NULL without prices.
    """
    rows = star.where(F.col("county").ilike(county) & year_range("date_of_transfer", year))
    if "sale_year" in star.columns:  # published fact: prune to the year's partition
        rows = rows.where(F.col("sale_year") == F.lit(year))
    if property_type is not None:
        rows = rows.where(F.col("property_type").ilike(type_pattern(property_type)))
    out = stats.summarize_values(stats.value_counts(rows, [], "price_paid"), [])
    return out.select(
        F.lit(county).alias("county"),
        F.lit(year).cast("int").alias("year"),
        F.lit(property_type if property_type is not None else ALL_TYPES).alias("property_type"),
        stats.truncate_to_long("median").alias("median_price"),
        F.col("rows").alias("sales_count"),
    )


def county_year_medians(star: DataFrame) -> DataFrame:
    """The median-price answer for every (county, year, type) and (county, year).

    The star is scanned once into counts per (county, year, type, price); the 'All'
    rows roll those counts up, and each level's medians are a distributed
    selection, so a hot county-year is never held by one task.
    """
    rows = star.where(F.col("date_of_transfer").isNotNull()).select(
        "county", F.year("date_of_transfer").alias("year"), "property_type", "price_paid")
    by_type = ["county", "year", "property_type"]
    fine = stats.value_counts(rows, by_type, "price_paid")
    levels = []
    for keys, vc in ((by_type, fine), (["county", "year"], stats.coarser_counts(fine, ["county", "year"]))):
        level = stats.summarize_values(vc, keys)
        if "property_type" not in keys:
            level = level.withColumn("property_type", F.lit(ALL_TYPES))
        levels.append(level.select(
            "county", F.col("year").cast("int").alias("year"), "property_type",
            stats.truncate_to_long("median").alias("median_price"),
            F.col("rows").alias("sales_count")))
    return levels[0].unionByName(levels[1])


# ---------------------------------------------------------------------------
# Rates, index and approximate figures


def sales_by_rate_regime(fct: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Volume and exact median price for each period one bank rate was in force."""
    regimes = staged_rates.groupBy("rate_date").agg(
        F.max("rate_value_decimal").alias("rate_value_decimal"))
    # One row per distinct rate date: the step series, not the sales.
    regimes = regimes.withColumn(
        "period_end", F.lead("rate_date").over(Window.orderBy("rate_date")))
    tagged = temporal.asof_by_day(
        fct.select("date_of_transfer", "price_paid"), "date_of_transfer",
        staged_rates, "rate_date", "rate_value_decimal",
        out_date="_regime", out_value="_regime_rate")
    tagged = tagged.where(F.col("_regime").isNotNull())
    per_regime = stats.summarize_values(
        stats.value_counts(tagged, ["_regime"], "price_paid"), ["_regime"]).select(
        "_regime", F.col("rows").alias("sales_count"), F.col("median").alias("median_price"))
    joined = regimes.join(per_regime, regimes["rate_date"] == per_regime["_regime"], "left")
    return joined.select("rate_date", "rate_value_decimal", "period_end",
                         F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"),
                         "median_price")


def monthly_median_with_index(slice_: DataFrame, index_obs: DataFrame,
                              dataset_id: str = "cpx01", aggid: str = "cpx01.00") -> DataFrame:
    """Monthly sales count and median price beside the index value of that month."""
    monthly = _monthly(slice_).select("month", "sales_count", "median_price")
    index = (index_obs.where((F.col("dataset_id") == F.lit(dataset_id))
                             & (F.col("aggid") == F.lit(aggid)))
             .groupBy(F.col("time").alias("month"))
             .agg(F.max("v4_0").alias("index_value")))
    return monthly.join(index, "month", "left").orderBy("month")


def approx_median_price(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per (county, sale year) with rank error <= 1/accuracy."""
    rows = star.where(F.col("price_paid").isNotNull())
    return (rows.groupBy("county", F.year("date_of_transfer").cast("int").alias("year"))
            .agg(stats.approx_median("price_paid", accuracy).alias("approx_median"),
                 F.count(F.lit(1)).alias("sales_count")))


def approx_distinct_properties(keyed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct properties sold per county, from mergeable HLL sketches."""
    return (keyed.groupBy("county")
            .agg(stats.approx_distinct("property_nk", lg_config_k).cast("long")
                 .alias("approx_properties"),
                 F.count(F.lit(1)).alias("sales_count")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB). ``star`` is the star-rows CTE of ``marts.MART_CTES``.


_MEDIAN = "median(CAST(price_paid AS DOUBLE))"

MARKET_KPIS_SQL = f"""
WITH {MART_CTES}
SELECT CAST(trunc({_MEDIAN}) AS BIGINT) AS median_price, count(*) AS sales_count,
       CAST(trunc(max(price_paid)) AS BIGINT) AS max_price
FROM star
"""

MONTHLY_MEDIAN_SQL = f"""
WITH {MART_CTES}
SELECT strftime(date_of_transfer, '%Y-%m') AS month, {_MEDIAN} AS median_price
FROM star GROUP BY 1 ORDER BY 1
"""

TYPE_DISTRIBUTION_SQL = f"""
WITH {MART_CTES}
SELECT property_type, count(*) AS sales_count,
       count(*) / sum(count(*)) OVER () AS share
FROM star GROUP BY property_type ORDER BY sales_count DESC, property_type
"""

TOWN_PERFORMANCE_SQL = f"""
WITH {MART_CTES}
SELECT town_city, {_MEDIAN} AS median_price, count(price_paid) AS sales_count
FROM star WHERE town_city IS NOT NULL GROUP BY town_city
"""

TOP_TOWNS_SQL = f"""
WITH {MART_CTES},
towns AS (
  SELECT town_city, {_MEDIAN} AS median_price, count(price_paid) AS sales_count
  FROM star WHERE town_city IS NOT NULL GROUP BY town_city
)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC NULLS LAST, town_city) AS INTEGER) AS rank,
       town_city, median_price, sales_count
FROM towns ORDER BY rank LIMIT 10
"""

PREVIEW_ROWS_SQL = f"""
WITH {MART_CTES}
SELECT transaction_sk, date_of_transfer, town_city, county, property_type, price_paid
FROM star ORDER BY date_of_transfer DESC NULLS LAST, transaction_sk, price_paid NULLS FIRST
LIMIT 500
"""

COUNTY_LIST_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT DISTINCT county FROM s WHERE postcode IS NOT NULL ORDER BY county NULLS LAST
"""

MEDIAN_PRICE_QUERY_SQL = f"""
WITH {MART_CTES}
SELECT '%' AS county, CAST(2024 AS INTEGER) AS year, 'All' AS property_type,
       CAST(trunc({_MEDIAN}) AS BIGINT) AS median_price, count(*) AS sales_count
FROM star WHERE county ILIKE '%' AND date_of_transfer >= DATE '2024-01-01'
  AND date_of_transfer < DATE '2025-01-01'
"""

COUNTY_YEAR_MEDIANS_SQL = f"""
WITH {MART_CTES}
SELECT county, CAST(year(date_of_transfer) AS INTEGER) AS year, property_type,
       CAST(trunc({_MEDIAN}) AS BIGINT) AS median_price, count(*) AS sales_count
FROM star GROUP BY county, year(date_of_transfer), property_type
UNION ALL
SELECT county, CAST(year(date_of_transfer) AS INTEGER) AS year, 'All' AS property_type,
       CAST(trunc({_MEDIAN}) AS BIGINT) AS median_price, count(*) AS sales_count
FROM star GROUP BY county, year(date_of_transfer)
"""

SALES_BY_RATE_REGIME_SQL = f"""
WITH {MART_CTES},
reg AS (SELECT rate_date, rate_value_decimal,
               lead(rate_date) OVER (ORDER BY rate_date) AS period_end FROM rd)
SELECT reg.rate_date, reg.rate_value_decimal, reg.period_end,
       count(f.transaction_sk) AS sales_count, median(CAST(f.price_paid AS DOUBLE)) AS median_price
FROM reg LEFT JOIN fct f
  ON f.date_of_transfer >= reg.rate_date
 AND (reg.period_end IS NULL OR f.date_of_transfer < reg.period_end)
GROUP BY reg.rate_date, reg.rate_value_decimal, reg.period_end
"""

MONTHLY_MEDIAN_WITH_INDEX_SQL = f"""
WITH {MART_CTES},
m AS (SELECT strftime(date_of_transfer, '%Y-%m') AS month, count(*) AS sales_count,
             {_MEDIAN} AS median_price FROM star GROUP BY 1),
i AS (SELECT time, max(v4_0) AS index_value FROM price_index_obs
      WHERE dataset_id = 'cpx01' AND aggid = 'cpx01.00' GROUP BY time)
SELECT m.month, m.sales_count, m.median_price, i.index_value
FROM m LEFT JOIN i ON i.time = m.month ORDER BY m.month
"""

FILTER_ILIKE_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT transaction_sk, county, split_part(postcode, ' ', 1) AS outward_code, property_type
FROM s WHERE property_type ILIKE 'Detached'
"""

FILTER_YEAR_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT transaction_sk, date_of_transfer FROM s
WHERE date_of_transfer BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

FILTER_NOT_NULL_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT transaction_sk, postcode, date_of_transfer FROM s WHERE date_of_transfer IS NOT NULL
"""

FILTER_OPTIONAL_EQUALS_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT transaction_sk, county, is_new_build FROM s WHERE is_new_build
"""


def price_trend_by_area(star: DataFrame, min_sales: int = 5) -> DataFrame:
    """Year-on-year change of the exact median price per outward code.

    One row per (outward code, year) with sales: the year's median and sales, the
    previous year with sales for that area, its median, and the percent change when
    that is the year before and both have at least ``min_sales`` priced sales (NULL otherwise). Medians come
    from one value-count pass; the window runs over one area's years only.
    """
    rows = star.select("outward_code", F.year("date_of_transfer").alias("year"), "price_paid")
    keys = ["outward_code", "year"]
    per_year = stats.summarize_values(stats.value_counts(rows, keys, "price_paid"), keys)
    by_area = Window.partitionBy("outward_code").orderBy("year")
    prev = {c: F.lag(c).over(by_area) for c in ("year", "median", "valued")}
    out = per_year.select(
        "outward_code", F.col("year").cast("int").alias("year"),
        F.col("median").alias("median_price"), F.col("valued").alias("sales_count"),
        prev["year"].cast("int").alias("previous_year"),
        prev["median"].alias("previous_median_price"),
        prev["valued"].alias("_prev_valued"))
    enough = ((F.col("sales_count") >= min_sales) & (F.col("_prev_valued") >= min_sales)
              & (F.col("previous_year") == F.col("year") - 1))
    change = F.lit(100.0) * (F.col("median_price") / F.col("previous_median_price") - F.lit(1.0))
    return out.select("outward_code", "year", "median_price", "sales_count", "previous_year",
                      "previous_median_price", F.when(enough, change).alias("change_percent"))


PRICE_TREND_BY_AREA_SQL = f"""
WITH {MART_CTES},
y AS (
  SELECT outward_code, CAST(year(date_of_transfer) AS INTEGER) AS year, {_MEDIAN} AS median_price,
         count(price_paid) AS sales_count
  FROM star GROUP BY outward_code, year(date_of_transfer)
),
l AS (
  SELECT *, lag(year) OVER w AS previous_year, lag(median_price) OVER w AS previous_median_price,
         lag(sales_count) OVER w AS prev_count
  FROM y WINDOW w AS (PARTITION BY outward_code ORDER BY year)
)
SELECT outward_code, year, median_price, sales_count, previous_year, previous_median_price,
       CASE WHEN sales_count >= 5 AND prev_count >= 5 AND previous_year = year - 1
            THEN 100.0 * (median_price / previous_median_price - 1.0) END AS change_percent
FROM l
"""
