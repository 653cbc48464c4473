"""Rate-adjusted price estimates from recent comparable sales.

A segment is (outward code, property type label, new-build flag). Its base is the
mean price of its 50 most recent sales, adjusted by how far the bank rate moved
since they sold: ``base * (1 - 2.5 * (current_rate - past_rate))``.

All segments are valued in one job: a per-segment top-50 (``row_number`` with a
rank filter, which Spark plans as a ``WindowGroupLimit`` that trims each task to 50
rows per segment before the shuffle, so even the hottest segment moves little),
one aggregation, then an equi-join of the whole request table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.functions import codes, numfmt, text
from conveyance.operators.marts import MART_CTES

COMPARABLES_PER_SEGMENT = 50
RATE_SENSITIVITY = 2.5
DEFAULT_PAST_RATE = 0.05
SEGMENT = ("outward_code", "property_type", "is_new_build")


def _recency_order():
    return [F.desc_nulls_last("date_of_transfer"), F.asc("transaction_sk"),
            F.asc_nulls_first("price_paid")]


def _mean_as_double(c: str):
    """Mean of non-NULL values: exact decimal sum, then one double division."""
    return F.sum(c).cast("double") / F.count(c)


def current_rate(staged_rates: DataFrame) -> DataFrame:
    """The newest rate date and its value (largest if the date has several).

    No row when there are no rates.
    """
    newest = staged_rates.agg(F.max(F.struct("rate_date", "rate_value_decimal")).alias("r"))
    return newest.where(F.col("r").isNotNull()).select("r.rate_date", "r.rate_value_decimal")


def recent_comparables(star: DataFrame, outward_code: str, property_type: str,
                       is_new_build: bool, n: int = COMPARABLES_PER_SEGMENT) -> DataFrame:
    """The ``n`` latest sales of one segment; rank 1 is the latest.

    The outward code and type compare ignoring case; the type may be a code or a
    label. A NULL new-build flag matches neither value.
    """
    label = codes.requested_type_label_py(property_type)
    rows = star.where(
        (F.upper("outward_code") == F.lit(outward_code.strip().upper()))
        & (F.upper("property_type") == F.lit((label or property_type).upper()))
        & (F.col("is_new_build") == F.lit(is_new_build)))
    top = rows.orderBy(*_recency_order()).limit(n)
    # The window ranks the n kept rows only.
    rank = F.row_number().over(Window.orderBy(*_recency_order()))
    return top.select(rank.cast("int").alias("rank"), "transaction_sk", "date_of_transfer",
                      "price_paid", "boe_rate_at_sale_decimal")


def comparable_averages(comparables: DataFrame) -> DataFrame:
    """Count, mean price and mean rate at sale of a set of comparables (one row)."""
    return comparables.agg(
        F.count(F.lit(1)).alias("comparables"),
        _mean_as_double("price_paid").alias("avg_recent_price"),
        _mean_as_double("boe_rate_at_sale_decimal").alias("avg_past_boe_rate"),
    )


def segment_comparable_bases(star: DataFrame, n: int = COMPARABLES_PER_SEGMENT) -> DataFrame:
    """Base price and past rate of every segment from its ``n`` latest sales."""
    w = Window.partitionBy(*SEGMENT).orderBy(*_recency_order())
    latest = star.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return latest.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("comparables"),
        _mean_as_double("price_paid").alias("avg_price"),
        _mean_as_double("boe_rate_at_sale_decimal").alias("avg_rate"),
    )


def estimate_prices(requests: DataFrame, bases: DataFrame, current: DataFrame) -> DataFrame:
    """Value every request from its segment's base and the rate change since.

    Requests are normalised (postcode sector upper-cased, type code or label to its
    label) and left-joined to the segment bases, so each request gives one row.
    Status is 'invalid' for a blank postcode, an unknown type or a NULL flag,
    'no_data' when the segment has no priced sales, else 'ok'; estimate columns are
    NULL unless 'ok'. The current rate is a scalar subquery, not a join.
    """
    req = requests.select(
        "request_id",
        text.postcode_sector("postcode").alias("postcode_sector"),
        codes.requested_type_label("property_type").alias("property_type"),
        "is_new_build",
    )
    b = bases.select(F.col("outward_code").alias("_oc"), F.col("property_type").alias("_pt"),
                     F.col("is_new_build").alias("_nb"), "avg_price", "avg_rate")
    joined = req.join(
        b, (req["postcode_sector"] == b["_oc"]) & (req["property_type"] == b["_pt"])
        & (req["is_new_build"] == b["_nb"]), "left")
    now = current.select(F.col("rate_value_decimal").cast("double")).scalar()
    past = F.coalesce(F.nullif(F.col("avg_rate"), F.lit(0.0)), F.lit(DEFAULT_PAST_RATE))
    factor = F.lit(1.0) - F.lit(RATE_SENSITIVITY) * (now - past)
    base = F.col("avg_price")
    status = (F.when((F.col("postcode_sector") == F.lit("")) | F.col("property_type").isNull()
                     | F.col("is_new_build").isNull(), F.lit("invalid"))
              .when(base.isNull() | (base == F.lit(0.0)), F.lit("no_data"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == F.lit("ok")
    return joined.withColumn("status", status).select(
        "request_id", "postcode_sector", "property_type", "is_new_build",
        F.when(ok, base.cast("long")).alias("base_recent_average"),
        F.when(ok, numfmt.one_decimal_percent_text(F.lit(100.0) * (factor - F.lit(1.0))))
         .alias("rate_adjustment_factor"),
        F.when(ok, (base * factor).cast("long")).alias("estimated_value_gbp"),
        "status",
    )


def busiest_segment(star: DataFrame) -> DataFrame:
    """The segment with the most sales (ties by outward code, type, flag): a
    representative default segment for single-segment reports."""
    return (star.where(F.col("is_new_build").isNotNull())
            .groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("sales"))
            .orderBy(F.desc("sales"), *[F.asc(c) for c in SEGMENT]).limit(1))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB)

_SEGMENT_CTES = f"""
{MART_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY outward_code, property_type, is_new_build
      ORDER BY date_of_transfer DESC NULLS LAST, transaction_sk, price_paid NULLS FIRST) AS rn
  FROM star
),
bases AS (
  SELECT outward_code, property_type, is_new_build, count(*) AS comparables,
         CAST(sum(price_paid) AS DOUBLE) / count(price_paid) AS avg_price,
         CAST(sum(boe_rate_at_sale_decimal) AS DOUBLE) / count(boe_rate_at_sale_decimal) AS avg_rate
  FROM ranked WHERE rn <= 50 GROUP BY outward_code, property_type, is_new_build
),
busiest AS (
  SELECT outward_code, property_type, is_new_build FROM star WHERE is_new_build IS NOT NULL
  GROUP BY outward_code, property_type, is_new_build
  ORDER BY count(*) DESC, outward_code, property_type, is_new_build LIMIT 1
),
cur AS (SELECT rate_date, rate_value_decimal FROM rd ORDER BY rate_date DESC LIMIT 1)
"""

SEGMENT_COMPARABLE_BASES_SQL = f"WITH {_SEGMENT_CTES} SELECT * FROM bases"

CURRENT_RATE_SQL = f"WITH {_SEGMENT_CTES} SELECT * FROM cur"

RECENT_COMPARABLES_SQL = f"""
WITH {_SEGMENT_CTES}
SELECT CAST(r.rn AS INTEGER) AS rank, r.transaction_sk, r.date_of_transfer, r.price_paid,
       r.boe_rate_at_sale_decimal
FROM ranked r JOIN busiest b USING (outward_code, property_type, is_new_build)
WHERE r.rn <= 50 ORDER BY rank
"""

COMPARABLE_AVERAGES_SQL = f"""
WITH {_SEGMENT_CTES}
SELECT count(*) AS comparables,
       CAST(sum(r.price_paid) AS DOUBLE) / count(r.price_paid) AS avg_recent_price,
       CAST(sum(r.boe_rate_at_sale_decimal) AS DOUBLE) / count(r.boe_rate_at_sale_decimal)
         AS avg_past_boe_rate
FROM ranked r JOIN busiest b USING (outward_code, property_type, is_new_build)
WHERE r.rn <= 50
"""

ESTIMATE_PRICES_SQL = f"""
WITH {_SEGMENT_CTES},
req AS (
  SELECT request_id, upper(coalesce(regexp_extract(postcode, '\\S+', 0), '')) AS postcode_sector,
         CASE upper(trim(property_type))
           WHEN 'D' THEN 'Detached' WHEN 'DETACHED' THEN 'Detached'
           WHEN 'S' THEN 'Semi-Detached' WHEN 'SEMI-DETACHED' THEN 'Semi-Detached'
           WHEN 'T' THEN 'Terraced' WHEN 'TERRACED' THEN 'Terraced'
           WHEN 'F' THEN 'Flat/Maisonette' WHEN 'FLAT/MAISONETTE' THEN 'Flat/Maisonette'
           WHEN 'O' THEN 'Other' WHEN 'OTHER' THEN 'Other' END AS property_type,
         is_new_build
  FROM valuation_requests
),
j AS (
  SELECT req.*, b.avg_price AS base,
         1.0 - 2.5 * ((SELECT CAST(rate_value_decimal AS DOUBLE) FROM cur)
                      - coalesce(nullif(b.avg_rate, 0.0), 0.05)) AS factor,
         CASE WHEN req.postcode_sector = '' OR req.property_type IS NULL
                   OR req.is_new_build IS NULL THEN 'invalid'
              WHEN b.avg_price IS NULL OR b.avg_price = 0 THEN 'no_data' ELSE 'ok' END AS status
  FROM req LEFT JOIN bases b ON req.postcode_sector = b.outward_code
       AND req.property_type = b.property_type AND req.is_new_build = b.is_new_build
)
SELECT request_id, postcode_sector, property_type, is_new_build,
       CASE WHEN status = 'ok' THEN CAST(trunc(base) AS BIGINT) END AS base_recent_average,
       CASE WHEN status = 'ok' THEN format('{{:.1f}}%', 100.0 * (factor - 1.0)) END
         AS rate_adjustment_factor,
       CASE WHEN status = 'ok' THEN CAST(trunc(base * factor) AS BIGINT) END AS estimated_value_gbp,
       status
FROM j
"""
