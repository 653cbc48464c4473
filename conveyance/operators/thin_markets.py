"""Price estimates for segments with few sales, which borrow from the wider market.

Sales of a property type and new-build flag form three pools: the country, the postcode area
and the outward code. The estimate starts from the widest and each narrower pool pulls it
towards its own mean, the more the more sales it has. A segment with many sales is valued by
these almost alone, one without any by its area.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conveyance.functions import codes, text
from conveyance.operators.backtest import segment_sales
from conveyance.operators.marts import MART_CTES
from conveyance.operators.valuation import COMPARABLES_PER_SEGMENT, DEFAULT_PAST_RATE, RATE_SENSITIVITY

POOLS = ("country", "area", "outward")
# As many sales as the wider pool's mean counts for.
BORROWED_SALES = 10


def _places(outward_code: Column) -> list[Column]:
    """The place of an outward code in each pool; null where it has none."""
    return [F.lit("all"), F.nullif(F.regexp_extract(outward_code, "^[A-Z]+", 0), F.lit("")), outward_code]


def pooled_sales(staged: DataFrame, staged_rates: DataFrame, n: int = COMPARABLES_PER_SEGMENT) -> DataFrame:
    """Sums and numbers of prices and rates over the ``n`` latest sales of every pool.

    The rank filter trims each task to ``n`` rows a pool before the shuffle.
    """
    sales = segment_sales(staged, staged_rates)
    pools = F.explode(F.array(*(F.struct(F.lit(name).alias("pool"), place.alias("place"))
                                for name, place in zip(POOLS, _places(F.col("outward_code"))))))
    keys = ["pool", "place", "property_type", "is_new_build"]
    latest = Window.partitionBy(*keys).orderBy(F.desc("date_of_transfer"), "transaction_sk", F.asc_nulls_last("price_paid"))
    return (sales.select("*", pools.alias("_p")).select("*", "_p.*").where("place is not null")
            .withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= n)
            .groupBy(*keys).agg(F.count("*").alias("sales"), F.sum("price_paid").cast("double").alias("price_sum"), F.count("price_paid").alias("prices"),
                                F.sum("rate").cast("double").alias("rate_sum"), F.count("rate").alias("rates")))


def _drawn_in(wider: Column, pool: str, total: str, number: str) -> Column:
    own, n = F.coalesce(F.col(f"{pool}.{total}"), F.lit(0.0)), F.coalesce(F.col(f"{pool}.{number}"), F.lit(0))
    return F.when(wider.isNull(), F.try_divide(own, n)).otherwise((own + BORROWED_SALES * wider) / (n + BORROWED_SALES))


def value_thin_markets(requests: DataFrame, pools: DataFrame, current: DataFrame) -> DataFrame:
    """Value every request, with ``comparables``, the sales of its own segment that count.

    ``pools`` comes from :func:`pooled_sales` and ``current`` holds the bank rate in force.
    ``status`` is 'invalid' for a blank postcode, an unknown type or no flag, 'no_data' if no
    pool has a price, else 'ok'; the other columns are null unless it is 'ok'.
    """
    sector = text.postcode_sector("postcode")
    asked = requests.select("request_id", sector.alias("sector"), codes.requested_type_label("property_type").alias("property_type"), "is_new_build",
                            *(place.alias(f"{name}_place") for name, place in zip(POOLS, _places(sector))))
    for name in POOLS:
        pool = pools.where(F.col("pool") == name).select(
            F.col("place").alias(f"{name}_place"), "property_type", "is_new_build",
            F.struct("sales", "price_sum", "prices", "rate_sum", "rates").alias(name))
        asked = asked.join(pool, [f"{name}_place", "property_type", "is_new_build"], "left")
    none = F.lit(None).cast("double")
    base = reduce(lambda wider, pool: _drawn_in(wider, pool, "price_sum", "prices"), POOLS, none)
    past = reduce(lambda wider, pool: _drawn_in(wider, pool, "rate_sum", "rates"), POOLS, none)
    now = current.select(F.col("rate_value_decimal").cast("double")).scalar()
    status = (F.when((F.col("sector") == "") | F.col("sector").isNull() | F.col("property_type").isNull() | F.col("is_new_build").isNull(), "invalid")
              .when(F.col("base").isNull() | (F.col("base") == 0), "no_data").otherwise("ok"))
    valued = asked.select("*", base.alias("base"), F.coalesce(F.nullif(past, F.lit(0.0)), F.lit(DEFAULT_PAST_RATE)).alias("past")).withColumn("status", status)
    ok = F.col("status") == "ok"
    return valued.select("request_id", F.when(ok, F.coalesce("outward.sales", F.lit(0))).alias("comparables"), F.when(ok, F.col("base")).alias("base"),
                         F.when(ok, F.col("base") * (1 - RATE_SENSITIVITY * (now - F.col("past")))).alias("estimate"), "status")


# Expected rows in DuckDB SQL.
_KEYED = " AND ".join(f"p{{0}}.{c} = req.{c}" for c in ("property_type", "is_new_build"))


def _drawn_in_sql(wider: str, pool: int, total: str, number: str) -> str:
    own, n = f"coalesce(p{pool}.{total}, 0)", f"coalesce(p{pool}.{number}, 0)"
    return f"CASE WHEN {wider} IS NULL THEN {own} / nullif({n}, 0) ELSE ({own} + 10 * {wider}) / ({n} + 10) END"


VALUE_THIN_MARKETS_SQL = f"""
WITH {MART_CTES},
sales AS (
  SELECT split_part(s.postcode, ' ', 1) AS outward_code, s.property_type, s.is_new_build, s.date_of_transfer,
         s.transaction_sk, s.price_paid, rd.rate_value_decimal AS rate
  FROM s ASOF LEFT JOIN rd ON s.date_of_transfer >= rd.rate_date
  WHERE s.date_of_transfer IS NOT NULL AND s.postcode IS NOT NULL AND s.is_new_build IS NOT NULL AND s.property_type <> 'Unknown'
),
placed AS (
  SELECT 1 AS pool, 'all' AS place, * FROM sales
  UNION ALL SELECT 2, regexp_extract(outward_code, '^[A-Z]+'), * FROM sales WHERE regexp_extract(outward_code, '^[A-Z]+') <> ''
  UNION ALL SELECT 3, outward_code, * FROM sales
),
latest AS (
  SELECT * FROM placed
  QUALIFY row_number() OVER (PARTITION BY pool, place, property_type, is_new_build
      ORDER BY date_of_transfer DESC, transaction_sk, price_paid NULLS LAST) <= 50
),
pools AS (
  SELECT pool, place, property_type, is_new_build, count(*) AS sales, CAST(sum(price_paid) AS DOUBLE) AS price_sum,
         count(price_paid) AS prices, CAST(sum(rate) AS DOUBLE) AS rate_sum, count(rate) AS rates
  FROM latest GROUP BY ALL
),
req AS (
  SELECT request_id, upper(coalesce(regexp_extract(postcode, '\\S+', 0), '')) AS sector,
         CASE upper(trim(property_type))
           WHEN 'D' THEN 'Detached' WHEN 'DETACHED' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached' WHEN 'SEMI-DETACHED' THEN 'Semi-Detached'
           WHEN 'T' THEN 'Terraced' WHEN 'TERRACED' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'FLAT/MAISONETTE' THEN 'Flat/Maisonette'
           WHEN 'O' THEN 'Other' WHEN 'OTHER' THEN 'Other' END AS property_type,
         is_new_build
  FROM valuation_requests
),
first_pool AS (
  SELECT req.*, p1.price_sum / nullif(p1.prices, 0) AS base1, p1.rate_sum / nullif(p1.rates, 0) AS past1
  FROM req LEFT JOIN pools p1 ON p1.pool = 1 AND {_KEYED.format(1)}
),
second_pool AS (
  SELECT req.*, {_drawn_in_sql("base1", 2, "price_sum", "prices")} AS base2, {_drawn_in_sql("past1", 2, "rate_sum", "rates")} AS past2
  FROM first_pool req LEFT JOIN pools p2 ON p2.pool = 2 AND p2.place = regexp_extract(req.sector, '^[A-Z]+') AND {_KEYED.format(2)}
),
third_pool AS (
  SELECT req.*, coalesce(p3.sales, 0) AS comparables, {_drawn_in_sql("base2", 3, "price_sum", "prices")} AS base,
         coalesce(nullif({_drawn_in_sql("past2", 3, "rate_sum", "rates")}, 0), 0.05) AS past
  FROM second_pool req LEFT JOIN pools p3 ON p3.pool = 3 AND p3.place = req.sector AND {_KEYED.format(3)}
),
valued AS (
  SELECT *, CASE WHEN sector = '' OR property_type IS NULL OR is_new_build IS NULL THEN 'invalid'
                 WHEN base IS NULL OR base = 0 THEN 'no_data' ELSE 'ok' END AS status,
         base * (1 - 2.5 * ((SELECT CAST(rate_value_decimal AS DOUBLE) FROM rd ORDER BY rate_date DESC LIMIT 1) - past)) AS estimate
  FROM third_pool
)
SELECT request_id, CASE WHEN status = 'ok' THEN comparables END AS comparables, CASE WHEN status = 'ok' THEN base END AS base,
       CASE WHEN status = 'ok' THEN estimate END AS estimate, status
FROM valued
"""
