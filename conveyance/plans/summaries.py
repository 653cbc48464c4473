"""Stored monthly price summaries, from which medians of any range of months are answered.

A summary is a mergeable quantile sketch of an area's prices in one month, with their number.
Questions read these few rows and never the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranks read from merged sketches of this size are off by about 0.3% of the prices; up to about
# this many prices are kept whole and give exact answers.
SKETCH_SIZE = 1024
AREA = ("level", "county", "district")


def monthly_summaries(staged: DataFrame) -> DataFrame:
    """``prices`` (a sketch) and ``sales`` for each district, county and the country in each month.

    Takes staged sales; those without a date or a price are left out. ``month`` is the first day.
    Counties and the country merge the sketches of their districts, so sales are read once.
    """
    districts = (staged.where("date_of_transfer is not null and price_paid is not null")
                 .groupBy("county", "district", F.trunc("date_of_transfer", "month").alias("month"))
                 .agg(F.kll_sketch_agg_bigint(F.col("price_paid").cast("long"), SKETCH_SIZE).alias("prices"), F.count("*").alias("sales")))
    none = F.lit(None).cast("string")
    levels = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), county.alias("county"), district.alias("district")) for level, county, district in (
        ("district", F.col("county"), F.col("district")), ("county", F.col("county"), none), ("country", none, none)))))
    return _merged(districts.select(levels.alias("area"), "month", "prices", "sales").select("area.*", "month", "prices", "sales"), *AREA, "month")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.kll_merge_agg_bigint("prices", SKETCH_SIZE).alias("prices"), F.sum("sales").alias("sales"))


def _medians(merged: DataFrame, *keys: str) -> DataFrame:
    median = F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)).cast("double")
    return merged.select(*keys, median.alias("approx_median"), F.col("sales").alias("sales_count"))


def period_medians(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Median price and number of sales of every area from ``first_month`` to ``last_month`` (``yyyy-MM``)."""
    asked = summaries.where(F.col("month").between(F.lit(f"{first_month}-01").cast("date"), F.lit(f"{last_month}-01").cast("date")))
    return _medians(_merged(asked, *AREA), *AREA)


def rolling_medians(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The same for every month and the ``months`` that end with it, up to the latest month with sales."""
    last = summaries.agg(F.max("month")).scalar()
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k)))
    spread = summaries.select(*AREA, ends.alias("end"), "prices", "sales").where(F.col("end") <= last)
    found = _medians(_merged(spread, *AREA, "end"), *AREA, "end")
    return found.select(*AREA, F.date_format("end", "yyyy-MM").alias("month"), "approx_median", "sales_count")
