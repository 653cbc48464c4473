"""How far estimates from comparable sales lie from the prices that later sales fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.functions import stats, text
from conveyance.operators import temporal
from conveyance.operators.valuation import COMPARABLES_PER_SEGMENT, DEFAULT_PAST_RATE, RATE_SENSITIVITY, SEGMENT

# Relative width of the buckets in which the median errors are sought: so few that a task counts
# them in little memory, whatever its number of sales.
ERROR_BUCKET_WIDTH = 0.02


def segment_sales(staged: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Dated sales that belong to a segment, with the bank rate at their date."""
    sales = staged.where("date_of_transfer is not null and postcode is not null and is_new_build is not null "
                         "and property_type <> 'Unknown'").select(
        text.outward_code("postcode").alias("outward_code"), "property_type", "is_new_build",
        "date_of_transfer", "transaction_sk", "price_paid")
    return temporal.asof_by_day(sales, "date_of_transfer", staged_rates, "rate_date", "rate_value_decimal",
                                out_value="rate").drop("rate_date")


def bases_by_day(sales: DataFrame, n: int = COMPARABLES_PER_SEGMENT) -> DataFrame:
    """For each segment and day with sales, the mean price and rate of its ``n`` latest earlier sales.

    Sales of one day rank by key, then price. No more than the first ``n`` of a day can ever
    count, so only these reach the window over a segment: its size is bounded by the number
    of days, however many sales a segment has. The sales are dealt out by day before they are
    ranked: Spark would otherwise sort each part of the input whole to cut it to ``n`` a day.
    """
    day = [*SEGMENT, "date_of_transfer"]
    within_day = Window.partitionBy(*day).orderBy("transaction_sk", F.asc_nulls_last("price_paid"))
    recent = sales.repartition(*day).withColumn("place", F.row_number().over(within_day)).where(F.col("place") <= n)
    in_time = Window.partitionBy(*SEGMENT).orderBy("date_of_transfer", F.desc("place"))
    earlier = in_time.rowsBetween(-n, -1)

    def mean(c: str):
        return F.try_divide(F.sum(c).over(earlier).cast("double"), F.count(c).over(earlier))

    return (recent.select(*day, mean("price_paid").alias("base"), mean("rate").alias("past"),
                          F.lag("date_of_transfer").over(in_time).alias("day_before"))
            .where(~F.col("day_before").eqNullSafe(F.col("date_of_transfer"))).drop("day_before"))


def rate_sensitivity_backtest(staged: DataFrame, staged_rates: DataFrame, n: int = COMPARABLES_PER_SEGMENT) -> DataFrame:
    """Median percentage errors of the estimates, per sale year and property type.

    Every priced sale is estimated from its segment's earlier sales, with and without the
    adjustment for the change in bank rate. ``estimated`` counts the sales that had priced
    comparables and a rate; the medians are exact and run over these.
    """
    sales = segment_sales(staged, staged_rates)
    tested = sales.where("price_paid > 0").join(bases_by_day(sales, n), [*SEGMENT, "date_of_transfer"])
    past = F.coalesce(F.nullif(F.col("past"), F.lit(0.0)), F.lit(DEFAULT_PAST_RATE))
    base = F.when(F.col("rate").isNotNull(), F.nullif(F.col("base"), F.lit(0.0)))
    factor = 1 - RATE_SENSITIVITY * (F.col("rate").cast("double") - past)

    def error(estimate):
        return 100 * (estimate / F.col("price_paid").cast("double") - 1)

    measures = {"median_error": error(base * factor), "median_abs_error": F.abs(error(base * factor)),
                "unadjusted_median_abs_error": F.abs(error(base))}
    errors = tested.select(F.year("date_of_transfer").alias("year"), "property_type", F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()))))
    keys = ["measure", "year", "property_type"]
    found = stats.summarize_values(stats.single_values(errors, keys, "value"), keys, ERROR_BUCKET_WIDTH, few_groups=True)
    return found.groupBy("year", "property_type").agg(
        F.max("rows").alias("tested"), F.max("valued").alias("estimated"),
        *(F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name) for name in measures))
