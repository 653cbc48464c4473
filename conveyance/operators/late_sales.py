"""How many sales of recent months are still to be registered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conveyance.operators import staging
from conveyance.operators.updates import file_order


def _month_number(month: Column) -> Column:
    """A date's months since year 0, so that months can be subtracted."""
    return F.year(month) * 12 + F.month(month)


def first_reports(updates: DataFrame) -> DataFrame:
    """The sales of each ``county`` and ``month`` by the months between sale and change file (``delay``).

    ``age`` is what ``delay`` can have reached by the latest file. A sale counts once, where it was
    first added. Sales from before the first file are left out, as their early reports were not seen,
    and so are those dated after their file.
    """
    in_file = _month_number(F.try_to_date(F.concat(file_order(), F.lit("-01")), "yyyy-MM-dd"))
    first, last = (updates.agg(bound(in_file)).scalar() for bound in (F.min, F.max))
    added = (staging.stage_sales(updates.where("record_status = 'A'"), keep={"source_file": "source_file"})
             .where(F.col("date_of_transfer").isNotNull()))
    earliest = F.min(F.struct(in_file.alias("file"), F.col("date_of_transfer").alias("date"), F.col("county").isNull().alias("unknown"), "county"))
    sales = added.where(in_file.isNotNull()).groupBy("original_transaction_id").agg(earliest.alias("sale")).select("sale.*")
    sold = _month_number(F.col("date"))
    return (sales.where((sold >= first) & (sold <= F.col("file")))
            .groupBy("county", F.date_format("date", "yyyy-MM").alias("month"), (F.col("file") - sold).alias("delay"), (last - sold).alias("age"))
            .agg(F.count("*").alias("sales")))


def still_to_come(reports: DataFrame) -> DataFrame:
    """For each ``age`` in months, the ``factor`` by which a month's sales still grow.

    From one delay to the next, sales grow as they did over all months old enough to show it. Each
    month adds its sales where they begin and stop to count; running totals over the delays give
    the sums, so the work grows with the number of months, not of their pairs.
    """
    cells = reports.groupBy("age", "delay").agg(F.sum("sales").alias("sales"))

    def event(delay: Column, before: Column, until: Column) -> Column:
        return F.struct(delay.alias("delay"), before.alias("before"), until.alias("until"))

    none = F.lit(0).cast("long")
    events = cells.select(F.explode(F.array(
        event(F.greatest("delay", F.lit(1)), none, F.col("sales")), event(F.col("delay") + 1, F.col("sales"), none),
        event(F.col("age") + 1, -F.col("sales"), -F.col("sales")))).alias("event")).select("event.*")
    # One row for each delay, so at most as many as there are months.
    steps = events.groupBy("delay").agg(F.sum("before").alias("before"), F.sum("until").alias("until"))
    so_far = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    before, until = F.sum("before").over(so_far), F.sum("until").over(so_far)
    growth = steps.select("delay", F.when(before > 0, until / before).otherwise(1.0).alias("growth"))
    ages = cells.select("age").distinct().select(F.col("age").alias("delay"), F.lit(1.0).alias("growth"), F.lit(True).alias("asked"))
    later = Window.orderBy("delay").rangeBetween(1, Window.unboundedFollowing)
    every = growth.withColumn("asked", F.lit(False)).unionByName(ages)
    return (every.withColumn("factor", F.coalesce(F.product("growth").over(later), F.lit(1.0)))
            .where("asked").select(F.col("delay").alias("age"), "factor"))


def expected_sales(updates: DataFrame) -> DataFrame:
    """Sales ``reported`` so far for each county and month, and how many are ``expected`` in the end.

    Takes the lines of all monthly change files. Repeated lines change nothing; without any added
    sale the result is empty.
    """
    reports = first_reports(updates)
    months = reports.groupBy("county", "month", "age").agg(F.sum("sales").alias("reported"))
    return months.join(still_to_come(reports), "age").select(
        "county", "month", "reported", (F.col("reported") * F.col("factor")).alias("expected"))


# Expected rows in DuckDB SQL.
EXPECTED_SALES_SQL = r"""
WITH lines AS (
  SELECT *, 12 * regexp_extract(source_file, '(\d{4})-(\d{2})', 1)::INT + regexp_extract(source_file, '(\d{4})-(\d{2})', 2)::INT AS f
  FROM transfer_updates
),
dated AS (
  SELECT transaction_id, f, nullif(trim(county), '') AS county,
         CASE WHEN regexp_full_match(date_of_transfer, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2})?') THEN try_cast(left(date_of_transfer, 10) AS DATE) END AS d
  FROM lines WHERE record_status = 'A'
),
sales AS (
  SELECT county, f, d, 12 * year(d) + month(d) AS s FROM dated WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY f, d, county NULLS LAST) = 1
),
counted AS (
  SELECT county, strftime(d, '%Y-%m') AS month, f - s AS delay, (SELECT max(f) FROM lines) - s AS age
  FROM sales WHERE f >= s AND s >= (SELECT min(f) FROM lines)
),
growth AS (
  SELECT d, coalesce(count(*) FILTER (delay <= d) / nullif(count(*) FILTER (delay <= d - 1), 0), 1) AS g
  FROM (SELECT unnest(range(1, (SELECT max(f) - min(f) + 1 FROM lines))) AS d) JOIN counted ON age >= d GROUP BY d
)
SELECT county, month, count(*) AS reported,
       count(*) * coalesce((SELECT product(g) FROM growth WHERE d > age), 1) AS expected
FROM counted GROUP BY county, month, age
"""
