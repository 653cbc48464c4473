"""Published county and year medians, brought up to date when change files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions import stats
from conveyance.operators import staging, updates
from conveyance.plans import sales_table
from conveyance.sources import lake

KEYS = ["county", "year"]


COUNTS = "_counts"


def _priced_counts(changes: DataFrame) -> DataFrame:
    """The sum of ``change`` for each county, year and price; sales without a date are left out."""
    staged = staging.stage_sales(changes, keep={"change": "change"}).where("date_of_transfer is not null")
    return (staged.groupBy("county", F.year("date_of_transfer").alias("year"), F.col("price_paid").cast("double").alias("_v"))
            .agg(F.sum("change").alias("_n")))


def _figures(counts: DataFrame) -> DataFrame:
    found = stats.summarize_values(counts, KEYS)
    return found.select(*KEYS, F.col("rows").alias("sales_after"), F.col("median").alias("median_after"))


def _revision(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both figures of every group that has sales before or after."""
    return (before.unionByName(after, allowMissingColumns=True).groupBy(*KEYS).agg(
        F.coalesce(F.max("sales_before"), F.lit(0)).alias("sales_before"),
        F.coalesce(F.max("sales_after"), F.lit(0)).alias("sales_after"),
        F.max("median_before").alias("median_before"), F.max("median_after").alias("median_after")))


def follow_sales(spark: SparkSession, root: str, table: str) -> None:
    """Bring the medians under ``root`` up to date with the bucketed sales table ``table``.

    The number of sales at each price is stored for every county and year. The first run counts
    all sales; later ones read the table's feed, add what came and take away what went. A run
    that finds the medians up to date changes nothing; after a stop the next one goes on.
    """
    def covered(path: str) -> int | None:
        label = lake.published_label(spark, path)
        return None if label is None else int(label.removeprefix("batch="))

    last, counts = sales_table.read_manifest(spark, table).batch, f"{root}/{COUNTS}"
    if covered(counts) is None:
        lake.publish_table(_priced_counts(sales_table.read_table(spark, table).withColumn("change", F.lit(1))), counts, f"batch={last}")
    elif covered(counts) < last:
        changed = _priced_counts(sales_table.read_feed(spark, table, covered(counts)))
        both = lake.read_published(spark, counts).unionByName(changed)
        lake.publish_table(both.groupBy(*KEYS, "_v").agg(F.sum("_n").alias("_n")).where("_n > 0"), counts, f"batch={last}")
    if covered(root) is None:
        first = _figures(lake.read_published(spark, counts)).withColumns(
            {"sales_before": F.lit(0).cast("long"), "median_before": F.lit(None).cast("double")})
        lake.publish_table(first, root, f"batch={last}")
    elif covered(root) < last:
        before = lake.read_published(spark, root).where("sales_after > 0").select(
            *KEYS, F.col("sales_after").alias("sales_before"), F.col("median_after").alias("median_before"))
        lake.publish_table(_revision(before, _figures(lake.read_published(spark, counts))), root, f"batch={last}")


def revise_medians(spark: SparkSession, root: str, start: DataFrame, changes: DataFrame) -> DataFrame:
    """Publish the medians after all change files in place of those published before, and return both.

    ``start`` is the sales table before any change and ``changes`` holds the lines of all change
    files so far. Both go into a bucketed sales table below ``root``; files that are in it already
    change nothing.
    """
    table = f"{root}/_sales"
    sales_table.create(spark, table, start)
    follow_sales(spark, root, table)
    new = changes.where(~F.col("source_file").isin(sales_table.merged_files(spark, table)))
    if not new.isEmpty():
        sales_table.merge_changes(spark, table, new, sales_table.read_manifest(spark, table).batch + 1)
        follow_sales(spark, root, table)
    return lake.read_published(spark, root).select(*KEYS, "sales_before", "sales_after", "median_before", "median_after")


# Expected rows in DuckDB SQL, for a first revision.
REVISED_MEDIANS_SQL = f"""
WITH start_rows AS ({updates.CURRENT_SALES_SQL}),
revised_rows AS ({updates.APPLY_MONTHLY_UPDATES_SQL}),
figures AS (
  SELECT county, year(date_of_transfer) AS year, CAST(price_paid AS DOUBLE) AS price, FALSE AS revised
  FROM ({staging.STAGED_SALES_SQL.replace("transfer_records", "start_rows")}) WHERE date_of_transfer IS NOT NULL
  UNION ALL
  SELECT county, year(date_of_transfer), CAST(price_paid AS DOUBLE), TRUE
  FROM ({staging.STAGED_SALES_SQL.replace("transfer_records", "revised_rows")}) WHERE date_of_transfer IS NOT NULL
)
SELECT county, CAST(year AS INTEGER) AS year, count(*) FILTER (NOT revised) AS sales_before,
       count(*) FILTER (revised) AS sales_after, median(price) FILTER (NOT revised) AS median_before,
       median(price) FILTER (revised) AS median_after
FROM figures GROUP BY county, year
"""
