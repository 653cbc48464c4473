"""Sales that a yearly file delivers although an earlier file already did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.sources.tables import SALES_SOURCE_COLUMNS


def reissued_sales(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Each transaction id and file year of which an earlier year's file has the id too.

    ``lines`` have ``source_file`` (``pp-<year>.csv``; others are left out). ``first_year`` and
    ``previous_year`` name the earlier files, ``lines`` counts the id's lines in this one, and
    ``changed`` tells whether any of these differs from all of its lines in the previous one.
    With ``year`` only the rows of that newly loaded year are computed: later files are not
    read and the ids of the year pick out the earlier lines.
    """
    line = F.md5(F.to_json(F.struct(*SALES_SOURCE_COLUMNS)))
    file_year = F.regexp_extract("source_file", r"^pp-(\d{4})\.csv$", 1).try_cast("int")
    dated = lines.select("transaction_id", file_year.alias("year"), line.alias("line")).where("year is not null")
    if year is not None:
        dated = dated.where(F.col("year") <= year)
        dated = dated.join(dated.where(F.col("year") == year).select("transaction_id").distinct(), "transaction_id", "left_semi")
    per_line = dated.groupBy("transaction_id", "year", "line").agg(F.count("*").alias("n"))
    # A window holds one row for each file that has the id.
    by_year = Window.partitionBy("transaction_id").orderBy("year")
    repeated = (per_line.groupBy("transaction_id", "year").agg(F.sum("n").alias("lines"))
                .select("transaction_id", "year", F.min("year").over(by_year).alias("first_year"),
                        F.lag("year").over(by_year).alias("previous_year"), "lines").where("previous_year is not null"))
    if year is not None:
        repeated = repeated.where(F.col("year") == year)
    earlier = per_line.select("transaction_id", F.col("year").alias("previous_year"), "line")
    changed = (repeated.join(per_line.drop("n"), ["transaction_id", "year"])
               .join(earlier, ["transaction_id", "previous_year", "line"], "left_anti")
               .select("transaction_id", "year", F.lit(True).alias("found")).distinct())
    return (repeated.join(changed, ["transaction_id", "year"], "left")
            .select("transaction_id", "year", "first_year", "previous_year", "lines", F.coalesce("found", F.lit(False)).alias("changed")))


# Expected rows in DuckDB SQL.
REISSUED_SALES_SQL = f"""
WITH lines AS (
  SELECT transaction_id, CAST(regexp_extract(source_file, '^pp-(\\d{{4}})\\.csv$', 1) AS INTEGER) AS year,
         ROW({", ".join(SALES_SOURCE_COLUMNS)}) AS line
  FROM transfer_records WHERE regexp_matches(source_file, '^pp-\\d{{4}}\\.csv$')
),
per_year AS (
  SELECT transaction_id, year, count(*) AS lines, list(DISTINCT CAST(line AS VARCHAR)) AS versions
  FROM lines GROUP BY transaction_id, year
),
in_order AS (
  SELECT *, min(year) OVER w AS first_year, lag(year) OVER w AS previous_year, lag(versions) OVER w AS previous_versions
  FROM per_year WINDOW w AS (PARTITION BY transaction_id ORDER BY year)
)
SELECT transaction_id, year, first_year, previous_year, lines,
       len(list_filter(versions, lambda v: NOT list_contains(previous_versions, v))) > 0 AS changed
FROM in_order WHERE previous_year IS NOT NULL
"""
