"""Comparing the raw sales dataset with the delivered files, and reloading what differs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.operators import staging
from conveyance.plans import ingest
from conveyance.sources import lake
from conveyance.sources.tables import SALES_SOURCE_COLUMNS


def _counted(lines: DataFrame, side: str) -> DataFrame:
    """How often each line occurs in its year; lines are told apart by a digest of all source columns."""
    line = F.md5(F.to_json(F.struct(*SALES_SOURCE_COLUMNS)))
    return lines.where("year is not null").groupBy("year", line.alias("line")).agg(F.count("*").alias(side))


def compare_with_files(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """One row for each year with a delivered file: its lines, those landed, and what is lost or extra.

    ``lines`` are the delivered lines with ``source_file`` and ``landed`` the raw dataset with
    ``year``. Lines are compared by their source columns as landed, nulls equal and repeats
    counted. ``status`` is 'missing' without landed lines, 'sound' if both sides agree, else
    'damaged'.
    """
    delivered = staging.coerce_price(lines).withColumn("year", ingest.file_year())
    both = _counted(delivered, "delivered").join(_counted(landed, "landed"), ["year", "line"], "full_outer").na.fill(0)
    lost, extra = (F.greatest(F.col(a) - F.col(b), F.lit(0)) for a, b in (("delivered", "landed"), ("landed", "delivered")))
    report = both.groupBy("year").agg(F.sum("delivered").alias("delivered_rows"), F.sum("landed").alias("landed_rows"),
                                      F.sum(lost).alias("lost_rows"), F.sum(extra).alias("extra_rows")).where("delivered_rows > 0")
    status = (F.when(F.col("landed_rows") == 0, "missing")
              .when((F.col("lost_rows") == 0) & (F.col("extra_rows") == 0), "sound").otherwise("damaged"))
    return report.withColumn("status", status)


def repair_partitions(spark: SparkSession, lines: DataFrame, raw_root: str, run_ts: dt.datetime, batch_id: str) -> DataFrame:
    """Reload the missing and damaged years of the raw dataset from their files.

    Returns what :func:`compare_with_files` found before. Sound years are not written.
    """
    schema = ingest.stamp_sales_lines(lines, run_ts, batch_id).withColumn("year", F.lit(0)).schema
    known = lake.list_partition_values(spark, raw_root, "year")
    landed = spark.read.schema(schema).parquet(raw_root) if known else spark.createDataFrame([], schema)
    report = compare_with_files(lines, landed)
    found = report.collect()  # one row a year
    broken = [r["year"] for r in found if r["status"] != "sound"]
    if broken:
        ingest.ingest_sales_incremental(spark, lines, broken, raw_root, run_ts, batch_id, full_refresh=True)
    return spark.createDataFrame(found, report.schema)


# Expected rows in DuckDB SQL, over ``landed_lines`` (the sixteen columns and ``year``).
COMPARE_WITH_FILES_SQL = f"""
WITH delivered AS (
  SELECT year, {", ".join(SALES_SOURCE_COLUMNS)}, count(*) AS n FROM delivered_lines GROUP BY ALL
),
landed AS (
  SELECT year, {", ".join(SALES_SOURCE_COLUMNS)}, count(*) AS n FROM landed_lines GROUP BY ALL
),
both_sides AS (
  SELECT coalesce(d.year, l.year) AS year, coalesce(d.n, 0) AS d, coalesce(l.n, 0) AS l
  FROM delivered d FULL JOIN landed l
    ON d.year = l.year AND {" AND ".join(f"d.{c} IS NOT DISTINCT FROM l.{c}" for c in SALES_SOURCE_COLUMNS)}
)
SELECT CAST(year AS INTEGER) AS year, CAST(sum(d) AS BIGINT) AS delivered_rows, CAST(sum(l) AS BIGINT) AS landed_rows,
       CAST(sum(greatest(d - l, 0)) AS BIGINT) AS lost_rows, CAST(sum(greatest(l - d, 0)) AS BIGINT) AS extra_rows,
       CASE WHEN sum(l) = 0 THEN 'missing' WHEN sum(abs(d - l)) = 0 THEN 'sound' ELSE 'damaged' END AS status
FROM both_sides GROUP BY 1 HAVING sum(d) > 0
"""
