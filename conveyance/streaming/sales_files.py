"""Yearly sales files landed as they arrive, as a restartable file stream.

The stream reads new CSV files from a landing folder, stamps and types them like
the batch ingest, and writes them with Spark's file sink partitioned by load year.
The sink commits each micro-batch in its metadata log and the checkpoint records
which files were read, so after a stop (even mid-file) the restarted query neither
loses nor duplicates a file; readers of the output folder only see committed files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions import parse
from conveyance.operators import staging
from conveyance.sources.csv import string_schema
from conveyance.sources.tables import SALES_SOURCE_COLUMNS


def sales_file_stream(spark: SparkSession, landing_dir: str, run_ts: dt.datetime,
                      batch_id: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Streaming DataFrame of stamped sales lines with their load ``year``."""
    lines = (spark.readStream.schema(string_schema(SALES_SOURCE_COLUMNS))
             .option("header", False).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .csv(landing_dir))
    file_name = F.regexp_extract(F.col("_metadata.file_path"), r"(pp-\d{4}\.csv)", 1)
    stamped = staging.add_lineage(lines.withColumn("_file", file_name), run_ts, batch_id,
                                  source_column="_file")
    return stamped.select(
        *[parse.digits_to_long(c).alias(c) if c == "price_paid" else F.col(c)
          for c in SALES_SOURCE_COLUMNS],
        "_ingested_at", "_source_file", "_batch_id",
        F.regexp_extract("_source_file", r"pp-(\d{4})\.csv", 1).cast("int").alias("year"))


def run_sales_file_stream(spark: SparkSession, landing_dir: str, raw_root: str,
                          checkpoint_dir: str, run_ts: dt.datetime, batch_id: str,
                          max_files_per_trigger: int = 100) -> None:
    """Process every file available now, then stop; rerun to pick up new files."""
    stream = sales_file_stream(spark, landing_dir, run_ts, batch_id, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").partitionBy("year")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(raw_root))
    query.awaitTermination()
