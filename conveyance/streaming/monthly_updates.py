"""Monthly change files merged into the sales table as they arrive.

Each micro-batch is one batch of the bucketed sales table (:mod:`conveyance.plans.sales_table`):
it rewrites the buckets that its transaction ids fall in. Lines are applied by the file they
name, so it makes no difference how files are split, in which order they arrive or where one
batch ends and the next begins. A replayed batch replaces its own lines, and one that is in
effect is skipped, so every file takes effect exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conveyance.plans import sales_table
from conveyance.sources.csv import string_schema


def run_update_stream(spark: SparkSession, updates_dir: str, table_root: str,
                      checkpoint_dir: str, initial: DataFrame,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every change file available now, then stop; returns the table."""
    sales_table.create(spark, table_root, initial)
    reader = (spark.readStream.schema(string_schema(sales_table.CHANGE_COLUMNS))
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(updates_dir).writeStream
             .foreachBatch(lambda lines, batch: sales_table.merge_changes(spark, table_root, lines, batch))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sales_table.read_table(spark, table_root)
