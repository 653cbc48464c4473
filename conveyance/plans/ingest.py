"""Ingestion jobs: landed source lines into the raw zone, stamped and validated.

Each job returns its written data (read back from storage) and its validation
report. By default a failing report still writes (``on_error="report"``);
``on_error="reject"`` withholds the data instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions import parse
from conveyance.operators import quality, staging
from conveyance.sources import catalogue, csv, lake
from conveyance.sources.tables import SALES_SOURCE_COLUMNS

RATES_SOURCE_FILE = "boe_iadb_iumabedr.csv"
RATES_PARTITION = ("dataset", "historical")


@dataclass
class IngestResult:
    data: DataFrame | None
    report: DataFrame | None
    status: DataFrame | None = None
    written: bool = True
    error: str | None = None
    extra: dict = field(default_factory=dict)


def sales_file_name(year: int) -> str:
    return f"pp-{year}.csv"


def file_year(source_file_col: str = "source_file"):
    """The load year of a sales line: the year in its file name, not its sale date."""
    return F.regexp_extract(F.col(source_file_col), r"pp-(\d{4})\.csv", 1).try_cast("int")


def stamp_sales_lines(lines: DataFrame, run_ts: dt.datetime, batch_id: str) -> DataFrame:
    """Sales lines (sixteen source columns and ``source_file``) with coerced price and
    lineage, without the source column: the shape of a stamped file."""
    stamped = staging.add_lineage(lines, run_ts, batch_id, source_column="source_file")
    stamped = staging.coerce_price(stamped)
    return stamped.select(*SALES_SOURCE_COLUMNS, "_ingested_at", "_source_file", "_batch_id")


def _withhold(report: DataFrame) -> bool:
    failed = report.where(~F.col("passed") & (F.col("severity") == quality.ERROR)).limit(1)
    return len(failed.collect()) > 0


def ingest_sales_year(spark: SparkSession, lines: DataFrame, year: int, raw_root: str,
                      run_ts: dt.datetime, batch_id: str, on_error: str = "report"
                      ) -> IngestResult:
    """Land the yearly file ``pp-<year>.csv`` as raw partition ``year=<year>``.

    ``lines`` holds landed sales lines with ``source_file``; only those of that file
    are read, whatever their sale date. The partition is replaced; other years
    stay untouched.
    """
    mine = lines.where(F.col("source_file") == F.lit(sales_file_name(year)))
    stamped = stamp_sales_lines(mine, run_ts, batch_id)
    report = quality.sales_report(quality.sales_file_metrics(stamped))
    if on_error == "reject" and _withhold(report):
        return IngestResult(data=None, report=report, written=False)
    lake.write_partitions(stamped.withColumn("year", F.lit(year).cast("int")), raw_root, "year")
    data = lake.read_partitioned(spark, raw_root).where(F.col("year") == F.lit(year))
    return IngestResult(data=data, report=report)


def ingest_sales_incremental(spark: SparkSession, lines: DataFrame, years: list[int],
                             raw_root: str, run_ts: dt.datetime, batch_id: str,
                             full_refresh: bool = False, on_error: str = "report"
                             ) -> IngestResult:
    """Load requested years, skipping those already landed unless refreshing.

    Status per distinct requested year: 'skipped' (complete, no refresh), 'failed'
    (no line from ``pp-<year>.csv``; nothing written) or 'ingested' with its row
    count. Only a year that a finished write noted as complete is skipped: what a stopped
    run left of a year is loaded again.
    ``written`` is false when any year failed, the job's failure signal.
    """
    wanted = sorted(set(int(y) for y in years))
    present = {int(v) for v in lake.complete_partitions(spark, raw_root, "year") if v.isdigit()}
    to_load = [y for y in wanted if full_refresh or y not in present]

    with_year = lines.withColumn("year", file_year())
    candidates = with_year.where(F.col("year").isin(to_load)) if to_load else with_year.limit(0)
    stamped = stamp_sales_lines(candidates, run_ts, batch_id).withColumn(
        "year", file_year("_source_file"))
    metrics = quality.sales_file_metrics(stamped.drop("year"))
    report = quality.sales_report(metrics)
    rows_per_year = {int(r["scope"][3:7]): int(r["rows"])
                     for r in metrics.select("scope", "rows").collect()}
    withheld: set[int] = set()
    if on_error == "reject":
        bad = report.where(~F.col("passed") & (F.col("severity") == quality.ERROR))
        withheld = {int(r["scope"][3:7]) for r in bad.select("scope").distinct().collect()}
    loadable = [y for y in to_load if y in rows_per_year and y not in withheld]
    if loadable:
        lake.write_partitions(stamped.where(F.col("year").isin(loadable)), raw_root, "year")

    status = []
    for y in wanted:
        if y not in to_load:
            status.append((y, "skipped", None))
        elif y in loadable:
            status.append((y, "ingested", rows_per_year[y]))
        else:
            status.append((y, "failed", None))
    status_df = spark.createDataFrame(status, "year int, status string, rows bigint")
    any_failed = any(s == "failed" for _, s, _ in status)
    return IngestResult(data=None, report=report, status=status_df, written=not any_failed)


def ingest_sales_files(spark: SparkSession, paths: str | list[str], raw_root: str,
                       run_ts: dt.datetime, batch_id: str, on_error: str = "report"
                       ) -> IngestResult:
    """Land yearly sales CSV files (``pp-<year>.csv``) into their year partitions; lines of
    files with other names are not landed, only checked.

    The column-count check sees each file's real field counts, so a file with a
    ragged line fails it. With ``on_error="reject"`` failing files are withheld and
    the others still land.
    """
    read = csv.read_sales_csv(spark, paths)
    stamped = stamp_sales_files(read, run_ts, batch_id)
    report = quality.sales_report(quality.sales_file_metrics(stamped, field_count_col="_fields"))
    landed = stamped.drop("_fields").withColumn("year", file_year("_source_file")).where("year is not null")
    if on_error == "reject":
        bad = report.where(~F.col("passed") & (F.col("severity") == quality.ERROR))
        rejected = [r["scope"] for r in bad.select("scope").distinct().collect()]
        landed = landed.where(~F.col("_source_file").isin(rejected))
    lake.write_partitions(landed, raw_root, "year")
    return IngestResult(data=lake.read_partitioned(spark, raw_root), report=report,
                        extra={"malformed": read.malformed})


def stamp_sales_files(read: csv.SalesCsv, run_ts: dt.datetime, batch_id: str) -> DataFrame:
    """Lines of sales files as read, stamped, with each line's field count in ``_fields``."""
    stamped = staging.add_lineage(read.data, run_ts, batch_id, source_column="_file_name")
    return stamped.select(*SALES_SOURCE_COLUMNS, "_ingested_at", "_source_file", "_batch_id", "_fields")


def ingest_full_history(spark: SparkSession, paths: str | list[str], raw_root: str,
                        run_ts: dt.datetime, batch_id: str) -> IngestResult:
    """Land the single file of all sales, one partition per year of sale.

    Replaces the whole raw dataset. Lines without a usable date have no partition: they go
    to a folder beside the dataset (``extra["undated"]``, with ``extra["undated_lines"]`` as
    their number), never into it. ``data`` holds the dataset and these lines together.
    """
    stamped = stamp_sales_files(csv.read_sales_csv(spark, paths), run_ts, batch_id)
    report = quality.sales_report(quality.sales_file_metrics(stamped, field_count_col="_fields"))
    lines = stamped.drop("_fields").withColumn("year", F.year(parse.sale_date("date_of_transfer")))
    (lines.where("year is not null").hint("rebalance", "year").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("year").parquet(raw_root))
    lake.note_complete(spark, raw_root, "year")
    undated_root = f"{raw_root.rstrip('/')}-undated"
    lines.where("year is null").write.mode("overwrite").parquet(undated_root)
    undated = spark.read.schema(lines.schema).parquet(undated_root)
    landed = spark.read.schema(lines.schema).parquet(raw_root)
    return IngestResult(data=landed.unionByName(undated), report=report,
                        extra={"undated": undated, "undated_lines": undated.count()})


def prepare_bank_rate(obs: DataFrame, run_ts: dt.datetime, batch_id: str) -> DataFrame:
    """The rate file parsed, incomplete lines dropped and stamped."""
    kept = staging.drop_incomplete(staging.parse_bank_rates(obs))
    return staging.add_lineage(kept, run_ts, batch_id, source_file=RATES_SOURCE_FILE)


def ingest_bank_rate(spark: SparkSession, obs: DataFrame, raw_root: str, run_ts: dt.datetime,
                     batch_id: str, on_error: str = "report") -> IngestResult:
    """Replace the single rate partition ``dataset=historical`` with the whole file."""
    prepared = prepare_bank_rate(obs, run_ts, batch_id)
    report = quality.rates_report(quality.rates_metrics(prepared))
    if on_error == "reject" and _withhold(report):
        return IngestResult(data=None, report=report, written=False)
    key, value = RATES_PARTITION
    rows = lake.replace_partition(prepared, raw_root, key, value)
    data = spark.read.parquet(f"{raw_root}/{key}={value}")
    return IngestResult(data=data, report=report, extra={"rows_written": rows})


def replace_load(spark: SparkSession, prepared: DataFrame, raw_root: str, source: str,
                 partition_key: str = "dataset", partition_value: str = "historical"
                 ) -> DataFrame:
    """Reload a whole small dataset into one fixed partition; report rows written."""
    rows = lake.replace_partition(prepared, raw_root, partition_key, partition_value)
    return spark.createDataFrame([(source, partition_value, rows)],
                                 "source string, partition_value string, rows_written bigint")


def ingest_price_index(spark: SparkSession, dataset_docs: DataFrame, version_docs: DataFrame,
                       index_obs: DataFrame, dataset_id: str, raw_root: str,
                       run_ts: dt.datetime, batch_id: str) -> IngestResult:
    """Resolve the dataset's latest CSV address, then land its rows as partition
    ``dataset=<id>``. A resolution error writes nothing and is returned."""
    link = (catalogue.resolve_dataset_links(dataset_docs, version_docs)
            .where(F.col("dataset_id") == F.lit(dataset_id)).collect())
    error = "missing_dataset_document" if not link else link[0]["error"]
    if error:
        return IngestResult(data=None, report=None, written=False, error=error)
    rows = index_obs.where(F.col("dataset_id") == F.lit(dataset_id))
    stamped = staging.add_lineage(rows, run_ts, batch_id, source_file=dataset_id,
                                  source_name="_source_dataset")
    stamped = stamped.select(*rows.columns, "_ingested_at", "_source_dataset", "_batch_id")
    report = quality.index_report(quality.index_metrics(stamped, scope_col="_source_dataset"))
    lake.replace_partition(stamped, raw_root, "dataset", dataset_id)
    data = spark.read.parquet(f"{raw_root}/dataset={dataset_id}")
    return IngestResult(data=data, report=report, extra={"csv_url": link[0]["csv_url"]})
