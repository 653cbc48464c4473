"""The transform: staging views, data tests, and the mart tables and history.

Staging models are temp views (computed on read). Marts are rebuilt in full and
published only after their write succeeds (see ``sources.lake.publish_table``). A
mart is skipped when any data test on a model it reads fails.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions import parse
from conveyance.operators import marts, quality
from conveyance.operators.marts import SalesModel
from conveyance.plans import history
from conveyance.sources import lake

def _publish_and_count(spark: SparkSession, df: DataFrame, root: str) -> int:
    return spark.read.parquet(lake.publish_table(df, root)).count()


def materialize_models(spark: SparkSession, model: SalesModel, root: str) -> DataFrame:
    """Register the staging views and rebuild ``dim_location`` and
    ``fct_transactions`` as tables under ``root``; report each object's rows."""
    model.staged.createOrReplaceTempView("stage_sales")
    model.staged_rates.createOrReplaceTempView("stage_rates")
    rows = [("stage_sales", "view", spark.table("stage_sales").count()),
            ("stage_rates", "view", spark.table("stage_rates").count())]
    tables = {"dim_location": marts.build_dim_location(spark.table("stage_sales")),
              "fct_transactions": model.fct}
    for name, df in tables.items():
        rows.append((name, "table", _publish_and_count(spark, df, f"{root}/{name}")))
    return spark.createDataFrame(rows, "name string, kind string, rows bigint")


def _test_node_name(test: str, model: str, column: str) -> str:
    return f"{test}_{model}_{column}"


def build_marts(spark: SparkSession, model: SalesModel, root: str, run_ts: dt.datetime
                ) -> DataFrame:
    """Stage, test, then build location, fact and property history.

    One row per node ``(node, kind, status, rows)``: views 'success' with their row
    count, tests 'pass'/'fail' with their failures, and each mart 'success' with
    its rows or 'skipped' (NULL rows) when a test on a model it needs failed.
    """
    model.staged.createOrReplaceTempView("stage_sales")
    model.staged_rates.createOrReplaceTempView("stage_rates")
    sales, rates = spark.table("stage_sales"), spark.table("stage_rates")
    nodes = [("stage_sales", "view", "success", sales.count()),
             ("stage_rates", "view", "success", rates.count())]
    failed_models = set()
    for t in quality.run_staging_tests(sales, rates).collect():
        nodes.append((_test_node_name(t["test_name"], t["model"], t["column_name"]), "test",
                      t["status"], t["failures"]))
        if t["status"] == "fail":
            failed_models.add(t["model"])

    def build(name, kind, needs, make):
        if failed_models & set(needs):
            nodes.append((name, kind, "skipped", None))
            return
        nodes.append((name, kind, "success", make()))

    build("dim_location", "table", ["stage_sales"],
          lambda: _publish_and_count(spark, marts.build_dim_location(sales), f"{root}/dim_location"))
    build("fct_transactions", "table", ["stage_sales", "stage_rates"],
          lambda: _publish_and_count(spark, model.fct, f"{root}/fct_transactions"))
    build("property_snapshot", "snapshot", ["stage_sales"],
          lambda: history.snapshot(spark, f"{root}/property_snapshot", model.properties,
                                   run_ts).count())
    return spark.createDataFrame(nodes, "node string, kind string, status string, rows bigint")


def all_quality_checks(model: SalesModel, stamped_sales: DataFrame, kept_rates: DataFrame,
                       index_obs: DataFrame) -> DataFrame:
    """Every validation check and staging test of a run, as report rows."""
    return (quality.sales_report(quality.sales_file_metrics(stamped_sales))
            .unionByName(quality.rates_report(quality.rates_metrics(kept_rates)))
            .unionByName(quality.index_report(quality.index_metrics(index_obs)))
            .unionByName(quality.check_unique(model.staged, model.staged_rates))
            .unionByName(quality.check_not_null(model.staged, model.staged_rates)))


def store_quality_results(checks: DataFrame, table_path: str, run_ts: dt.datetime,
                          batch_id: str) -> DataFrame:
    """Append a run's checks, stamped with run time and batch, to the results table.

    Earlier runs' rows are never touched. Returns the appended rows.
    """
    stamped = checks.select(parse.timestamp_ntz_literal(run_ts).alias("run_ts"),
                            F.lit(batch_id).alias("batch_id"), *quality.REPORT_COLUMNS)
    stamped.write.mode("append").parquet(table_path)
    spark = checks.sparkSession
    return (spark.read.parquet(table_path)
            .where((F.col("run_ts") == parse.timestamp_ntz_literal(run_ts))
                   & (F.col("batch_id") == F.lit(batch_id))))


def run_parallel(tasks: dict) -> dict:
    """Run independent Spark jobs from driver threads; the scheduler shares the
    cluster between them. Returns each task's result or raised exception."""
    results = {}
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as exc:
                results[name] = exc
    return results
