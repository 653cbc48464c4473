"""The monthly scheduled run: three ingests in parallel, then the transform."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from conveyance.operators.marts import SalesModel
from conveyance.plans import ingest, transform
from conveyance.sources import lake


def monthly_refresh(spark: SparkSession, sales_lines: DataFrame, rate_obs: DataFrame,
                    dataset_docs: DataFrame, version_docs: DataFrame, index_obs: DataFrame,
                    root: str, run_ts: dt.datetime, batch_id: str,
                    years: list[int] | None = None, dataset_id: str = "cpx01",
                    full_refresh: bool = False) -> DataFrame:
    """Ingest sales, rates and index independently, then transform if all succeeded.

    Sales years default to the year of the run's scheduled date; missed months are
    not caught up. Returns ``(task, status)`` rows: 'success', 'failed' or 'not_run'.
    """
    years = years or [run_ts.year]
    raw = f"{root}/raw"
    tasks = {
        "ingest_sales": lambda: ingest.ingest_sales_incremental(
            spark, sales_lines, years, f"{raw}/land_registry", run_ts, batch_id, full_refresh),
        "ingest_rates": lambda: ingest.ingest_bank_rate(
            spark, rate_obs, f"{raw}/boe_rates", run_ts, batch_id),
        "ingest_index": lambda: ingest.ingest_price_index(
            spark, dataset_docs, version_docs, index_obs, dataset_id, f"{raw}/ons", run_ts,
            batch_id),
    }
    results = transform.run_parallel(tasks)
    status = {}
    for name, res in results.items():
        ok = not isinstance(res, Exception) and res.written and not res.error
        status[name] = "success" if ok else "failed"
    if all(s == "success" for s in status.values()):
        landed_sales = lake.read_partitioned(spark, f"{raw}/land_registry")
        landed_rates = spark.read.parquet(f"{raw}/boe_rates/dataset=historical")
        model = SalesModel(landed_sales, landed_rates)
        try:
            transform.build_marts(spark, model, f"{root}/marts", run_ts)
            status["transform"] = "success"
        except Exception:
            logging.getLogger(__name__).exception("the transform failed")
            status["transform"] = "failed"
    else:
        status["transform"] = "not_run"
    order = ["ingest_sales", "ingest_rates", "ingest_index", "transform"]
    return spark.createDataFrame([(t, status[t]) for t in order], "task string, status string")
