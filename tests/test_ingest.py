"""Ingestion jobs: year loads, incremental skip and refresh, rates, index, quality."""

import datetime as dt

from pyspark.sql import functions as F

from conveyance import workspace
from conveyance.operators import quality
from conveyance.plans import ingest
from conveyance.sources import lake, tables
from tests.sample_rows import SALES_SCHEMA, sale

RUN = dt.datetime(2025, 1, 1, 6)


def test_year_load_replaces_only_its_partition(spark, sf001):
    lines = tables.transfer_records(spark, sf001)
    root = workspace.fresh_path(spark, "test-raw")
    first = ingest.ingest_sales_year(spark, lines, 2023, root, RUN, "b1")
    ingest.ingest_sales_year(spark, lines, 2024, root, RUN, "b1")
    again = ingest.ingest_sales_year(spark, lines, 2024, root, RUN, "b2")
    n2023 = lines.where(F.col("source_file") == "pp-2023.csv").count()
    assert first.data.count() == n2023
    years = {r["year"]: r["n"] for r in lake.read_partitioned(spark, root).groupBy("year")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert years[2023] == n2023 and set(years) == {2023, 2024}
    assert {r["_batch_id"] for r in again.data.select("_batch_id").distinct().collect()} == {"b2"}
    assert again.data.where(F.col("_source_file") != "pp-2024.csv").count() == 0
    assert len(again.data.columns) == 20


def test_incremental_skips_present_years_and_reports_missing_files(spark, sf001):
    lines = tables.transfer_records(spark, sf001)
    root = workspace.fresh_path(spark, "test-raw")
    one = ingest.ingest_sales_incremental(spark, lines, [2020, 2021], root, RUN, "b1")
    assert {(r["year"], r["status"]) for r in one.status.collect()} == {
        (2020, "ingested"), (2021, "ingested")}
    before = lake.read_partitioned(spark, root).where("year = 2020").select("_batch_id").distinct().collect()
    two = ingest.ingest_sales_incremental(spark, lines, [2020, 2021, 2022, 1990], root, RUN, "b2")
    status = {r["year"]: (r["status"], r["rows"]) for r in two.status.collect()}
    assert status[2020] == ("skipped", None) and status[1990] == ("failed", None)
    assert status[2022][0] == "ingested" and status[2022][1] > 0
    assert not two.written
    after = lake.read_partitioned(spark, root).where("year = 2020").select("_batch_id").distinct().collect()
    assert before == after
    three = ingest.ingest_sales_incremental(spark, lines, [2020], root, RUN, "b3", full_refresh=True)
    assert {r["status"] for r in three.status.collect()} == {"ingested"}


def test_reject_withholds_a_failing_file(spark):
    # Made-up lines: more than half of the ids are missing.
    rows = [sale(None, "100", "2024-01-01 00:00", "P"), sale(None, "100", "2024-01-01 00:00", "P"),
            sale("x", "100", "2024-01-01 00:00", "P")]
    lines = spark.createDataFrame(rows, SALES_SCHEMA)
    root = workspace.fresh_path(spark, "test-raw")
    res = ingest.ingest_sales_year(spark, lines, 2024, root, RUN, "b", on_error="reject")
    assert not res.written and lake.list_partition_values(spark, root, "year") == []
    res = ingest.ingest_sales_year(spark, lines, 2024, root, RUN, "b")
    assert res.written and res.data.count() == 3


def test_quality_boundaries(spark):
    # Made-up lines: exactly half the prices are missing, and the median is 1,000.
    rows = [sale("a", "1000", "2024-01-01 00:00", "P"), sale("b", "x", "2024-01-01 00:00", "P")]
    stamped = ingest.stamp_sales_lines(spark.createDataFrame(rows, SALES_SCHEMA), RUN, "b")
    report = {(r["check"], r["column_name"]): r for r in
              quality.sales_report(quality.sales_file_metrics(stamped)).collect()}
    assert report[("null_fraction", "price_paid")]["observed"] == 0.5
    assert report[("null_fraction", "price_paid")]["passed"]
    assert report[("median_range", "price_paid")]["passed"]
    assert report[("column_count", None)]["observed"] == 19
    rates = spark.createDataFrame([(dt.date(2024, 1, 1), 0.0), (dt.date(2024, 1, 2), 20.0)],
                                  "rate_date date, rate_value double")
    assert all(r["passed"] for r in quality.rates_report(quality.rates_metrics(rates)).collect())
    high = spark.createDataFrame([(dt.date(2024, 1, 1), 25.0)], "rate_date date, rate_value double")
    failed = [r["check"] for r in quality.rates_report(quality.rates_metrics(high)).collect()
              if not r["passed"]]
    assert failed == ["value_range"]


def test_warning_alone_still_passes(spark):
    # A made-up file whose only problem is an implausibly low median price.
    rows = [sale("a", "5", "2024-01-01 00:00", "P")]
    stamped = ingest.stamp_sales_lines(spark.createDataFrame(rows, SALES_SCHEMA), RUN, "b")
    metrics = quality.sales_file_metrics(stamped)
    verdict = quality.verdicts(quality.sales_report(metrics), "source_file", metrics).first()
    assert (verdict["errors_failed"], verdict["warnings_failed"], verdict["passed"]) == (0, 1, True)


def test_bank_rate_load_replaces_its_partition(spark, sf001):
    root = workspace.fresh_path(spark, "test-rates")
    obs = tables.bank_rate_obs(spark, sf001)
    first = ingest.ingest_bank_rate(spark, obs, root, RUN, "b1")
    second = ingest.ingest_bank_rate(spark, obs, root, RUN, "b2")
    assert first.extra["rows_written"] == second.data.count() == second.extra["rows_written"]
    assert all(r["passed"] for r in second.report.collect())


def test_index_load_stops_on_a_missing_link(spark, sf001):
    root = workspace.fresh_path(spark, "test-index")
    docs, versions = tables.dataset_docs(spark, sf001), tables.version_docs(spark, sf001)
    index = tables.price_index_obs(spark, sf001)
    ok = ingest.ingest_price_index(spark, docs, versions, index, "cpx01", root, RUN, "b")
    assert ok.error is None and ok.data.count() == index.where("dataset_id = 'cpx01'").count()
    broken = [r["dataset_id"] for r in ingest.catalogue.resolve_dataset_links(docs, versions)
              .where("error IS NOT NULL").collect()]
    res = ingest.ingest_price_index(spark, docs, versions, index, broken[0], root, RUN, "b")
    assert res.error and not res.written
    assert lake.list_partition_values(spark, root, "dataset") == ["cpx01"]
