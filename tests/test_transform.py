"""The transform: staging views, tests gating the marts, publication and refresh."""

import datetime as dt

from conveyance import workspace
from conveyance.operators import quality
from conveyance.operators.marts import SalesModel
from conveyance.plans import refresh, transform
from conveyance.sources import lake, tables
from tests.sample_rows import rates_df, sales_df

RUN = dt.datetime(2025, 1, 1, 6)


def test_marts_are_built_when_tests_pass(spark):
    model = SalesModel(sales_df(spark).drop("source_file"), rates_df(spark))
    root = workspace.fresh_path(spark, "test-marts")
    nodes = {r["node"]: r for r in transform.build_marts(spark, model, root, RUN).collect()}
    assert nodes["stage_sales"]["rows"] == 3
    assert all(nodes[n]["status"] == "pass" for n in nodes if nodes[n]["kind"] == "test")
    assert nodes["fct_transactions"]["status"] == "success" and nodes["fct_transactions"]["rows"] == 3
    assert nodes["property_snapshot"]["status"] == "success"
    assert lake.read_published(spark, f"{root}/dim_location").count() == 3


def test_repeated_lines_skip_the_sales_marts(spark, sf0001):
    model = SalesModel.from_tables(spark, sf0001)
    nodes = {r["node"]: r for r in transform.build_marts(
        spark, model, workspace.fresh_path(spark, "test-marts"), RUN).collect()}
    assert nodes["unique_stage_sales_transaction_sk"]["status"] == "fail"
    for mart in ("dim_location", "fct_transactions", "property_snapshot"):
        assert nodes[mart]["status"] == "skipped" and nodes[mart]["rows"] is None
    assert len(nodes) == 12


def test_materialize_reports_rows_and_keeps_views_unstored(spark, sf0001):
    model = SalesModel.from_tables(spark, sf0001)
    root = workspace.fresh_path(spark, "test-marts")
    out = {r["name"]: (r["kind"], r["rows"]) for r in
           transform.materialize_models(spark, model, root).collect()}
    assert out["stage_sales"] == ("view", model.staged.count())
    assert out["fct_transactions"] == ("table", model.fct.count())
    assert workspace.list_subfolders(spark, root) == ["dim_location", "fct_transactions"]


def test_quality_results_accumulate_across_runs(spark, sf0001):
    model = SalesModel.from_tables(spark, sf0001)
    path = workspace.fresh_path(spark, "test-quality")
    checks = quality.check_not_null(model.staged, model.staged_rates)
    first = transform.store_quality_results(checks, path, RUN, "b1").count()
    transform.store_quality_results(checks, path, RUN + dt.timedelta(days=1), "b2")
    assert first == 5 and spark.read.parquet(path).count() == 10


def test_monthly_refresh_runs_transform_after_ingests(spark, sf0001):
    out = dict(tuple(r) for r in refresh.monthly_refresh(
        spark, tables.transfer_records(spark, sf0001), tables.bank_rate_obs(spark, sf0001),
        tables.dataset_docs(spark, sf0001), tables.version_docs(spark, sf0001),
        tables.price_index_obs(spark, sf0001), workspace.fresh_path(spark, "test-refresh"),
        RUN, "b").collect())
    assert out == {"ingest_sales": "success", "ingest_rates": "success",
                   "ingest_index": "success", "transform": "success"}
    failed = dict(tuple(r) for r in refresh.monthly_refresh(
        spark, tables.transfer_records(spark, sf0001), tables.bank_rate_obs(spark, sf0001),
        tables.dataset_docs(spark, sf0001), tables.version_docs(spark, sf0001),
        tables.price_index_obs(spark, sf0001), workspace.fresh_path(spark, "test-refresh"),
        RUN, "b", years=[1900]).collect())
    assert failed["ingest_sales"] == "failed" and failed["transform"] == "not_run"
