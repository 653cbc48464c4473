"""Queries without a fixed answer: the price model, the dashboard bundle, enrichment."""

import math

from pyspark.sql import functions as F

from conveyance.operators import analytics, marts, staging
from conveyance.operators import model as price_model
from conveyance.operators.marts import SalesModel
from conveyance.plans import dashboard
from tests.sample_rows import SALES_SCHEMA, sale


def test_price_model_beats_a_constant_on_held_out_sales(spark, sf001):
    star = SalesModel.from_tables(spark, sf001).star
    rows = price_model.training_rows(star).withColumn(
        "_fold", F.pmod(F.xxhash64("outward_code", "when", "label"), F.lit(5)))
    train, test = rows.where("_fold <> 0").drop("_fold"), rows.where("_fold = 0").drop("_fold")
    fitted = price_model.price_pipeline().fit(train)
    scored = fitted.transform(test).select("label", "prediction")
    mean_label = train.agg(F.avg("label")).first()[0]
    errors = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(mean_label) - F.col("label"))).alias("constant")).first()
    assert errors["model"] < errors["constant"]
    assert math.isfinite(errors["model"])


def test_price_model_reads_the_star_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(code):
        read.add(1)
        return code

    star = spark.range(40).select(
        F.udf(seen)(F.concat(F.lit("QA"), F.col("id") % 3)).alias("outward_code"), F.lit("Terraced").alias("property_type"),
        (F.col("id") % 2 == 0).alias("is_new_build"), (F.col("id") % 7 / 100).alias("boe_rate_at_sale_decimal"),
        F.date_add(F.lit("2020-01-01"), F.col("id").cast("int") * 20).alias("date_of_transfer"), (1000 + F.col("id") * 10).alias("price_paid"))
    price_model.train_price_model(star)
    assert read.value == 40


def test_a_property_has_one_kind_whatever_columns_are_asked(spark):
    """Lines with one id and date, made up for the test, differ in kind and address text."""
    rows = [sale("a", p, "2020-01-01 00:00", "QA1 1AA", ptype=t, old_new=n, town=w)
            for p, t, n, w in (("5", "T", "N", "X"), ("1", "D", "Y", "Z"), ("9", "D", "N", "Y"), ("2", "D", None, "Y"))]
    keyed = staging.with_sale_keys(staging.stage_sales(spark.createDataFrame(rows, SALES_SCHEMA)))
    kind = ["property_nk", *marts.PROPERTY_KIND_COLUMNS]
    whole = marts.latest_per_property(keyed).select(kind).collect()
    assert len(whole) == 1 and marts.latest_per_property(keyed, marts.PROPERTY_KIND_COLUMNS).select(kind).collect() == whole


def test_dashboard_matches_the_individual_figures(spark, sf001):
    star = SalesModel.from_tables(spark, sf001).star
    board = dashboard.market_dashboard(star)
    slice_ = analytics.market_slice(star)
    kpis = analytics.market_kpis(slice_).first()
    got = {r["item"]: r for r in board.where("figure = 'kpi'").collect()}
    assert got["median_price"]["value"] == kpis["median_price"]
    assert got["max_price"]["value"] == kpis["max_price"]
    assert got["median_price"]["sales_count"] == kpis["sales_count"]
    towns = [r["town_city"] for r in analytics.top_towns(slice_).collect()]
    assert [r["item"] for r in board.where("figure = 'top_town'").orderBy("rank").collect()] == towns
    assert board.where("figure = 'preview'").count() == 500
    shares = board.where("figure = 'type_share'").agg(F.sum("value")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_enrichment_takes_the_latest_value_of_the_area(spark):
    locations = spark.createDataFrame(
        [("k1", "QA1 1AA", "QA1", "T", None, "D", "C"), ("k2", "QB2 2BB", "QB2", "T", None, "D", "C")],
        "location_sk string, postcode string, outward_code string, town_city string, "
        "locality string, district string, county string")
    # Made-up figures: one outward code with a suppressed last year, and the national series.
    areas = spark.createDataFrame(
        [("QA1", 100.0, "2022", "hpi"), ("QA1", 101.5, "2023", "hpi"), ("QA1", None, "2024", "hpi"), ("QA1", 7.0, "2024", "pop")],
        "postcode_outward string, v4_0 double, time string, aggid string")
    national = spark.createDataFrame([("cpx01", 120.0, "2024-02", "cpx01.00"), ("cpx01", None, "2024-03", "cpx01.00")],
                                     "dataset_id string, v4_0 double, time string, aggid string")
    got = {r["outward_code"]: (r["index_area"], r["index_period"], r["index_value"])
           for r in marts.enrich_locations(locations, areas, national).collect()}
    assert got == {"QA1": ("QA1", "2023", 101.5), "QB2": ("national", "2024-02", 120.0)}


def test_yearly_change_needs_the_year_before(spark):
    rows = [("QA1", f"{year}-05-01", price) for year, price in ((2018, 100), (2019, 110), (2021, 220)) for _ in range(5)]
    star = spark.createDataFrame(rows, "outward_code string, date_of_transfer string, price_paid int").selectExpr(
        "outward_code", "cast(date_of_transfer as date) as date_of_transfer", "price_paid")
    got = {r["year"]: r["change_percent"] for r in analytics.price_trend_by_area(star).collect()}
    assert abs(got.pop(2019) - 10) < 1e-9 and got == {2018: None, 2021: None}
