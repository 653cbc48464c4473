"""Worked examples on three hand-made sales and three rate changes."""

import hashlib
from decimal import Decimal

from conveyance.operators import analytics, valuation
from conveyance.operators.marts import SalesModel
from tests.sample_rows import rates_df, sales_df


def _model(spark):
    return SalesModel(sales_df(spark).drop("source_file"), rates_df(spark))


def test_staging_decodes_and_keys(spark):
    m = _model(spark)
    rows = {r["original_transaction_id"]: r for r in m.keyed.collect()}
    assert rows["{SALE-ONE}"]["property_type"] == "Detached"
    assert rows["{SALE-TWO}"]["property_type"] == "Flat/Maisonette"
    assert rows["{SALE-THREE}"]["property_type"] == "Semi-Detached"
    assert rows["{SALE-ONE}"]["property_nk"] == hashlib.md5(b"THE OLD MILL--WILLOW BANK-QA3 4ZX").hexdigest()
    outward = sorted(r["outward_code"] for r in m.locations.collect())
    assert outward == ["QA3", "QB12", "QC5"]


def test_rate_at_sale(spark):
    fct = {r["original_transaction_id"]: r["boe_rate_at_sale_decimal"]
           for r in _model(spark).fct.collect()}
    assert fct == {"{SALE-ONE}": Decimal("0.025000"), "{SALE-TWO}": Decimal("0.025000"),
                   "{SALE-THREE}": Decimal("0.030000")}


def test_market_figures(spark):
    star = _model(spark).star
    q = analytics.median_price_query(star, "northshire", 2021).first()
    assert (q["median_price"], q["sales_count"], q["property_type"]) == (250000, 2, "All")
    kpis = analytics.market_kpis(analytics.market_slice(star)).first()
    assert (kpis["median_price"], kpis["sales_count"], kpis["max_price"]) == (222000, 3, 310000)
    monthly = [tuple(r) for r in analytics.monthly_median(analytics.market_slice(star)).collect()]
    assert monthly == [("2021-02", 310000.0), ("2021-05", 190000.0), ("2021-11", 222000.0)]
    towns = [tuple(r) for r in analytics.top_towns(analytics.market_slice(star)).collect()]
    assert towns == [(1, "ALDERFORD", 250000.0, 2), (2, "BRACKENHAM", 222000.0, 1)]


def test_median_query_on_no_rows_returns_one_row(spark):
    star = _model(spark).star
    row = analytics.median_price_query(star, "nowhere", 1990, "D").collect()
    assert [tuple(r) for r in row] == [("nowhere", 1990, "D", None, 0)]


def test_estimate_for_a_detached_house(spark):
    m = _model(spark)
    requests = spark.createDataFrame(
        [(1, "QA3 4ZX", "Detached", False), (2, " ", "D", False), (3, "QA3 4ZX", "Bungalow", False),
         (4, "ZZ9 9ZZ", "d", False), (5, "qa3", "d", None)],
        "request_id long, postcode string, property_type string, is_new_build boolean")
    out = {r["request_id"]: r for r in valuation.estimate_prices(
        requests, valuation.segment_comparable_bases(m.star),
        valuation.current_rate(m.staged_rates)).collect()}
    ok = out[1]
    assert (ok["postcode_sector"], ok["property_type"], ok["status"]) == ("QA3", "Detached", "ok")
    assert ok["base_recent_average"] == 310000
    assert ok["rate_adjustment_factor"] == "-1.2%"
    assert ok["estimated_value_gbp"] == 306125
    assert out[2]["status"] == "invalid" and out[2]["estimated_value_gbp"] is None
    assert out[3]["status"] == "invalid"
    assert out[4]["status"] == "no_data"
    assert out[5]["status"] == "invalid"
