"""Valuation edges: the 50-sale cut with a tie, missing and zero past rates."""

import datetime as dt
import hashlib

from conveyance.operators import valuation
from conveyance.operators.marts import SalesModel
from tests.sample_rows import SALES_SCHEMA, rates_df, sale


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_cut_tie_and_default_past_rate(spark):
    start = dt.date(2021, 1, 1)
    # Made-up sales: 49 dated ones, then two tied on the earliest date at the cut.
    rows = [sale(f"a{i}", str(1000 + i), str(start + dt.timedelta(days=i)) + " 00:00", "QA1 1AA",
                 paon=str(i)) for i in range(49)]
    rows += [sale("a49", "5000", "2020-12-31 00:00", "QA1 1AA", paon="49"),
             sale("a50", "9000", "2020-12-31 00:00", "QA1 1AA", paon="50")]
    rows += [sale("b1", "200000", "2015-06-01 00:00", "QB1 1BB", ptype="D"),
             sale("c1", "100000", "2005-06-01 00:00", "QC1 1CC", ptype="F", old_new="Y")]
    rates = rates_df(spark, [("01 Jan 2010", "0.00"), ("01 Jan 2020", "1.00")])
    model = SalesModel(spark.createDataFrame(rows, SALES_SCHEMA).drop("source_file"), rates)
    bases = {r["outward_code"]: r for r in valuation.segment_comparable_bases(model.star).collect()}
    kept = "a49" if _md5("a49") < _md5("a50") else "a50"
    expected_base = (sum(1000 + i for i in range(49)) + (5000 if kept == "a49" else 9000)) / 50
    assert bases["QA1"]["comparables"] == 50 and bases["QA1"]["avg_price"] == expected_base
    assert bases["QB1"]["avg_rate"] == 0.0 and bases["QC1"]["avg_rate"] is None

    requests = spark.createDataFrame(
        [(1, "QA1 1AA", "terraced", False), (2, "qb1", "D", False), (3, "QC1 9ZZ", " f ", True)],
        "request_id long, postcode string, property_type string, is_new_build boolean")
    out = {r["request_id"]: r for r in valuation.estimate_prices(
        requests, valuation.segment_comparable_bases(model.star),
        valuation.current_rate(model.staged_rates)).collect()}
    assert out[1]["estimated_value_gbp"] == int(expected_base)
    assert out[1]["rate_adjustment_factor"] == "0.0%"
    # Zero and missing past rates both fall back to 5%: factor 1 - 2.5 * (0.01 - 0.05).
    assert out[2]["rate_adjustment_factor"] == "10.0%"
    assert abs(out[2]["estimated_value_gbp"] - 220000) <= 1
    assert out[3]["property_type"] == "Flat/Maisonette"
    assert abs(out[3]["estimated_value_gbp"] - 110000) <= 1


def test_postcode_with_two_localities_takes_the_latest_sale(spark):
    rows = [sale("x1", "1", "2020-01-01 00:00", "QZ1 1ZZ", locality="OLD"),
            sale("x2", "1", "2022-01-01 00:00", "qz1 1zz ", locality="NEW")]
    model = SalesModel(spark.createDataFrame(rows, SALES_SCHEMA).drop("source_file"),
                       rates_df(spark))
    locs = model.locations.collect()
    assert [(r["postcode"], r["locality"]) for r in locs] == [("QZ1 1ZZ", "NEW")]
    assert model.star.count() == 2
