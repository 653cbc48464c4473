"""Approximate figures stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from conveyance.operators import analytics
from conveyance.operators.marts import SalesModel


def test_approx_distinct_properties_within_five_percent(spark, sf001):
    model = SalesModel.from_tables(spark, sf001)
    approx = {r["county"]: r for r in analytics.approx_distinct_properties(model.keyed).collect()}
    exact = {r["county"]: r for r in model.keyed.groupBy("county").agg(
        F.countDistinct("property_nk").alias("e"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for county, r in exact.items():
        a = approx[county]
        assert a["sales_count"] == r["n"]
        if r["e"] <= 100:
            assert a["approx_properties"] == r["e"], county
        else:
            assert abs(a["approx_properties"] - r["e"]) <= 0.05 * r["e"], county


def test_approx_median_rank_error_is_bounded(spark, sf001):
    star = SalesModel.from_tables(spark, sf001).star
    approx = {(r["county"], r["year"]): r for r in analytics.approx_median_price(star).collect()}
    priced = star.where(F.col("price_paid").isNotNull()).select(
        "county", F.year("date_of_transfer").alias("year"), F.col("price_paid").cast("double").alias("p"))
    groups = priced.groupBy("county", "year").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    for r in groups.collect():
        ps, a = r["ps"], approx[(r["county"], r["year"])]
        n = len(ps)
        assert a["sales_count"] == n
        middle = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(ps) if v == a["approx_median"]]
        assert ranks and min(abs(k - middle) for k in ranks) <= 0.01 * n + 1e-9
