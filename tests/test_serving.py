"""Questions answered from the published star equal those from the raw lines."""

from conveyance import workspace
from conveyance.operators import analytics, valuation
from conveyance.operators.marts import SalesModel
from conveyance.plans import serving
from tests.helpers import normalize


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


def test_published_star_answers_like_the_raw_lines(spark, sf001):
    model = SalesModel.from_tables(spark, sf001)
    root = workspace.fresh_path(spark, "test-star")
    serving.publish_star(model, root)
    served = serving.open_star(spark, root)
    assert served.count() == model.star.count()
    for fn in (analytics.market_kpis, analytics.monthly_median, analytics.town_performance):
        assert _rows(fn(analytics.market_slice(served))) == _rows(
            fn(analytics.market_slice(model.star)))
    assert _rows(analytics.median_price_query(served, "%", 2020)) == _rows(
        analytics.median_price_query(model.star, "%", 2020))
    assert _rows(valuation.segment_comparable_bases(served)) == _rows(
        valuation.segment_comparable_bases(model.star))


def test_year_question_reads_one_partition_without_a_join(spark, sf0001):
    root = workspace.fresh_path(spark, "test-star")
    serving.publish_star(SalesModel.from_tables(spark, sf0001), root)
    df = analytics.median_price_query(serving.open_star(spark, root), "%", 2020)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_year" in plan and "(sale_year" in plan
    assert "location_sk" not in plan and "property_nk" not in plan
