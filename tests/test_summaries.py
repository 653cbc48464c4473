"""Medians from stored monthly summaries against sorted prices."""

import bisect
from collections import defaultdict

from conveyance import queries as q
from conveyance.plans import summaries


def prices_by_area(spark, folder):
    sales = defaultdict(list)
    for r in q.stage_sales(spark, folder).where("date_of_transfer is not null and price_paid is not null").collect():
        month = r["date_of_transfer"].year * 12 + r["date_of_transfer"].month - 1
        for area in (("district", r["county"], r["district"]), ("county", r["county"], None), ("country", None, None)):
            sales[area].append((month, int(r["price_paid"])))
    return sales


def assert_is_median(value, prices):
    prices.sort()
    low, high = bisect.bisect_left(prices, value) + 1, bisect.bisect_right(prices, value)
    middle, allowed = (len(prices) + 1) / 2, max(0.5, 0.01 * len(prices))
    assert low <= high and low - allowed <= middle <= high + allowed


def test_every_month_is_within_the_stated_error(spark, sf001):
    sales = prices_by_area(spark, sf001)
    rows = q.rolling_area_medians(spark, sf001).collect()
    last = max(m for found in sales.values() for m, _ in found)
    assert len(rows) == sum(len({m + k for m, _ in found for k in range(12) if m + k <= last}) for found in sales.values())
    for r in rows[::7]:
        end = int(r["month"][:4]) * 12 + int(r["month"][5:]) - 1
        prices = [p for m, p in sales[r["level"], r["county"], r["district"]] if end - 12 < m <= end]
        assert len(prices) == r["sales_count"]
        assert_is_median(r["approx_median"], prices)


def test_any_period(spark, sf001):
    found = summaries.period_medians(summaries.monthly_summaries(q.stage_sales(spark, sf001)), "1999-05", "2010-02")
    sales = prices_by_area(spark, sf001)
    for r in found.collect():
        prices = [p for m, p in sales[r["level"], r["county"], r["district"]] if 1999 * 12 + 4 <= m <= 2010 * 12 + 1]
        assert len(prices) == r["sales_count"]
        assert_is_median(r["approx_median"], prices)
