"""Merged addresses, the estimate's backtest and revised medians, on sales made up for the tests."""

import statistics

import pytest

from conveyance import queries as q
from conveyance.operators import addresses, backtest, staging
from tests.helpers import assert_matches_sql
from tests.sample_rows import SALES_SCHEMA, rates_df, sale


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(q.merge_split_properties, addresses.MERGE_SPLIT_PROPERTIES_SQL),
                                        ])
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    assert_matches_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_spellings_of_one_property(spark):
    rows = [("1", None, "Low  Road", "QA1 1AA"), ("1", None, "LOW ROAD", "QA11AA"), ("1", None, None, "QA1 1AA"),
            ("1", "A", "LOW ROAD", "QA1 1AA"), ("2", None, "LOW ROAD", "QA1 1AA"), ("2", None, "HIGH ROAD", "QA1 1AA"),
            ("2", None, None, "QA1 1AA"), (None, None, "LOW ROAD", "QA1 1AA"), (None, None, "low road", "QA1 1AA"),
            ("3", None, "LOW ROAD", None), ("3", None, "low road", None), ("1", None, "LOW ROAD", "QA11AA")]
    df = spark.createDataFrame(rows, "paon string, saon string, street string, postcode string")
    out = addresses.merge_split_properties(df).collect()
    assert len(out) == 11
    merged = [r for r in out if r["spellings"] > 1]
    assert {(r["street"], r["postcode"]) for r in merged} == {("Low  Road", "QA1 1AA"), ("LOW ROAD", "QA11AA"), (None, "QA1 1AA")}
    assert {r["common_nk"] for r in merged} == {min(r["property_nk"] for r in merged)}
    assert all(r["spellings"] == 3 for r in merged)
    assert all(r["common_nk"] == r["property_nk"] for r in out if r["spellings"] == 1)


def test_backtest_against_plain_loops(spark):
    prices = ["100", "120", None, "90", "0", "150", "130", "130", "170", "abc", "210", "95"]
    days = ["01-05", "02-09", "02-09", "02-09", "03-30", "04-01", "04-01", "10-20", "10-20", "11-02", "11-03", "12-24"]
    rows = [sale(f"t{i}", p, f"2021-{d} 00:00", "QA1 1AA") for i, (p, d) in enumerate(zip(prices, days))]
    rows += [sale("new", "500", "2021-12-01 00:00", "QA1 2BB", old_new="Y"), sale("x", "5", "2021-12-01 00:00", None),
             sale("y", "5", "2021-12-01 00:00", "QA1 1AA", ptype="?"), rows[3], sale("early", "80", "2020-06-01 00:00", "QA1 3CC")]
    staged = staging.stage_sales(spark.createDataFrame(rows, SALES_SCHEMA))
    rates = staging.staged_rates_from_obs(rates_df(spark))
    out = {r["year"]: r for r in backtest.rate_sensitivity_backtest(staged, rates, n=3).collect()}

    def rate(day):
        return None if day < "2021-01-04" else 0.025 if day < "2021-10-18" else 0.03

    sales = [(str(r["date_of_transfer"]), r["transaction_sk"], None if r["price_paid"] is None else float(r["price_paid"]))
             for r in staged.where("property_type = 'Terraced' and not is_new_build and postcode is not null").collect()]
    adjusted, plain = [], []
    for day, _, price in sales:
        earlier = sorted((s for s in sales if s[0] < day), key=lambda s: (s[1], s[2] is None, s[2] or 0))
        latest = sorted(earlier, key=lambda s: s[0], reverse=True)[:3]
        known = [s[2] for s in latest if s[2] is not None]
        if not price or not known or not sum(known) or rate(day) is None:
            continue
        past = [rate(s[0]) for s in latest if rate(s[0]) is not None]
        base = sum(known) / len(known)
        factor = 1 - 2.5 * (rate(day) - (sum(past) / len(past) if past else 0.05))
        adjusted.append(100 * (base * factor / price - 1))
        plain.append(abs(100 * (base / price - 1)))
    found = out[2021]
    assert found["tested"] == sum(bool(s[2]) for s in sales if s[0] > "2021") + 1
    assert found["estimated"] == len(adjusted)
    assert found["median_error"] == pytest.approx(statistics.median(adjusted))
    assert found["median_abs_error"] == pytest.approx(statistics.median(map(abs, adjusted)))
    assert found["unadjusted_median_abs_error"] == pytest.approx(statistics.median(plain))
    assert (out[2020]["tested"], out[2020]["estimated"], out[2020]["median_error"]) == (1, 0, None)


def test_backtest_does_not_count_every_different_error(spark, data_root):
    """Errors are nearly all different: counted by value before the medians are narrowed down, they would fill a task's memory."""
    folder = f"{data_root}/sf0.001"
    plan = q.rate_sensitivity_backtest(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    counts = [line for line in plan.splitlines() if "Aggregate [" in line and "_v#" in line.split("], [")[0]]
    assert counts and all("_b#" in line.split("], [")[0] for line in counts)
