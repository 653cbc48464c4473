"""The backward as-of join on dates and the latest-row-per-key operator."""

import datetime as dt
from decimal import Decimal

from conveyance.operators import temporal

D = dt.date


def test_asof_edges(spark):
    steps = spark.createDataFrame(
        [(D(2024, 1, 10), Decimal("0.050000")), (D(2024, 3, 1), Decimal("0.040000")),
         (D(2024, 3, 1), Decimal("0.045000")), (D(2024, 5, 1), Decimal("0.030000"))],
        "rate_date date, rate_value_decimal decimal(8,6)")
    sales = spark.createDataFrame(
        [(1, D(2024, 1, 9)), (2, D(2024, 1, 10)), (3, D(2024, 2, 29)), (4, D(2024, 3, 1)),
         (5, D(2024, 4, 30)), (6, D(2024, 5, 1)), (7, D(2030, 1, 1)), (8, None), (8, None)],
        "id int, d date")
    got = sorted(tuple(r) for r in temporal.asof_by_day(
        sales, "d", steps, "rate_date", "rate_value_decimal").select(
        "id", "rate_date", "rate_value_decimal").collect())
    assert got == [
        (1, None, None), (2, D(2024, 1, 10), Decimal("0.050000")),
        (3, D(2024, 1, 10), Decimal("0.050000")), (4, D(2024, 3, 1), Decimal("0.045000")),
        (5, D(2024, 3, 1), Decimal("0.045000")), (6, D(2024, 5, 1), Decimal("0.030000")),
        (7, D(2024, 5, 1), Decimal("0.030000")), (8, None, None), (8, None, None)]


def test_asof_without_steps_keeps_every_row(spark):
    steps = spark.createDataFrame([], "rate_date date, rate_value_decimal decimal(8,6)")
    sales = spark.createDataFrame([(1, D(2024, 1, 9)), (2, None)], "id int, d date")
    out = temporal.asof_by_day(sales, "d", steps, "rate_date", "rate_value_decimal").collect()
    assert sorted((r["id"], r["rate_value_decimal"]) for r in out) == [(1, None), (2, None)]


def test_latest_per_key_prefers_latest_date_then_smallest_tie(spark):
    rows = spark.createDataFrame(
        [("p", D(2020, 1, 1), "b", "old"), ("p", D(2021, 1, 1), "c", "new-c"),
         ("p", D(2021, 1, 1), "a", "new-a"), ("p", None, "0", "undated"),
         ("q", None, "z", "only-undated")],
        "k string, d date, t string, payload string")
    got = {r["k"]: r["payload"] for r in temporal.latest_per_key(rows, ["k"], "d", ["t"]).collect()}
    assert got == {"p": "new-a", "q": "only-undated"}
