"""Small made-up inputs with results worked out by hand, one for each rule."""

import datetime as dt

from conveyance.operators import analytics, marts, masking, quality, staging, valuation
from conveyance.sources import landing

RUN = dt.datetime(2025, 1, 1, 7)
SLICE = "transaction_sk string, county string, town_city string, property_type string, price_paid int, date_of_transfer date"


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_landing_load_matches_names_and_keeps_the_instant(spark, tmp_path):
    stamped = spark.createDataFrame(
        [("a", "120", "2025-01-01T06:00:00+05:30", "x"), ("b", "1,20", "2025-01-01T06:00:00-01:00", "y"), ("c", None, "soon", "z")],
        "TRANSACTION_ID string, Price_Paid string, _INGESTED_AT string, surplus string")
    for _ in range(2):
        loaded = landing.load_landing_table(stamped, str(tmp_path / "landing"), RUN)
    assert tuples(loaded.select("transaction_id", "price_paid", "postcode", "_ingested_at", "_loaded_at").orderBy("transaction_id")) == [
        ("a", 120, None, dt.datetime(2025, 1, 1, 0, 30), RUN), ("b", None, None, dt.datetime(2025, 1, 1, 7), RUN),
        ("c", None, None, None, RUN)]
    assert spark.read.parquet(str(tmp_path / "landing")).count() == 6


def test_rates_without_date_or_value_are_dropped(spark):
    day = dt.date(2024, 1, 1)
    rates = spark.createDataFrame([(day, 1.0), (day, 1.0), (None, 1.0), (day, None)], "rate_date date, rate_value double")
    assert tuples(staging.drop_incomplete(rates)) == [(day, 1.0)] * 2


def test_filters(spark):
    rows = spark.createDataFrame([
        (1, "QA1 1AA", dt.date(2023, 12, 31), "NORTHSHIRE", "Detached", True),
        (2, None, dt.date(2024, 1, 1), "Northshire", "Terraced", False),
        (3, "QA1 1AB", dt.date(2024, 12, 31), "SOUTHSHIRE", "Semi-Detached", None),
        (4, "QA1 1AC", None, None, None, False)],
        "k int, postcode string, date_of_transfer date, county string, property_type string, is_new_build boolean")

    def kept(df):
        return sorted(r["k"] for r in df.collect())

    assert kept(analytics.filter_not_null(rows, "postcode")) == [1, 3, 4]
    assert kept(analytics.filter_not_null(rows, "date_of_transfer")) == [1, 2, 3]
    assert kept(analytics.filter_year(rows, 2024)) == [2, 3]
    assert kept(analytics.filter_ilike(rows, "county", "north%")) == [1, 2]
    assert kept(analytics.filter_ilike(rows, "county", "_orthshire")) == [1, 2]
    assert kept(analytics.filter_ilike(rows, "county", "north")) == []
    assert kept(analytics.filter_ilike(rows, "property_type", "d")) == [1]
    assert kept(analytics.filter_optional_equals(rows, county="All UK")) == [1, 2, 3, 4]
    assert kept(analytics.filter_optional_equals(rows, county="Northshire")) == [2]
    assert kept(analytics.filter_optional_equals(rows, is_new_build=False)) == [2, 4]


def test_a_postcode_with_two_localities_has_two_location_rows(spark):
    staged = spark.createDataFrame(
        [("QA1 1AA", "T", "east", "D", "C")] * 2 + [("QA1 1AA", "T", None, "D", "C"), (None, "T", "east", "D", "C")],
        "postcode string, town_city string, locality string, district string, county string")
    rows = marts.build_dim_location(staged).collect()
    assert sorted((r["outward_code"], r["locality"] or "") for r in rows) == [("QA1", ""), ("QA1", "east")]
    assert len({r["location_sk"] for r in rows}) == 1


def test_latest_comparables_and_their_means(spark):
    day = dt.date(2024, 2, 1)
    star = spark.createDataFrame([
        ("t1", dt.date(2024, 1, 1), 100, 1.0, "Detached", False), ("t3", day, 400, 3.0, "Detached", False),
        ("t2", day, 200, None, "Detached", False), ("t4", day, 900, 1.0, "Terraced", False), ("t5", day, 900, 1.0, "Detached", None)],
        "transaction_sk string, date_of_transfer date, price_paid int, boe_rate_at_sale_decimal double, property_type string, "
        "is_new_build boolean").selectExpr("*", "'QA1' as outward_code")
    found = valuation.recent_comparables(star, " qa1", "d", False, n=2)
    assert tuples(found.select("rank", "transaction_sk", "price_paid").orderBy("rank")) == [(1, "t2", 200), (2, "t3", 400)]
    assert tuples(valuation.comparable_averages(found)) == [(2, 300.0, 3.0)]


def test_figures_of_a_market_slice(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, dt.date(2023, 1, 1)]
    kinds = ["Terraced", "Detached", "Detached", "Other", "Terraced"]
    slice_ = spark.createDataFrame([(f"t{k}", "C", "T", kind, k, day) for k, (kind, day) in enumerate(zip(kinds, days))], SLICE)
    assert tuples(analytics.type_distribution(slice_)) == [("Detached", 2, 0.4), ("Terraced", 2, 0.4), ("Other", 1, 0.2)]
    assert [r["transaction_sk"] for r in analytics.preview_rows(slice_, 3).collect()] == ["t1", "t2", "t0"]
    assert [r["transaction_sk"] for r in analytics.preview_rows(slice_).collect()][-1] == "t3"
    assert analytics.market_slice_capped(slice_, 2).count() == 2
    assert sorted(tuples(analytics.market_slice_capped(slice_, 9)), key=str) == sorted(tuples(slice_), key=str)


def test_counties_are_sorted_with_the_missing_one_last(spark):
    places = spark.createDataFrame([("B",), (None,), ("A",), ("B",)], "county string")
    assert tuples(analytics.county_list(places)) == [("A",), ("B",), (None,)]


def test_failing_rate_checks(spark):
    def outcome(check, *values):
        rates = spark.createDataFrame([(v,) for v in values], "rate_value double")
        return [(r["observed"], r["passed"]) for r in check(quality.rates_metrics(rates)).collect()]

    assert outcome(quality.check_non_empty_rates) == [(0.0, False)]
    assert outcome(quality.check_non_empty_rates, 1.0) == [(1.0, True)]
    assert outcome(quality.check_no_nulls, 1.0, None) == [(1.0, False)]
    assert outcome(quality.check_no_nulls, 1.0) == [(0.0, True)]


def test_a_missing_index_column_only_warns(spark):
    index = spark.createDataFrame([("i1", 1.0, "2024-01")], "dataset_id string, v4_0 double, time string")
    found = quality.validate_index(quality.index_metrics(index))
    assert {r["column_name"]: r["passed"] for r in found.report.where("check = 'expected_columns'").collect()} == {
        "v4_0": True, "time": True, "uk_only": False}
    assert tuples(found.verdicts) == [("i1", 1, 0, 1, True)]


def test_nulls_in_required_columns_are_counted(spark):
    tables = []
    for _, columns in quality.NOT_NULL_COLUMNS:
        rows = [tuple("x" for _ in columns), tuple(None for _ in columns), tuple(None for _ in columns)]
        tables.append(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert {(r["observed"], r["passed"]) for r in quality.check_not_null(*tables).collect()} == {(2.0, False)}
    assert {(r["observed"], r["passed"]) for r in quality.check_not_null(*(t.dropna() for t in tables)).collect()} == {(0.0, True)}


def test_register_as_each_role_sees_it(spark):
    row = {c: c for c in masking.VIEW_COLUMNS} | {"postcode": "QA1 2BC", "_loaded_at": "hidden"}
    register = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    for role, address, postcode in (("ANALYST", "***MASKED***", "QA1 ***"), ("VISITOR", "***REDACTED***", "***REDACTED***"),
                                    ("DATA_ENGINEER", None, "QA1 2BC")):
        seen = masking.masked_property_view(register, role).first().asDict()
        assert seen == {c: c for c in masking.VIEW_COLUMNS} | {"postcode": postcode} | {
            c: address or c for c in ("paon", "saon", "street")}
