"""The open extract and the estimate of late registrations, on sales made up for the tests."""

import pytest

from conveyance import queries as q
from conveyance.operators import late_sales, staging
from conveyance.plans import open_extract
from tests.helpers import assert_matches_sql
from tests.sample_rows import SALES_SCHEMA, sale


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query, sql", [(q.complete_recent_months, late_sales.EXPECTED_SALES_SQL),
                                        (q.anonymised_export, open_extract.OPEN_EXTRACT_SQL)])
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    assert_matches_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_places_widen_until_enough_properties_share_them(spark, tmp_path):
    def homes(n, postcode, year=2020, street="LOW ROAD"):
        return [sale(f"{postcode}{street}{k}", "100", f"{year}-01-01 00:00", postcode, paon=str(k), street=street) for k in range(n)]

    rows = homes(3, "QA1 1AA") + homes(2, "QA1 1BB") + homes(2, "QB2 2AA") + homes(1, None) + homes(4, "QA1 1AA", 2021)
    # Another spelling of the same three homes, which adds sales but no properties.
    rows += homes(3, "QA1 1AA", street="low  road")
    staged = staging.stage_sales(spark.createDataFrame(rows, SALES_SCHEMA))

    def publish(least):
        extract, report = open_extract.publish_extract(staged, str(tmp_path / str(least)), least)
        found = {}
        for r in extract.collect():
            found[r["level"], r["place"], r["year"]] = found.get((r["level"], r["place"], r["year"]), 0) + 1
        return found, {r["year"]: r["withheld"] for r in report.collect()}

    assert publish(3) == ({("postcode", "QA1 1AA", 2020): 6, ("country", "All", 2020): 5, ("postcode", "QA1 1AA", 2021): 4},
                          {2020: 0, 2021: 0})
    assert publish(5) == ({("outward", "QA1", 2020): 8}, {2020: 3, 2021: 4})


def test_late_sales_by_hand(spark):
    def add(k, month, file, county="A", status="A"):
        return sale(str(k), "1", f"{month}-05 00:00", "P1", county=county, status=status, source_file=f"pp-update-{file}.csv")

    rows = [add(1, "2024-01", "2024-01"), add(2, "2024-01", "2024-01", None), add(3, "2024-01", "2024-02"), add(4, "2024-01", "2024-03"),
            add(5, "2024-02", "2024-02"), add(6, "2024-02", "2024-03"), add(7, "2024-03", "2024-03"), add(7, "2024-03", "2024-03"),
            add(1, "2024-01", "2024-03"), add(8, "2023-12", "2024-01"), add(9, "2024-03", "2024-02"), add(10, "2024-01", "2024-03", status="C")]
    out = {(r["county"], r["month"]): (r["reported"], r["expected"])
           for r in late_sales.expected_sales(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    # After one month 5 sales for each 3 at first; after two months 4 for each 3.
    assert out == {("A", "2024-01"): (3, 3.0), (None, "2024-01"): (1, 1.0), ("A", "2024-02"): (2, pytest.approx(8 / 3)),
                   ("A", "2024-03"): (1, pytest.approx(20 / 9))}
    assert late_sales.expected_sales(spark.createDataFrame([], SALES_SCHEMA)).count() == 0
