"""Incomplete, damaged and reissued yearly files, on lines made up for the tests."""

import datetime as dt

import duckdb
import pytest

from conveyance import queries as q
from conveyance.operators import reissues, thin_markets
from conveyance.plans import ingest, repair
from conveyance.sources import lake
from conveyance.sources.tables import SALES_SOURCE_COLUMNS
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.sample_rows import SALES_SCHEMA, sale

RUN = dt.datetime(2025, 1, 1, 6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(q.find_reissued_sales, reissues.REISSUED_SALES_SQL),
                                        (q.value_thin_markets, thin_markets.VALUE_THIN_MARKETS_SQL)])
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    assert_matches_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def yearly_lines(spark):
    rows = [sale(f"t{k}", str(k), "2020-01-01 00:00", "P1", source_file=f"pp-{2019 + k % 4}.csv") for k in range(40)]
    return spark.createDataFrame(rows + rows[:6] + [sale("t1", "1", "x", None, source_file="other.csv")], SALES_SCHEMA)


def test_a_half_written_year_is_loaded_again(spark, tmp_path):
    raw, lines = str(tmp_path / "raw"), yearly_lines(spark)
    ingest.ingest_sales_incremental(spark, lines, [2019, 2020, 2021], raw, RUN, "b")
    assert lake.complete_partitions(spark, raw, "year") == {"2019": 12, "2020": 12, "2021": 11}
    # A stopped job: 2020 lost a file, 2021 got a second one and 2022 has no finished write behind it.
    file = next((tmp_path / "raw" / "year=2020").glob("*.parquet"))
    file.rename(tmp_path / "lost")
    lines.limit(1).write.mode("append").parquet(f"{raw}/year=2021")
    lines.limit(1).write.parquet(f"{raw}/year=2022")
    again = ingest.ingest_sales_incremental(spark, lines, [2019, 2020, 2021, 2022], raw, RUN, "b2")
    assert {r["year"]: r["status"] for r in again.status.collect()} == {2019: "skipped", 2020: "ingested", 2021: "ingested", 2022: "ingested"}
    assert spark.read.parquet(raw).count() == 46


def test_repair_reloads_only_years_that_differ(spark, tmp_path):
    raw, lines = str(tmp_path / "raw"), yearly_lines(spark)
    stamped = ingest.stamp_sales_lines(lines, RUN, "b").withColumn("year", ingest.file_year("_source_file")).where("year is not null")
    damaged = stamped.where("year <> 2019 and not (year = 2020 and transaction_id = 't5')").unionByName(stamped.where("year = 2021 and transaction_id = 't2'"))
    lake.write_partitions(damaged, raw, "year")
    con = duckdb.connect()
    con.register("delivered_lines", stamped.select(*SALES_SOURCE_COLUMNS, "year").toPandas())
    con.register("landed_lines", damaged.select(*SALES_SOURCE_COLUMNS, "year").toPandas())
    expected = con.sql(repair.COMPARE_WITH_FILES_SQL).fetchall()
    sound = sorted(p.name for p in (tmp_path / "raw" / "year=2022").iterdir())
    report = repair.repair_partitions(spark, lines, raw, RUN, "b2")
    columns = ["year", "delivered_rows", "landed_rows", "lost_rows", "extra_rows", "status"]
    assert_same_rows(report.columns, [tuple(r) for r in report.collect()], columns, expected)
    assert {r["year"]: r["status"] for r in report.collect()} == {2019: "missing", 2020: "damaged", 2021: "damaged", 2022: "sound"}
    assert sorted(p.name for p in (tmp_path / "raw" / "year=2022").iterdir()) == sound
    assert {r["status"] for r in repair.repair_partitions(spark, lines, raw, RUN, "b3").collect()} == {"sound"}


def test_one_new_year_gives_its_own_rows(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/transfer_records.parquet")
    everything = [tuple(r) for r in reissues.reissued_sales(lines).collect()]
    years = sorted({r[1] for r in everything})[:2]
    for year in years:
        assert sorted(tuple(r) for r in reissues.reissued_sales(lines, year).collect()) == sorted(r for r in everything if r[1] == year)
    assert years
