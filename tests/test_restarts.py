"""Jobs that were stopped, repeated or cut into other batches end with the same tables."""

import datetime as dt
import itertools

import pytest
from conveyance.plans import ingest, refresh
from conveyance.sources import lake
from tests.sample_rows import rates_df, sales_df

RUN = dt.datetime(2025, 1, 1, 6)
STATE = "property_nk string, estate_type string, is_new_build boolean, paon string, postcode string"


def test_monthly_refresh_twice(spark, tmp_path):
    docs = spark.createDataFrame([("cpx01", '{"links": {"latest_version": {"href": "v1"}}}')], "dataset_id string, body string")
    versions = spark.createDataFrame([("v1", '{"downloads": {"csv": {"href": "f.csv"}}}')], "href string, body string")
    index = spark.createDataFrame([("cpx01", 1.0, "2021-01", "Q")], "dataset_id string, v4_0 double, time string, uk_only string")
    for _ in range(2):
        status = refresh.monthly_refresh(spark, sales_df(spark), rates_df(spark), docs, versions, index, str(tmp_path), RUN, "b",
                                         years=[2021])
        assert {r["status"] for r in status.collect()} == {"success"}


def test_full_history_then_single_years(spark, tmp_path):
    # Made-up lines: a late one, one with an unusable date and one without.
    rows = [("a", "2015-03-01 00:00"), ("b", "2016-01-01 00:00"), ("c", "31/12/2015"), ("d", "")]
    lines = ["".join(['"', '","'.join([i, "100", date, *["x"] * 13]), '"']) for i, date in rows]
    (tmp_path / "pp-complete.csv").write_text("\n".join(lines) + "\n")
    raw = str(tmp_path / "raw")
    for _ in range(2):
        done = ingest.ingest_full_history(spark, str(tmp_path / "pp-complete.csv"), raw, RUN, "b")
        assert {(r["transaction_id"], r["year"], r["_source_file"]) for r in done.data.collect()} == {
            (i, y, "pp-complete.csv") for i, y in (("a", 2015), ("b", 2016), ("c", None), ("d", None))}
        assert done.extra["undated_lines"] == 2
        assert lake.list_partition_values(spark, raw, "year") == ["2015", "2016"]
    (tmp_path / "raw" / "year=__HIVE_DEFAULT_PARTITION__").mkdir()
    more = ingest.ingest_sales_incremental(spark, sales_df(spark), [2015, 2021], raw, RUN, "b")
    assert [r["status"] for r in more.status.orderBy("year").collect()] == ["skipped", "ingested"]
