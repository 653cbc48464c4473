"""File streams: restarts neither lose nor repeat files; replayed batches are no-ops."""

import datetime as dt

from pyspark.sql import functions as F
from conveyance.streaming import sales_files
from tests.sample_rows import sale

RUN = dt.datetime(2025, 1, 1, 6)


def _csv_line(row):
    return ",".join('"' + v + '"' if v is not None else "" for v in row[:16])


def _write_sales_file(tmp_path, name, rows):
    (tmp_path / "landing").mkdir(exist_ok=True)
    (tmp_path / "landing" / name).write_text("\n".join(_csv_line(r) for r in rows) + "\n")


def test_sales_file_stream_survives_restarts(spark, tmp_path):
    raw, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    landing = str(tmp_path / "landing")
    # Made-up lines; the repeated line must be kept twice.
    a = [sale("a1", "100", "2020-01-01 00:00", "P"), sale("a1", "100", "2020-01-01 00:00", "P")]
    b = [sale("b1", "x", "2021-02-02 00:00", "P")]
    _write_sales_file(tmp_path, "pp-2020.csv", a)
    sales_files.run_sales_file_stream(spark, landing, raw, ckpt, RUN, "b")
    sales_files.run_sales_file_stream(spark, landing, raw, ckpt, RUN, "b")
    _write_sales_file(tmp_path, "pp-2021.csv", b)
    sales_files.run_sales_file_stream(spark, landing, raw, ckpt, RUN, "b")
    got = sorted((r["transaction_id"], r["price_paid"], r["year"], r["_source_file"])
                 for r in spark.read.parquet(raw).collect())
    assert got == [("a1", 100, 2020, "pp-2020.csv"), ("a1", 100, 2020, "pp-2020.csv"),
                   ("b1", None, 2021, "pp-2021.csv")]
