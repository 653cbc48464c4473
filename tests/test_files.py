"""CSV readers, the partitioned raw zone and table publication (hand-made files)."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conveyance.functions import parse
from conveyance.sources import lake


def _write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def _line(*fields):
    return ",".join('"' + f.replace('"', '""') + '"' if f is not None else "" for f in fields)


def test_dynamic_partition_writes_leave_other_years(spark, tmp_path):
    root = str(tmp_path / "raw")
    df = spark.createDataFrame([(1, 2001), (2, 2002), (3, 2002)], "v int, year int")
    lake.write_partitions(df, root, "year")
    lake.write_partitions(spark.createDataFrame([(9, 2002)], "v int, year int"), root, "year")
    lake.write_partitions(spark.createDataFrame([], "v int, year int"), root, "year")
    got = sorted(tuple(r) for r in lake.read_partitioned(spark, root).collect())
    assert got == [(1, 2001), (9, 2002)]
    assert lake.list_partition_values(spark, root, "year") == ["2001", "2002"]
    assert lake.list_partitions(spark, str(tmp_path / "missing"), "year").count() == 0


def test_replace_partition_counts_rows(spark, tmp_path):
    root = str(tmp_path / "rates")
    assert lake.replace_partition(spark.range(5).toDF("v"), root, "dataset", "historical") == 5
    assert lake.replace_partition(spark.range(3).toDF("v"), root, "dataset", "historical") == 3
    assert spark.read.parquet(f"{root}/dataset=historical").count() == 3


def test_failed_publication_keeps_the_previous_table(spark, tmp_path):
    root = str(tmp_path / "table")
    lake.publish_table(spark.range(3).toDF("v"), root)
    failing = spark.range(3).toDF("v").select(
        F.when(F.col("v") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception):
        lake.publish_table(failing, root)
    assert lake.read_published(spark, root).count() == 3


def test_ragged_file_fails_its_column_count_and_can_be_withheld(spark, tmp_path):
    from conveyance.plans import ingest
    fields = ["{1}", "100", "2024-01-01 00:00", "P1 1AA", "T", "N", "F", "1", None, "S", None,
              "T", "D", "C", "A", "A"]
    good = _write(tmp_path / "in" / "pp-2023.csv", _line(*fields) + "\n")
    ragged = _write(tmp_path / "in" / "pp-2024.csv",
                    _line(*fields) + "\n" + _line(*(fields + ["extra"])) + "\n")
    root = str(tmp_path / "raw")
    res = ingest.ingest_sales_files(spark, [good, ragged], root, dt.datetime(2025, 1, 1), "b",
                                    on_error="reject")
    counts = {r["scope"]: (r["observed"], r["passed"]) for r in res.report.collect()
              if r["check"] == "column_count"}
    assert counts == {"pp-2023.csv": (19.0, True), "pp-2024.csv": (20.0, False)}
    assert lake.list_partition_values(spark, root, "year") == ["2023"]


def test_digits_followed_by_a_line_end_are_no_number(spark):
    row = spark.createDataFrame([("123\n", "1.5\n")], "a string, b string").select(
        parse.digits_to_long("a"), parse.number_to_double("b")).first()
    assert tuple(row) == (None, None)
