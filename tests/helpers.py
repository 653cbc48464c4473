"""Comparison helpers: DuckDB expected-result SQL against Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(data_dir)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, ordered=False):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual_rows]
        e = [tuple(_norm(v) for v in r) for r in expected_rows]
        assert a == e, next((i, x, y) for i, (x, y) in enumerate(zip(a, e)) if x != y) if len(a) == len(e) else (len(a), len(e))
        return
    a, e = normalize(actual_rows), normalize(expected_rows)
    if a != e:
        ca, ce = Counter(a), Counter(e)
        extra, missing = list((ca - ce).items())[:5], list((ce - ca).items())[:5]
        raise AssertionError(f"rows differ: {len(a)} vs {len(e)}; extra={extra} missing={missing}")


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False):
    cols, rows = duck_rows(data_dir, sql)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows, ordered)
