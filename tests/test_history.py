"""Type-2 history merge rules, the replay by file year, and point-in-time lookup."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from conveyance.operators import temporal

SCHEMA = "property_nk string, estate_type string, is_new_build boolean, paon string, postcode string, price_paid int"
T1, T2, T3 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)
WATCHED = ["estate_type", "is_new_build", "paon", "postcode"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], str(r[-3])))


def test_merge_rules(spark):
    first = spark.createDataFrame([
        ("new", "Freehold", False, "1", "A1 1AA", 100),
        ("changed", "Freehold", False, "2", "A1 1AA", 100),
        ("unwatched", "Freehold", False, "3", "A1 1AA", 100),
        ("absent", "Leasehold", None, "4", None, 100),
        ("null_to_value", "Freehold", None, "5", "A1 1AA", 100)], SCHEMA)
    h1 = temporal.scd2_merge(None, first.where(F.col("property_nk") != "new"), "property_nk",
                             WATCHED, T1)
    second = spark.createDataFrame([
        ("new", "Freehold", False, "1", "A1 1AA", 100),
        ("changed", "Leasehold", False, "2", "A1 1AA", 100),
        ("unwatched", "Freehold", False, "3", "A1 1AA", 999),
        ("null_to_value", "Freehold", True, "5", "A1 1AA", 100)], SCHEMA)
    h2 = temporal.scd2_merge(h1.drop("is_current"), second, "property_nk", WATCHED, T2)
    got = {(r["property_nk"], r["valid_from"]): r for r in h2.collect()}
    assert got[("new", T2)]["valid_to"] is None
    assert got[("changed", T1)]["valid_to"] == T2 and not got[("changed", T1)]["is_current"]
    assert got[("changed", T2)]["estate_type"] == "Leasehold" and got[("changed", T2)]["is_current"]
    assert got[("unwatched", T1)]["price_paid"] == 100 and got[("unwatched", T1)]["valid_to"] is None
    assert ("unwatched", T2) not in got
    assert got[("absent", T1)]["valid_to"] is None
    assert got[("null_to_value", T1)]["valid_to"] == T2
    assert got[("null_to_value", T2)]["is_new_build"] is True
    # Repeating the run with the same input at a later time changes nothing.
    h3 = temporal.scd2_merge(h2.drop("is_current"), second, "property_nk", WATCHED, T3)
    assert _rows(h3) == _rows(h2)


def test_run_at_or_before_an_open_version_is_rejected(spark):
    rows = spark.createDataFrame([("k", "Freehold", False, "1", "A", 1)], SCHEMA)
    h1 = temporal.scd2_merge(None, rows, "property_nk", WATCHED, T2)
    with pytest.raises(Exception, match="not after"):
        temporal.scd2_merge(h1.drop("is_current"), rows, "property_nk", WATCHED, T1).collect()


def _replay_brute_force(pdf: pd.DataFrame) -> set:
    """Versions (key, valid_from, valid_to) by replaying years one by one in pandas."""
    pdf = pdf.assign(year=pdf.source_file.str.extract(r"(\d{4})")[0].astype(int))
    open_state, versions = {}, []
    for year in range(1995, 2026):
        upto = pdf[pdf.year <= year].copy()
        upto["missing"] = upto.date_of_transfer.isna()
        upto = upto.sort_values(["property_nk", "missing", "date_of_transfer", "transaction_sk"],
                                ascending=[True, True, False, True])
        latest = upto.drop_duplicates("property_nk")
        run = dt.datetime(year + 1, 1, 1)
        for r in latest.itertuples():
            watched = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in WATCHED)
            if r.property_nk not in open_state:
                open_state[r.property_nk] = (watched, run)
            elif open_state[r.property_nk][0] != watched:
                versions.append((r.property_nk, open_state[r.property_nk][1], run))
                open_state[r.property_nk] = (watched, run)
    versions += [(k, start, None) for k, (_, start) in open_state.items()]
    return set(versions)
