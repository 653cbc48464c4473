"""The distributed exact median against a sort-and-pick over the same values."""

import random

import numpy as np
from pyspark.sql import functions as F

from conveyance.functions import stats


def _expected(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return float(np.median(vals))


def test_summaries_match_a_brute_force_median(spark):
    rng = random.Random(7)
    rows = []
    # A hot group spread over many buckets, with repeats.
    rows += [("hot", float(rng.choice([rng.randint(1, 10**7), 250000, 250000]))) for _ in range(5001)]
    rows += [("even", v) for v in (1.0, 2.0, 2.0, 5.0)]           # median 2.0
    rows += [("half", v) for v in (1.0, 2.0)]                     # median 1.5
    rows += [("signs", v) for v in (-3.5, 0.0, 0.0, 7.25, -1e-9)]  # negatives and zeros
    rows += [("nulls", None), ("nulls", None)]                     # no values at all
    rows += [("mixed", None), ("mixed", 9.0)]
    rows += [(None, 4.0), (None, 6.0)]                             # a NULL key is a group
    rows += [("tiny", v) for v in (1000.0, 1000.5, 1000.25)]       # one narrow bucket
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in stats.summarize_values(stats.value_counts(df, ["k"], "v"), ["k"]).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        r = got[k]
        assert r["median"] == _expected(values), k
        assert r["rows"] == len(values)
        assert r["valued"] == sum(v is not None for v in values)
        present = [v for v in values if v is not None]
        assert r["max_value"] == (max(present) if present else None)


def test_overall_summary_is_one_row_even_without_input(spark):
    df = spark.createDataFrame([], "v double")
    out = stats.summarize_values(stats.value_counts(df, [], "v"), []).collect()
    assert [tuple(r) for r in out] == [(0, 0, None, None)]
    df = spark.range(1, 10002).select(F.col("id").cast("double").alias("v"))
    out = stats.summarize_values(stats.value_counts(df, [], "v"), []).first()
    assert (out["rows"], out["median"], out["max_value"]) == (10001, 5001.0, 10001.0)


def test_rolled_up_counts_give_the_same_medians(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice("xyz"), float(rng.randint(1, 50))) for _ in range(800)]
    df = spark.createDataFrame(rows, "a string, b string, v double")
    fine = stats.value_counts(df, ["a", "b"], "v")
    rolled = {r["a"]: r["median"] for r in
              stats.summarize_values(stats.coarser_counts(fine, ["a"]), ["a"]).collect()}
    direct = {r["a"]: r["median"] for r in
              stats.summarize_values(stats.value_counts(df, ["a"], "v"), ["a"]).collect()}
    assert rolled == direct == {a: _expected([v for x, _, v in rows if x == a]) for a in "ab"}


def test_uncounted_values_give_the_same_summaries(spark):
    rng = random.Random(11)
    rows = [("a", rng.gauss(0, 40)) for _ in range(3001)] + [("a", 7.5)] * 400 + [("a", None)] * 30
    rows += [("b", -2.0), ("b", 3.0), ("none", None), ("none", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    counted = stats.summarize_values(stats.value_counts(df, ["k"], "v"), ["k"]).collect()
    single = stats.summarize_values(stats.single_values(df, ["k"], "v"), ["k"], 0.02, few_groups=True).collect()
    assert {tuple(r) for r in single} == {tuple(r) for r in counted}
