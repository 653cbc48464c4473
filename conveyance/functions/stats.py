"""Exact and approximate statistics used by the market figures."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative width of the value buckets used by the distributed median: a bucket
# spans values within 0.1% of each other, so the distinct values inside one bucket
# are few whatever the number of rows.
MEDIAN_BUCKET_WIDTH = 1e-3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_long(c: Column | str) -> Column:
    """Truncate toward zero, as Python's ``int()`` does."""
    return _col(c).cast("long")


def approx_median(c: Column | str, accuracy: int = 10000) -> Column:
    """Median with rank error at most count / accuracy (Greenwald-Khanna sketch)."""
    return F.percentile_approx(_col(c).cast("double"), F.lit(0.5), F.lit(accuracy))


def approx_distinct(c: Column | str, lg_config_k: int = 14) -> Column:
    """Distinct count from a mergeable HLL sketch (about 0.8% standard error at k=14).

    The sketch is exact in practice for small counts (it keeps a coupon list until
    it fills), and partial sketches merge map-side, so no distinct values shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(_col(c), F.lit(lg_config_k)))


def _bucket(v: Column, width: float) -> Column:
    """Monotone bucket number of a double: log-spaced, signs kept apart."""
    step = F.lit(math.log1p(width))
    pos = F.lit(1_000_000) + F.floor(F.log(v) / step)
    neg = F.lit(-1_000_000) - F.floor(F.log(-v) / step)
    return F.when(v > 0, pos).when(v < 0, neg).otherwise(F.lit(0)).cast("long")


def _rank_in(rank: str, lo: str, hi: str) -> Column:
    """Whether 1-based rank ``rank`` falls in the half-open count range (lo, hi]."""
    return (F.col(rank) > F.col(lo)) & (F.col(rank) <= F.col(hi))


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[k]) for k in keys], F.lit(True))


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows per (group, value) as ``(keys..., _v, _n)``, NULL values included.

    The one pre-aggregation every per-group price figure derives from: it is
    combined map-side and shuffled by group and value together, so a hot group is
    spread over many tasks. Coarser groupings re-aggregate it instead of rescanning.
    """
    return (df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))


def coarser_counts(vc: DataFrame, keys: list[str]) -> DataFrame:
    """Value counts of a finer grouping rolled up to ``keys``."""
    return vc.groupBy(*keys, "_v").agg(F.sum("_n").alias("_n"))


def single_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Like :func:`value_counts`, but a row for each row of ``df``: nothing is counted yet.

    For values that are nearly all different, as counting them would keep each in a task's
    memory. Only for :func:`summarize_values` with ``few_groups``.
    """
    return df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"), F.lit(1).cast("long").alias("_n"))


def summarize_values(vc: DataFrame, keys: list[str],
                     width: float = MEDIAN_BUCKET_WIDTH, few_groups: bool = False) -> DataFrame:
    """Per group, from value counts: ``rows`` (NULL values included), ``valued``
    (non-NULL values), ``max_value`` and the exact ``median`` of the values.

    The median is the mean of the two middle values for even counts and NULL when
    a group has no values. It is found by a distributed selection, so no task ever
    holds a whole group, however hot:

    1. count per (group, log-bucket of relative width 0.1%) and take running totals
       over the group's buckets (a window over at most a few thousand buckets);
    2. keep only the buckets holding the middle ranks and rank the distinct values
       inside them (a window over the few values of one narrow bucket).

    The other figures ride along as window totals, so the result comes out of that
    one pipeline with no join back. ``keys`` may be empty for one overall row
    (always returned, with ``rows`` 0 on empty input). NULL keys form a group.

    With ``few_groups`` every task gets the middle buckets of all groups, so that the values
    are not shuffled, and ``vc`` may hold a value several times (see :func:`single_values`).
    """
    keys = list(keys)
    gkeys = keys or ["_all"]
    counts = vc if keys else vc.withColumn("_all", F.lit(0))
    counts = counts.withColumn("_b", F.when(F.col("_v").isNotNull(), _bucket(F.col("_v"), width)))
    buckets = counts.groupBy(*gkeys, "_b").agg(F.sum("_n").alias("_bn"),
                                               F.max("_v").alias("_bmax"))
    group = Window.partitionBy(*gkeys)
    running = group.orderBy(F.asc_nulls_first("_b")).rowsBetween(Window.unboundedPreceding, 0)
    valued_n = F.when(F.col("_b").isNotNull(), F.col("_bn")).otherwise(F.lit(0))
    buckets = buckets.withColumns({
        "_after": F.sum(valued_n).over(running),
        "_valued": F.sum(valued_n).over(group),
        "_rows": F.sum("_bn").over(group),
        "_max": F.max("_bmax").over(group),
    }).withColumns({
        "_before": F.col("_after") - valued_n,
        "_k1": F.floor((F.col("_valued") + 1) / 2),
        "_k2": F.floor(F.col("_valued") / 2) + 1,
    })
    # The NULL bucket is always kept so that groups without values still appear.
    targets = buckets.where(F.col("_b").isNull() | _rank_in("_k1", "_before", "_after")
                            | _rank_in("_k2", "_before", "_after")).select(
        *gkeys, "_b", "_before", "_k1", "_k2", "_rows", "_valued", "_max")
    t, c = (F.broadcast(targets) if few_groups else targets).alias("t"), counts.alias("c")
    # Join on the real keys and the bucket; a constant key would be folded away.
    cand = c.join(t, _same_keys(c, t, keys + ["_b"]), "inner").select(
        *[F.col(f"t.{k}").alias(k) for k in gkeys], F.col("t._b").alias("_b"), "c._v", "c._n",
        "t._before", "t._k1", "t._k2", "t._rows", "t._valued", "t._max")
    if few_groups:
        cand = cand.groupBy(*[name for name in cand.columns if name != "_n"]).agg(F.sum("_n").alias("_n"))
    within = Window.partitionBy(*gkeys, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, 0)
    cand = cand.withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    cand = cand.withColumn("_from", F.col("_upto") - F.col("_n"))
    valued_row = F.col("_b").isNotNull()
    pick1 = F.when(valued_row & _rank_in("_k1", "_from", "_upto"), F.col("_v"))
    pick2 = F.when(valued_row & _rank_in("_k2", "_from", "_upto"), F.col("_v"))
    out = cand.groupBy(*gkeys).agg(
        F.max("_rows").cast("long").alias("rows"), F.max("_valued").cast("long").alias("valued"),
        F.max("_max").alias("max_value"),
        ((F.max(pick1) + F.max(pick2)) / 2).alias("median"))
    if keys:
        return out
    # A single overall row, even when there was no input at all.
    return out.agg(F.coalesce(F.max("rows"), F.lit(0)).cast("long").alias("rows"),
                   F.coalesce(F.max("valued"), F.lit(0)).cast("long").alias("valued"),
                   F.max("max_value").alias("max_value"), F.max("median").alias("median"))


def median_by(df: DataFrame, keys: list[str], value: str, out: str = "median",
              width: float = MEDIAN_BUCKET_WIDTH) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (see :func:`summarize_values`);
    groups without values are absent."""
    summary = summarize_values(value_counts(df, keys, value), keys, width)
    return summary.where(F.col("median").isNotNull()).select(*keys, F.col("median").alias(out))


def with_median(agg: DataFrame, df: DataFrame, keys: list[str], value: str,
                out: str = "median") -> DataFrame:
    """``agg`` (one row per group of ``keys``) with the exact median of ``value``
    attached by a NULL-safe left join on the keys (NULL when a group has none)."""
    med = median_by(df, keys, value, out)
    if not keys:
        # One overall value: attached as a scalar subquery, not a join.
        return agg.withColumn(out, med.select(F.max(out)).scalar())
    m = med.alias("m")
    a = agg.alias("a")
    return a.join(m, _same_keys(a, m, keys), "left").select("a.*", F.col(f"m.{out}"))
