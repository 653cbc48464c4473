"""Time-aware operators: as-of join, latest row per key, type-2 history merge.

Spark has no ASOF join and an inequality join plans as a nested loop, so the as-of
join turns the step series into a day calendar and equi-joins on the date. The
latest-row and history operators are aggregations and joins keyed on the entity,
never unpartitioned windows over the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conveyance.functions import parse

# Largest day calendar that is broadcast to every task (about 50 MB of rows); a
# longer series is shuffle-joined instead.
CALENDAR_BROADCAST_MAX_DAYS = 2_000_000


def step_calendar(steps: DataFrame, date_col: str, value_col: str) -> tuple[DataFrame, dict]:
    """Expand an irregular step series into one row per day it is in force.

    Dates carrying several values keep the largest. A value holds from its date up
    to the day before the next date; the last one covers only its own date (the
    caller clamps later lookups onto it). Returns the calendar and its bounds.
    """
    per_date = (steps.where(F.col(date_col).isNotNull())
                .groupBy(date_col).agg(F.max(value_col).alias(value_col)))
    bounds = per_date.agg(
        F.min(date_col).alias("first"), F.max(date_col).alias("last"),
        F.count(F.lit(1)).alias("dates"),
    ).collect()[0].asDict()
    # The step series is small by nature (one row per distinct change date) and is
    # deduplicated above, so ordering it in a single window is cheap.
    nxt = F.lead(date_col).over(Window.orderBy(date_col))
    calendar = (per_date
                .withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col(date_col)))
                .select(F.explode(F.sequence(F.col(date_col), F.col("_until"))).alias("_day"),
                        F.col(date_col), F.col(value_col)))
    return calendar, bounds


def asof_by_day(left: DataFrame, left_date: str, steps: DataFrame, step_date: str,
                step_value: str, *, out_date: str | None = None,
                out_value: str | None = None) -> DataFrame:
    """Backward as-of join on dates: attach the latest step dated on or before.

    Inclusive (a row on a change date takes the new value), no key, no tolerance.
    Rows after the last step take the last value; rows before the first step, or
    with a NULL date, get NULLs. Every left row is kept exactly once.
    """
    out_date = out_date or step_date
    out_value = out_value or step_value
    calendar, bounds = step_calendar(steps, step_date, step_value)
    if not bounds["dates"]:
        return left.withColumns({
            out_date: F.lit(None).cast("date"),
            out_value: F.lit(None).cast(steps.schema[step_value].dataType),
        })
    calendar = calendar.select(
        F.col("_day"), F.col(step_date).alias(out_date), F.col(step_value).alias(out_value))
    days = (bounds["last"] - bounds["first"]).days + 1
    if days <= CALENDAR_BROADCAST_MAX_DAYS:
        calendar = F.broadcast(calendar)
    # ``least`` skips NULLs, so a NULL date must stay NULL explicitly.
    lookup = F.when(F.col(left_date).isNotNull(), F.least(F.col(left_date), F.lit(bounds["last"])))
    return (left.join(calendar, lookup == F.col("_day"), "left").drop("_day"))


def _latest_rank(date_col: str, tie_cols: list[str]) -> list[Column]:
    """Sort key, ascending = preferred: latest date first, NULL dates last."""
    d = F.col(date_col)
    return [
        d.isNull().alias("_date_missing"),
        (-F.unix_date(d)).alias("_date_desc"),
        *[F.col(c).alias(f"_tie_{i}") for i, c in enumerate(tie_cols)],
    ]


def latest_per_key(df: DataFrame, key_cols: list[str], date_col: str,
                   tie_cols: list[str], keep_cols: list[str] | None = None) -> DataFrame:
    """One row per key: latest ``date_col`` (NULLs last), ties by smallest ``tie_cols``.

    Implemented as a ``min`` over a struct (rank columns first, then the row), so
    the choice is deterministic and Spark pre-aggregates each task before the
    shuffle: a key holding a third of all rows still moves one row per task.
    """
    keep_cols = keep_cols or [c for c in df.columns if c not in key_cols]
    packed = F.struct(*_latest_rank(date_col, tie_cols),
                      *[F.col(c).alias(c) for c in keep_cols])
    best = df.groupBy(*key_cols).agg(F.min(packed).alias("_best"))
    return best.select(*key_cols, *[F.col("_best")[c].alias(c) for c in keep_cols])


def latest_so_far(df: DataFrame, key: str, step: str, date_col: str, tie_cols: list[str], keep_cols: list[str]) -> DataFrame:
    """For each row (one per ``key`` and ``step``), what :func:`latest_per_key` picks of the key's rows up to its step."""
    packed = F.struct(*_latest_rank(date_col, tie_cols), *[F.col(c).alias(c) for c in keep_cols])
    so_far = Window.partitionBy(key).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    return (df.select(key, step, F.min(packed).over(so_far).alias("_best"))
            .select(key, step, *[F.col("_best")[c].alias(c) for c in keep_cols]))


def latest_at_changes(lasting: DataFrame, passing: DataFrame, key: str, date_col: str, tie_cols: list[str], keep_cols: list[str],
                      after: str | None, first: str) -> DataFrame:
    """What :func:`latest_per_key` picks at each ``step`` that changes the rows of a key.

    Rows of ``lasting`` always hold, those of ``passing`` from the step ``since`` (null: always) up
    to before ``until`` (null: for ever). Steps up to ``after`` are left out; without it every key
    also has its rows at the step ``first``. A key without rows at a step is not in the result.
    Of rows that hold for the same time only the best is kept, so a key's list stays short.
    """
    packed = F.struct(*_latest_rank(date_col, tie_cols), *[F.col(c).alias(c) for c in keep_cols])
    lists = (passing.groupBy(key, "since", "until").agg(F.min(packed).alias("row"))
             .groupBy(key).agg(F.collect_list(F.struct("since", "until", "row")).alias("_passing")))
    if after is not None:
        lasting = lasting.join(lists.select(key), key, "left_semi")
    both = lasting.groupBy(key).agg(F.min(packed).alias("_lasting")).join(lists, key, "full_outer")
    changes = F.concat(F.array(F.lit(first if after is None else None)), F.coalesce(
        F.concat("_passing.since", "_passing.until"), F.array().cast("array<string>")))
    steps = F.array_distinct(F.filter(changes, lambda s: s > F.lit(after or "")))

    def best(step: Column) -> Column:
        held = F.filter("_passing", lambda p: (p["since"].isNull() | (p["since"] <= step)) & (p["until"].isNull() | (p["until"] > step)))
        return F.least("_lasting", F.array_min(F.transform(held, lambda p: p["row"])))

    return (both.select(key, F.explode(F.transform(steps, lambda s: F.struct(s.alias("step"), best(s).alias("row")))).alias("_s"))
            .where("_s.row is not null").select(key, "_s.step", *[F.col("_s.row")[c].alias(c) for c in keep_cols]))


# ---------------------------------------------------------------------------
# Type-2 history


def scd2_merge(history: DataFrame | None, incoming: DataFrame, key: str,
               watched: list[str], run_ts: dt.datetime,
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Merge the latest state of each key into a type-2 history.

    * a key absent from the history gets an open version from ``run_ts``;
    * a key whose open version differs (NULL-safely) in a watched column has it
      closed at ``run_ts`` and a new open version inserted;
    * keys without a watched difference, or absent from ``incoming``, are left as
      they were, even if unwatched columns changed.

    Validity is half-open ``[valid_from, valid_to)``, with ``valid_to`` NULL while
    open. A ``run_ts`` at or before an open version's start fails the job.
    """
    if history is None:
        ts = parse.timestamp_ntz_literal(run_ts)
        return incoming.withColumns({valid_from: ts, valid_to: F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)}).select(
            key, *[c for c in incoming.columns if c != key], valid_from, valid_to, "is_current")
    still_open = F.col(valid_to).isNull()
    merged = merge_open_versions(history.where(still_open), incoming, key, watched, run_ts, valid_from, valid_to)
    return history.where(~still_open).withColumn("is_current", F.lit(False)).select(*merged.columns).unionByName(merged)


def merge_open_versions(open_rows: DataFrame, incoming: DataFrame, key: str, watched: list[str], run_ts: dt.datetime,
                        valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The part of :func:`scd2_merge` that a run can change: open versions, merged with the latest
    state by one full outer join on ``key``. A key gives its old version, kept or closed, its
    new one, or both, so the join runs once and keeps how its sides are laid out."""
    ts = parse.timestamp_ntz_literal(run_ts)
    data_cols = [c for c in incoming.columns if c != key]
    never = F.lit(None).cast("timestamp_ntz")
    old = open_rows.select(key, F.struct(*data_cols, valid_from).alias("_old"))
    new = incoming.select(key, F.struct(*data_cols).alias("_new"))
    differs = F.lit(False)
    for c in watched:
        differs = differs | ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    replaced = F.col("_old").isNotNull() & F.col("_new").isNotNull() & differs
    started = F.when(F.col(f"_old.{valid_from}") >= ts, F.raise_error(
        F.lit(f"run_ts {run_ts} is not after an open version's valid_from"))).otherwise(F.col(f"_old.{valid_from}"))

    def version(side: str, since: Column, until: Column) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in data_cols], since.alias(valid_from), until.alias(valid_to))

    versions = F.array(
        F.when(F.col("_old").isNotNull(), version("_old", started, F.when(replaced, ts).otherwise(never))),
        F.when(F.col("_old").isNull() | replaced, version("_new", ts, never)))
    return (old.join(new, key, "full_outer").select(key, F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("_v"))
            .select(key, "_v.*").withColumn("is_current", F.col(valid_to).isNull()))
