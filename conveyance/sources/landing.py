"""Typed landing tables: load by case-insensitive column name, append with defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.functions import parse
from conveyance.sources.tables import SALES_SOURCE_COLUMNS

# Target columns of the sales landing table and their types.
SALES_LANDING_SCHEMA = (
    [(c, "bigint" if c == "price_paid" else "string") for c in SALES_SOURCE_COLUMNS]
    + [("_ingested_at", "timestamp_ntz"), ("_source_file", "string"), ("_batch_id", "string"),
       ("_loaded_at", "timestamp_ntz")]
)


def iso_text_to_utc_ntz(c: Column) -> Column:
    """ISO-8601 text with a UTC offset (as the lineage stamp writes it) to its UTC
    wall time as ``timestamp_ntz``; unreadable text is NULL."""
    local = F.regexp_extract(c, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?)", 1)
    sign, hours, minutes = (F.regexp_extract(c, r":\d{2}(?:\.\d+)?([+-])(\d{2}):?(\d{2})$", k) for k in (1, 2, 3))
    ahead = F.coalesce(hours.try_cast("int") * 60 + minutes.try_cast("int"), F.lit(0))
    return F.timestamp_add("MINUTE", F.when(sign == "-", ahead).otherwise(-ahead),
                           F.nullif(local, F.lit("")).try_cast("timestamp_ntz"))


def _typed(c: Column, target_type: str) -> Column:
    if target_type == "bigint":
        return parse.digits_to_long(c)
    if target_type == "timestamp_ntz":
        return iso_text_to_utc_ntz(c.cast("string"))
    return c.cast(target_type)


def conform_by_name(df: DataFrame, target_schema, defaults: dict[str, Column] | None = None
                    ) -> DataFrame:
    """Project ``df`` onto a target schema, matching column names ignoring case.

    Source columns without a target are dropped; targets without a source take
    their default or NULL.
    """
    defaults = defaults or {}
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, typ in target_schema:
        src = by_lower.get(name.lower())
        if src is not None:
            cols.append(_typed(F.col(f"`{src}`"), typ).alias(name))
        elif name in defaults:
            cols.append(defaults[name].cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def load_landing_table(stamped: DataFrame, table_path: str, load_ts: dt.datetime) -> DataFrame:
    """Append stamped sales lines to the typed landing table; returns what was loaded."""
    loaded = conform_by_name(
        stamped, SALES_LANDING_SCHEMA,
        {"_loaded_at": parse.timestamp_ntz_literal(load_ts)})
    loaded.write.mode("append").parquet(table_path)
    return loaded


# ---------------------------------------------------------------------------
# Property register

REGISTER_COLUMNS = ("property_sk", "property_nk", "property_type", "old_new", "duration", "paon",
                    "saon", "street", "postcode", "town_city", "district", "county",
                    "valid_from", "valid_to", "is_current", "_loaded_at")
OPEN_END = dt.date(9999, 12, 31)


def append_with_defaults(register: DataFrame, new_properties: DataFrame, table_path: str,
                         load_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Append properties absent from the register with generated keys and defaults.

    ``new_properties`` holds one row per property_nk with the register's code and
    address columns. Rows whose key is already registered are skipped. Keys are
    ``max(existing key) + 1 + monotonically_increasing_id()``: unique and larger
    than every existing key without a global sort (not consecutive). Existing rows
    are never rewritten: the new rows are appended to ``table_path``.
    """
    absent = new_properties.join(register.select("property_nk"), "property_nk", "left_anti")
    max_sk = register.agg(F.coalesce(F.max("property_sk"), F.lit(0))).scalar()
    rows = absent.select(
        (max_sk + F.lit(1) + F.monotonically_increasing_id()).cast("long").alias("property_sk"),
        "property_nk", "property_type", "old_new", "duration", "paon", "saon", "street",
        "postcode", "town_city", "district", "county",
        F.lit(load_date).alias("valid_from"), F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"), parse.timestamp_ntz_literal(run_ts).alias("_loaded_at"))
    rows.write.mode("append").parquet(table_path)
    return rows


LOAD_LANDING_TABLES_SQL = f"""
SELECT transaction_id,
       CASE WHEN regexp_full_match(trim(price_paid), '[0-9]+')
            THEN TRY_CAST(trim(price_paid) AS BIGINT) END AS price_paid,
       {", ".join(SALES_SOURCE_COLUMNS[2:])},
       TIMESTAMP '2025-01-01 06:00:00' AS _ingested_at, source_file AS _source_file,
       '20250101T060000' AS _batch_id, TIMESTAMP '2025-01-01 07:00:00' AS _loaded_at
FROM transfer_records
"""
