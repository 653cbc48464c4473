"""Staging: raw sales and bank-rate lines into typed, cleaned rows.

Every function is a single projection (no shuffle, no filter unless stated), so
Catalyst collapses a chain of them into one scan-side stage and pushes column
pruning into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.functions import codes, keys, parse, text

# ---------------------------------------------------------------------------
# Lineage


def iso_timestamp(run_ts: dt.datetime) -> str:
    """ISO-8601 text in UTC for a run timestamp (naive means UTC)."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc).isoformat()


def batch_id_for(run_ts: dt.datetime) -> str:
    """Batch id of a run: its UTC time as ``%Y%m%dT%H%M%S``."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y%m%dT%H%M%S")


def add_lineage(df: DataFrame, run_ts: dt.datetime, batch_id: str, *,
                source_file: str | None = None, source_column: str | None = "source_file",
                source_name: str = "_source_file") -> DataFrame:
    """Stamp rows with ``_ingested_at``, a source column and ``_batch_id``.

    The source is a fixed name (``source_file``) or, for multi-file input, the
    value of ``source_column`` per row. Other columns are left untouched.
    """
    src = F.lit(source_file) if source_file is not None else F.col(source_column)
    return df.withColumns({
        "_ingested_at": F.lit(iso_timestamp(run_ts)),
        source_name: src,
        "_batch_id": F.lit(batch_id),
    })


# ---------------------------------------------------------------------------
# Sales


def coerce_price(df: DataFrame, column: str = "price_paid") -> DataFrame:
    """Replace price text by its whole-number value; unparseable text becomes NULL."""
    return df.withColumn(column, parse.digits_to_long(column))


def decode_codes(df: DataFrame) -> DataFrame:
    """Property type, new-build flag and tenure codes as labels and a boolean."""
    return df.select(
        "*",
        codes.property_type_label("property_type").alias("property_type_label"),
        codes.new_build_flag("old_new").alias("is_new_build"),
        codes.estate_type_label("duration").alias("estate_type"),
    )


def clean_address(df: DataFrame) -> DataFrame:
    """Trim address text, blanks to NULL, postcode upper-cased."""
    cleaned = {c: text.clean_text(c) for c in text.ADDRESS_TEXT_COLUMNS}
    cleaned["postcode"] = text.clean_postcode("postcode")
    return df.withColumns(cleaned)


def stage_sales(raw: DataFrame, keep: dict[str, str] | None = None) -> DataFrame:
    """Typed, cleaned and decoded sale rows with a hashed transaction key.

    One row per raw line: no filter and no de-duplication (the staging tests report
    repeats rather than hide them). ``ppd_category_type``, ``record_status`` and the
    source file are dropped unless ``keep`` maps raw columns to pass through (raw
    name to output name).
    """
    passthrough = [F.col(src).alias(dst) for src, dst in (keep or {}).items()]
    return raw.select(
        keys.md5_key("transaction_id").alias("transaction_sk"),
        F.col("transaction_id").alias("original_transaction_id"),
        parse.digits_to_decimal("price_paid").alias("price_paid"),
        parse.sale_date("date_of_transfer").alias("date_of_transfer"),
        codes.property_type_label("property_type").alias("property_type"),
        codes.new_build_flag("old_new").alias("is_new_build"),
        codes.estate_type_label("duration").alias("estate_type"),
        *[text.clean_text(c).alias(c) for c in text.ADDRESS_TEXT_COLUMNS],
        text.clean_postcode("postcode").alias("postcode"),
        *passthrough,
    )


def with_sale_keys(staged: DataFrame) -> DataFrame:
    """Add ``location_sk`` (hash of postcode) and ``property_nk`` (hash of address)."""
    return staged.withColumns({
        "location_sk": keys.md5_key("postcode"),
        "property_nk": keys.property_key("paon", "saon", "street", "postcode"),
    })


# ---------------------------------------------------------------------------
# Bank rate


def parse_bank_rates(obs: DataFrame) -> DataFrame:
    """Name the two columns of the rate file by position and type them.

    ``rate_date`` comes from ``d MMM yyyy`` text and ``rate_value`` from the number;
    failures are NULL and nothing is dropped here.
    """
    date_col, value_col = obs.columns[0], obs.columns[1]
    return obs.select(
        parse.rate_date(date_col).alias("rate_date"),
        parse.number_to_double(value_col).alias("rate_value"),
    )


def drop_incomplete(rates: DataFrame) -> DataFrame:
    """Drop rate lines without a usable date or rate; repeats are kept."""
    return rates.dropna(subset=["rate_date", "rate_value"])


def stage_rates(rates: DataFrame) -> DataFrame:
    """Rate in percent (4 decimals) and as a fraction (6 decimals), half-up rounded."""
    pct = F.round(F.col("rate_value").try_cast("decimal(20,10)"), 4).try_cast("decimal(8,4)")
    return rates.select(
        F.col("rate_date").cast("date").alias("rate_date"),
        pct.alias("rate_value_percent"),
        F.round(pct / F.lit(100), 6).try_cast("decimal(8,6)").alias("rate_value_decimal"),
    )


def staged_rates_from_obs(obs: DataFrame) -> DataFrame:
    """The rate file as staged rows: parse, drop incomplete lines, type."""
    return stage_rates(drop_incomplete(parse_bank_rates(obs)))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their own names)

STAGED_SALES_SQL = r"""
SELECT
  md5(transaction_id) AS transaction_sk,
  transaction_id AS original_transaction_id,
  CASE WHEN regexp_full_match(trim(price_paid), '[0-9]+')
       THEN TRY_CAST(trim(price_paid) AS DECIMAL(18,2)) END AS price_paid,
  CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
       THEN TRY_CAST(substr(date_of_transfer, 1, 10) AS DATE) END AS date_of_transfer,
  CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached'
       WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other'
       ELSE 'Unknown' END AS property_type,
  CASE old_new WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS is_new_build,
  CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' ELSE 'Unknown' END AS estate_type,
  NULLIF(trim(paon), '') AS paon,
  NULLIF(trim(saon), '') AS saon,
  NULLIF(trim(street), '') AS street,
  NULLIF(trim(locality), '') AS locality,
  NULLIF(trim(town_city), '') AS town_city,
  NULLIF(trim(district), '') AS district,
  NULLIF(trim(county), '') AS county,
  upper(NULLIF(trim(postcode), '')) AS postcode
FROM transfer_records
"""

STAGED_RATES_SQL = r"""
SELECT rate_date,
       CAST(round(CAST(rate_value AS DECIMAL(20,10)), 4) AS DECIMAL(8,4)) AS rate_value_percent,
       CAST(round(CAST(round(CAST(rate_value AS DECIMAL(20,10)), 4) AS DECIMAL(8,4)) / 100, 6)
            AS DECIMAL(8,6)) AS rate_value_decimal
FROM (
  SELECT CAST(try_strptime(trim(date), '%d %b %Y') AS DATE) AS rate_date,
         CASE WHEN regexp_full_match(trim(iumabedr), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(iumabedr) AS DOUBLE) END AS rate_value
  FROM bank_rate_obs
) WHERE rate_date IS NOT NULL AND rate_value IS NOT NULL
"""

# Staged sales with both dimension keys, the base of the marts.
KEYED_SALES_SQL = f"""
SELECT *, md5(postcode) AS location_sk,
       md5(coalesce(paon, '') || '-' || coalesce(saon, '') || '-' || coalesce(street, '')
           || '-' || coalesce(postcode, '')) AS property_nk
FROM ({STAGED_SALES_SQL})
"""

STAGE_SALES_SQL = STAGED_SALES_SQL
STAGE_RATES_SQL = STAGED_RATES_SQL

DECODE_CODES_SQL = r"""
SELECT transaction_id,
  CASE property_type WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-Detached'
       WHEN 'T' THEN 'Terraced' WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other'
       ELSE 'Unknown' END AS property_type,
  CASE old_new WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS is_new_build,
  CASE duration WHEN 'F' THEN 'Freehold' WHEN 'L' THEN 'Leasehold' ELSE 'Unknown' END AS estate_type
FROM transfer_records
"""

CLEAN_TEXT_SQL = r"""
SELECT transaction_id,
  NULLIF(trim(paon), '') AS paon, NULLIF(trim(saon), '') AS saon,
  NULLIF(trim(street), '') AS street, NULLIF(trim(locality), '') AS locality,
  NULLIF(trim(town_city), '') AS town_city, NULLIF(trim(district), '') AS district,
  NULLIF(trim(county), '') AS county, upper(NULLIF(trim(postcode), '')) AS postcode
FROM transfer_records
"""

COERCE_NUMERIC_SQL = r"""
SELECT transaction_id, price_paid AS price_text,
  CASE WHEN regexp_full_match(trim(price_paid), '[0-9]+')
       THEN TRY_CAST(trim(price_paid) AS BIGINT) END AS price_paid
FROM transfer_records
"""

SURROGATE_KEYS_SQL = r"""
SELECT transaction_id, md5(transaction_id) AS transaction_sk,
       md5(upper(NULLIF(trim(postcode), ''))) AS location_sk
FROM transfer_records
"""

PROPERTY_KEY_SQL = r"""
SELECT transaction_id,
  md5(coalesce(NULLIF(trim(paon), ''), '') || '-' || coalesce(NULLIF(trim(saon), ''), '') || '-'
      || coalesce(NULLIF(trim(street), ''), '') || '-'
      || coalesce(upper(NULLIF(trim(postcode), '')), '')) AS property_nk
FROM transfer_records
"""

DROP_INCOMPLETE_SQL = r"""
SELECT * FROM (
  SELECT CAST(try_strptime(trim(date), '%d %b %Y') AS DATE) AS rate_date,
         CASE WHEN regexp_full_match(trim(iumabedr), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(iumabedr) AS DOUBLE) END AS rate_value
  FROM bank_rate_obs
) WHERE rate_date IS NOT NULL AND rate_value IS NOT NULL
"""
