"""Data-quality checks, validators and the staging data tests.

Every check yields rows of ``(check, scope, column_name, observed, severity,
passed)``. All checks of one table share a single aggregation (grouped by file or
dataset where the check is per file), and the per-group metrics are unpivoted into
report rows afterwards; the per-file median is the distributed selection of
``stats.median_by``, so no task holds a whole file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.functions import parse, stats
from conveyance.operators.staging import STAGED_RATES_SQL, STAGED_SALES_SQL

ERROR = "error"
WARNING = "warning"
EXPECTED_SALES_COLUMNS = 19  # sixteen source columns plus three lineage columns
NULL_FRACTION_COLUMNS = ("transaction_id", "price_paid", "date_of_transfer", "postcode")
MAX_NULL_FRACTION = 0.5
MEDIAN_PRICE_RANGE = (1_000, 10_000_000)
RATE_RANGE = (0.0, 20.0)
EXPECTED_INDEX_COLUMNS = ("v4_0", "time", "uk_only")

REPORT_COLUMNS = ("check", "scope", "column_name", "observed", "severity", "passed")


def _row(check: str, scope: Column, column: str | None, observed: Column, severity: str,
         passed: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"), scope.cast("string").alias("scope"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("double").alias("observed"), F.lit(severity).alias("severity"),
        passed.alias("passed"))


def _report(metrics: DataFrame, rows: list[Column]) -> DataFrame:
    return metrics.select(F.inline(F.array(*rows))).select(*REPORT_COLUMNS)


def _missing_text(c: str) -> Column:
    """A raw text field that reads as missing: NULL or an empty field."""
    return F.col(c).isNull() | (F.col(c).cast("string") == F.lit(""))


# ---------------------------------------------------------------------------
# Sales files


def sales_file_metrics(stamped: DataFrame, scope_col: str = "_source_file",
                       field_count_col: str | None = None) -> DataFrame:
    """One row per sales file with everything the sales checks need.

    ``stamped`` is the file's lines after lineage stamping, before any partition
    column. ``field_count_col``, when present, holds each line's parsed field
    count (from the CSV reader), so malformed lines show in the column count.
    """
    ncols = len([c for c in stamped.columns if c not in (field_count_col, "_corrupt_record")])
    if field_count_col:
        width = F.coalesce(F.max(F.when(F.col(field_count_col) != F.lit(16),
                                        F.col(field_count_col))) + F.lit(ncols - 16),
                           F.lit(ncols))
    else:
        width = F.lit(ncols)
    rows = stamped.select("*", F.col(scope_col).alias("scope"),
                          parse.digits_to_long("price_paid").alias("_price"))
    agg = rows.groupBy("scope").agg(
        F.count(F.lit(1)).alias("rows"),
        width.alias("width"),
        F.avg(_missing_text("transaction_id").cast("double")).alias("null_transaction_id"),
        F.avg(F.col("_price").isNull().cast("double")).alias("null_price_paid"),
        F.avg(_missing_text("date_of_transfer").cast("double")).alias("null_date_of_transfer"),
        F.avg(_missing_text("postcode").cast("double")).alias("null_postcode"),
    )
    return stats.with_median(agg, rows, ["scope"], "_price", "median_price")


def check_non_empty_sales(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [_row("non_empty", F.col("scope"), None, F.col("rows"), ERROR,
                                  F.col("rows") > 0)])


def check_column_count(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [_row("column_count", F.col("scope"), None, F.col("width"), ERROR,
                                  F.col("width") == F.lit(EXPECTED_SALES_COLUMNS))])


def check_null_fraction(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [
        _row("null_fraction", F.col("scope"), c, F.col(f"null_{c}"), ERROR,
             F.col(f"null_{c}") <= F.lit(MAX_NULL_FRACTION))
        for c in NULL_FRACTION_COLUMNS])


def check_median_range(metrics: DataFrame) -> DataFrame:
    lo, hi = MEDIAN_PRICE_RANGE
    priced = metrics.where(F.col("median_price").isNotNull())
    return _report(priced, [_row("median_range", F.col("scope"), "price_paid",
                                 F.col("median_price"), WARNING,
                                 F.col("median_price").between(lo, hi))])


def sales_report(metrics: DataFrame) -> DataFrame:
    """All sales-file checks: non-empty, column count, null fractions, median range."""
    lo, hi = MEDIAN_PRICE_RANGE
    scope, median = F.col("scope"), F.col("median_price")
    return _report(metrics, [
        _row("non_empty", scope, None, F.col("rows"), ERROR, F.col("rows") > 0),
        _row("column_count", scope, None, F.col("width"), ERROR, F.col("width") == F.lit(EXPECTED_SALES_COLUMNS)),
        *[_row("null_fraction", scope, c, F.col(f"null_{c}"), ERROR, F.col(f"null_{c}") <= F.lit(MAX_NULL_FRACTION))
          for c in NULL_FRACTION_COLUMNS],
        _row("median_range", scope, "price_paid", median, WARNING, median.between(lo, hi)),
    ]).where((F.col("check") != "median_range") | F.col("observed").isNotNull())


# ---------------------------------------------------------------------------
# Rates and index


def rates_metrics(kept_rates: DataFrame) -> DataFrame:
    lo, hi = RATE_RANGE
    v = F.col("rate_value")
    return kept_rates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_rates"),
        F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias("out_of_range"),
    )


def check_non_empty_rates(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [_row("non_empty", F.lit("rates"), None, F.col("rows"), ERROR,
                                  F.col("rows") > 0)])


def check_no_nulls(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [_row("no_nulls", F.lit("rates"), "rate_value", F.col("null_rates"),
                                  ERROR, F.col("null_rates") == 0)])


def check_value_range(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [_row("value_range", F.lit("rates"), "rate_value",
                                  F.col("out_of_range"), ERROR, F.col("out_of_range") == 0)])


def rates_report(metrics: DataFrame) -> DataFrame:
    return (check_non_empty_rates(metrics).unionByName(check_no_nulls(metrics))
            .unionByName(check_value_range(metrics)))


def index_metrics(index_obs: DataFrame, scope_col: str = "dataset_id") -> DataFrame:
    present = set(index_obs.columns)
    return index_obs.groupBy(F.col(scope_col).alias("scope")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.lit(1.0 if c in present else 0.0).alias(f"has_{c}") for c in EXPECTED_INDEX_COLUMNS])


def check_non_empty_index(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [_row("non_empty", F.col("scope"), None, F.col("rows"), ERROR,
                                  F.col("rows") > 0)])


def check_expected_columns(metrics: DataFrame) -> DataFrame:
    return _report(metrics, [
        _row("expected_columns", F.col("scope"), c, F.col(f"has_{c}"), WARNING,
             F.col(f"has_{c}") == F.lit(1.0))
        for c in EXPECTED_INDEX_COLUMNS])


def index_report(metrics: DataFrame) -> DataFrame:
    return check_non_empty_index(metrics).unionByName(check_expected_columns(metrics))


# ---------------------------------------------------------------------------
# Verdicts


@dataclass
class Validation:
    """The verdict of each load and, beside it, every check that led to it."""

    verdicts: DataFrame
    report: DataFrame


def validate_sales(metrics: DataFrame) -> Validation:
    report = sales_report(metrics)
    return Validation(verdicts(report, "source_file", metrics), report)


def validate_rates(metrics: DataFrame) -> Validation:
    report = rates_report(metrics)
    return Validation(verdicts(report, "scope", metrics.select(F.lit("rates").alias("scope"), "rows")), report)


def validate_index(metrics: DataFrame) -> Validation:
    report = index_report(metrics)
    return Validation(verdicts(report, "dataset_id", metrics), report)


def verdicts(report: DataFrame, scope_name: str, rows: DataFrame) -> DataFrame:
    """Per scope: row count, failed error and warning checks, and pass/fail.

    A failed warning alone still passes. ``rows`` maps ``scope`` to ``rows``.
    """
    counts = report.groupBy("scope").agg(
        F.count_if(~F.col("passed") & (F.col("severity") == F.lit(ERROR))).cast("int")
         .alias("errors_failed"),
        F.count_if(~F.col("passed") & (F.col("severity") == F.lit(WARNING))).cast("int")
         .alias("warnings_failed"))
    return (rows.select("scope", F.col("rows").cast("long").alias("rows"))
            .join(counts, "scope", "left")
            .select(F.col("scope").alias(scope_name), "rows",
                    F.coalesce("errors_failed", F.lit(0)).alias("errors_failed"),
                    F.coalesce("warnings_failed", F.lit(0)).alias("warnings_failed"),
                    (F.coalesce("errors_failed", F.lit(0)) == 0).alias("passed")))


# ---------------------------------------------------------------------------
# Staging data tests


def _duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-NULL values that occur more than once (one row)."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column)
           .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return dup.agg(F.count(F.lit(1)).alias("observed"))


def check_unique(staged_sales: DataFrame, staged_rates: DataFrame) -> DataFrame:
    parts = []
    for model, df, column in (("stage_sales", staged_sales, "transaction_sk"),
                              ("stage_rates", staged_rates, "rate_date")):
        obs = _duplicated_values(df, column)
        parts.append(_report(obs, [_row("unique", F.lit(model), column, F.col("observed"),
                                        ERROR, F.col("observed") == 0)]))
    return parts[0].unionByName(parts[1])


NOT_NULL_COLUMNS = (("stage_sales", ("transaction_sk", "price_paid", "date_of_transfer")),
                    ("stage_rates", ("rate_date", "rate_value_percent")))


def check_not_null(staged_sales: DataFrame, staged_rates: DataFrame) -> DataFrame:
    parts = []
    for model, columns in NOT_NULL_COLUMNS:
        df = staged_sales if model == "stage_sales" else staged_rates
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(_report(nulls, [_row("not_null", F.lit(model), c, F.col(c), ERROR,
                                          F.col(c) == 0) for c in columns]))
    return parts[0].unionByName(parts[1])


def run_staging_tests(staged_sales: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """The seven staging tests as (test_name, model, column_name, failures, status)."""
    report = check_unique(staged_sales, staged_rates).unionByName(
        check_not_null(staged_sales, staged_rates))
    return report.select(
        F.col("check").alias("test_name"), F.col("scope").alias("model"), "column_name",
        F.col("observed").cast("long").alias("failures"),
        F.when(F.col("passed"), F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB)

_SALES_FILE_METRICS = r"""
SELECT source_file AS scope, count(*) AS rows,
  avg(CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 1.0 ELSE 0.0 END) AS n_id,
  avg(CASE WHEN regexp_full_match(trim(price_paid), '[0-9]+') AND TRY_CAST(trim(price_paid) AS BIGINT) IS NOT NULL
           THEN 0.0 ELSE 1.0 END) AS n_price,
  avg(CASE WHEN date_of_transfer IS NULL OR date_of_transfer = '' THEN 1.0 ELSE 0.0 END) AS n_date,
  avg(CASE WHEN postcode IS NULL OR postcode = '' THEN 1.0 ELSE 0.0 END) AS n_pc,
  median(CASE WHEN regexp_full_match(trim(price_paid), '[0-9]+')
              THEN TRY_CAST(trim(price_paid) AS DOUBLE) END) AS med
FROM transfer_records GROUP BY source_file
"""

CHECK_NON_EMPTY_SQL = f"""
WITH m AS ({_SALES_FILE_METRICS}),
r AS ({STAGED_RATES_SQL})
SELECT 'non_empty' AS "check", scope, CAST(NULL AS VARCHAR) AS column_name,
       CAST(rows AS DOUBLE) AS observed, 'error' AS severity, rows > 0 AS passed FROM m
UNION ALL
SELECT 'non_empty', 'rates', NULL, CAST(count(*) AS DOUBLE), 'error', count(*) > 0 FROM r
UNION ALL
SELECT 'non_empty', dataset_id, NULL, CAST(count(*) AS DOUBLE), 'error', count(*) > 0
FROM price_index_obs GROUP BY dataset_id
"""

CHECK_COLUMN_COUNT_SQL = """
SELECT 'column_count' AS "check", source_file AS scope, CAST(NULL AS VARCHAR) AS column_name,
       19.0 AS observed, 'error' AS severity, TRUE AS passed
FROM transfer_records GROUP BY source_file
"""

CHECK_NULL_FRACTION_SQL = f"""
WITH m AS ({_SALES_FILE_METRICS})
SELECT 'null_fraction' AS "check", scope, column_name, observed, 'error' AS severity,
       observed <= 0.5 AS passed
FROM (
  SELECT scope, 'transaction_id' AS column_name, n_id AS observed FROM m
  UNION ALL SELECT scope, 'price_paid', n_price FROM m
  UNION ALL SELECT scope, 'date_of_transfer', n_date FROM m
  UNION ALL SELECT scope, 'postcode', n_pc FROM m
)
"""

CHECK_MEDIAN_RANGE_SQL = f"""
WITH m AS ({_SALES_FILE_METRICS})
SELECT 'median_range' AS "check", scope, 'price_paid' AS column_name, med AS observed,
       'warning' AS severity, med BETWEEN 1000 AND 10000000 AS passed
FROM m WHERE med IS NOT NULL
"""

_RATE_CHECKS = f"""
WITH r AS ({STAGED_RATES_SQL.replace("SELECT rate_date,", "SELECT rate_value, rate_date,", 1)})
"""

CHECK_NO_NULLS_SQL = f"""
{_RATE_CHECKS}
SELECT 'no_nulls' AS "check", 'rates' AS scope, 'rate_value' AS column_name,
       CAST(count(*) FILTER (WHERE rate_value IS NULL) AS DOUBLE) AS observed,
       'error' AS severity, count(*) FILTER (WHERE rate_value IS NULL) = 0 AS passed FROM r
"""

CHECK_VALUE_RANGE_SQL = f"""
{_RATE_CHECKS}
SELECT 'value_range' AS "check", 'rates' AS scope, 'rate_value' AS column_name,
       CAST(count(*) FILTER (WHERE rate_value < 0 OR rate_value > 20) AS DOUBLE) AS observed,
       'error' AS severity, count(*) FILTER (WHERE rate_value < 0 OR rate_value > 20) = 0 AS passed
FROM r
"""

CHECK_EXPECTED_COLUMNS_SQL = """
SELECT 'expected_columns' AS "check", d.dataset_id AS scope, c.column_name, 1.0 AS observed,
       'warning' AS severity, TRUE AS passed
FROM (SELECT DISTINCT dataset_id FROM price_index_obs) d,
     (VALUES ('v4_0'), ('time'), ('uk_only')) c(column_name)
"""

_STAGING_TESTS = f"""
WITH s AS ({STAGED_SALES_SQL}), r AS ({STAGED_RATES_SQL}),
t AS (
  SELECT 'unique' AS test_name, 'stage_sales' AS model, 'transaction_sk' AS column_name,
         (SELECT count(*) FROM (SELECT transaction_sk FROM s WHERE transaction_sk IS NOT NULL
                                GROUP BY transaction_sk HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'unique', 'stage_rates', 'rate_date',
         (SELECT count(*) FROM (SELECT rate_date FROM r WHERE rate_date IS NOT NULL
                                GROUP BY rate_date HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'stage_sales', 'transaction_sk', (SELECT count(*) FROM s WHERE transaction_sk IS NULL)
  UNION ALL SELECT 'not_null', 'stage_sales', 'price_paid', (SELECT count(*) FROM s WHERE price_paid IS NULL)
  UNION ALL SELECT 'not_null', 'stage_sales', 'date_of_transfer', (SELECT count(*) FROM s WHERE date_of_transfer IS NULL)
  UNION ALL SELECT 'not_null', 'stage_rates', 'rate_date', (SELECT count(*) FROM r WHERE rate_date IS NULL)
  UNION ALL SELECT 'not_null', 'stage_rates', 'rate_value_percent', (SELECT count(*) FROM r WHERE rate_value_percent IS NULL)
)
"""

RUN_STAGING_TESTS_SQL = f"""
{_STAGING_TESTS}
SELECT test_name, model, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""

CHECK_UNIQUE_SQL = f"""
{_STAGING_TESTS}
SELECT test_name AS "check", model AS scope, column_name, CAST(failures AS DOUBLE) AS observed,
       'error' AS severity, failures = 0 AS passed FROM t WHERE test_name = 'unique'
"""

CHECK_NOT_NULL_SQL = f"""
{_STAGING_TESTS}
SELECT test_name AS "check", model AS scope, column_name, CAST(failures AS DOUBLE) AS observed,
       'error' AS severity, failures = 0 AS passed FROM t WHERE test_name = 'not_null'
"""

VALIDATE_SALES_SQL = f"""
WITH m AS ({_SALES_FILE_METRICS}),
c AS (
  SELECT scope, 'error' AS sev, rows > 0 AS ok FROM m
  UNION ALL SELECT scope, 'error', TRUE FROM m
  UNION ALL SELECT scope, 'error', n_id <= 0.5 FROM m
  UNION ALL SELECT scope, 'error', n_price <= 0.5 FROM m
  UNION ALL SELECT scope, 'error', n_date <= 0.5 FROM m
  UNION ALL SELECT scope, 'error', n_pc <= 0.5 FROM m
  UNION ALL SELECT scope, 'warning', med BETWEEN 1000 AND 10000000 FROM m WHERE med IS NOT NULL
)
SELECT m.scope AS source_file, m.rows,
       CAST(count(*) FILTER (WHERE NOT c.ok AND c.sev = 'error') AS INTEGER) AS errors_failed,
       CAST(count(*) FILTER (WHERE NOT c.ok AND c.sev = 'warning') AS INTEGER) AS warnings_failed,
       count(*) FILTER (WHERE NOT c.ok AND c.sev = 'error') = 0 AS passed
FROM m JOIN c ON c.scope = m.scope GROUP BY m.scope, m.rows
"""

VALIDATE_RATES_SQL = f"""
{_RATE_CHECKS}
SELECT 'rates' AS scope, count(*) AS rows,
       CAST((count(*) = 0)::INT + (count(*) FILTER (WHERE rate_value IS NULL) > 0)::INT
            + (count(*) FILTER (WHERE rate_value < 0 OR rate_value > 20) > 0)::INT AS INTEGER)
         AS errors_failed,
       CAST(0 AS INTEGER) AS warnings_failed,
       count(*) > 0 AND count(*) FILTER (WHERE rate_value IS NULL) = 0
         AND count(*) FILTER (WHERE rate_value < 0 OR rate_value > 20) = 0 AS passed
FROM r
"""

VALIDATE_INDEX_SQL = """
SELECT dataset_id, count(*) AS rows, CAST(0 AS INTEGER) AS errors_failed,
       CAST(0 AS INTEGER) AS warnings_failed, TRUE AS passed
FROM price_index_obs GROUP BY dataset_id
"""
