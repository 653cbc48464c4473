"""Resolving an index dataset's latest CSV address from landed catalogue documents.

Each dataset document links to its latest version document, which links to the
CSV download. The documents are tables of JSON text, so resolution is a JSON
projection and one left join, with an error code instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_LATEST_VERSION = "missing_latest_version"
MISSING_VERSION_DOCUMENT = "missing_version_document"
MISSING_CSV_LINK = "missing_csv_link"


def _present(c):
    return c.isNotNull() & (c != F.lit(""))


def resolve_dataset_links(dataset_docs: DataFrame, version_docs: DataFrame) -> DataFrame:
    """``(dataset_id, csv_url, error)`` for every dataset document.

    Invalid JSON reads as a missing value. Only the version named as latest is
    used; older version documents are never consulted.
    """
    datasets = dataset_docs.select(
        "dataset_id", F.get_json_object("body", "$.links.latest_version.href").alias("_href"))
    versions = version_docs.select(
        F.col("href").alias("_vhref"),
        F.get_json_object("body", "$.downloads.csv.href").alias("_csv"),
        F.lit(True).alias("_found"))
    joined = datasets.join(versions, datasets["_href"] == versions["_vhref"], "left")
    error = (F.when(~_present(F.col("_href")), F.lit(MISSING_LATEST_VERSION))
             .when(F.col("_found").isNull(), F.lit(MISSING_VERSION_DOCUMENT))
             .when(~_present(F.col("_csv")), F.lit(MISSING_CSV_LINK)))
    return joined.select("dataset_id",
                         F.when(error.isNull(), F.col("_csv")).alias("csv_url"),
                         error.alias("error"))


RESOLVE_DATASET_LINKS_SQL = """
WITH d AS (
  SELECT dataset_id,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.links.latest_version.href') END AS href
  FROM dataset_docs
),
v AS (
  SELECT href, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.downloads.csv.href') END AS csv
  FROM version_docs
),
j AS (
  SELECT d.dataset_id, d.href, v.href AS vhref, v.csv FROM d LEFT JOIN v ON v.href = d.href
),
e AS (
  SELECT dataset_id, csv,
         CASE WHEN href IS NULL OR href = '' THEN 'missing_latest_version'
              WHEN vhref IS NULL THEN 'missing_version_document'
              WHEN csv IS NULL OR csv = '' THEN 'missing_csv_link' END AS error
  FROM j
)
SELECT dataset_id, CASE WHEN error IS NULL THEN csv END AS csv_url, error FROM e
"""
