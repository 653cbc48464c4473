"""Landed tables of the property data set, read as Parquet by name.

``data_dir`` is a folder holding one ``<name>.parquet`` per table. Reads are lazy,
so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sales lines of the yearly price-paid files, with the file each line came from.
TRANSFER_RECORDS = "transfer_records"
# Lines of the monthly change files (A add, C change, D delete).
TRANSFER_UPDATES = "transfer_updates"
BANK_RATE_OBS = "bank_rate_obs"
PRICE_INDEX_OBS = "price_index_obs"
# Yearly figures per outward code.
AREA_INDEX_OBS = "area_index_obs"
DATASET_DOCS = "dataset_docs"
VERSION_DOCS = "version_docs"
VALUATION_REQUESTS = "valuation_requests"
PROPERTY_REGISTER = "property_register"

# The sixteen positional columns of a yearly sales file.
SALES_SOURCE_COLUMNS = (
    "transaction_id", "price_paid", "date_of_transfer", "postcode", "property_type",
    "old_new", "duration", "paon", "saon", "street", "locality", "town_city",
    "district", "county", "ppd_category_type", "record_status",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def transfer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSFER_RECORDS)


def transfer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSFER_UPDATES)


def bank_rate_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BANK_RATE_OBS)


def price_index_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_INDEX_OBS)


def area_index_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AREA_INDEX_OBS)


def dataset_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DATASET_DOCS)


def version_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VERSION_DOCS)


def valuation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VALUATION_REQUESTS)


def property_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROPERTY_REGISTER)
