"""Serving the market questions from a published table instead of raw lines.

``publish_star`` writes, once per refresh, every sale with its place, its property's type and
the bank rate, partitioned by sale year, as one new version behind a pointer. ``open_star``
reads the published version. Every market figure starts from there, so a question is one
scan of the columns and years it asks about, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.operators.marts import SalesModel
from conveyance.sources import lake


def publish_star(model: SalesModel, root: str) -> str:
    """Write the star's rows with their ``sale_year`` as a new version under ``root`` and point
    readers at it; returns its path."""
    return lake.publish_table(model.star.withColumn("sale_year", F.year("date_of_transfer")), root,
                              partition_by="sale_year")


def open_star(spark: SparkSession, root: str) -> DataFrame:
    """The published star rows."""
    star = lake.read_published(spark, root)
    if star is None:
        raise FileNotFoundError(f"no published star under {root}")
    return star
