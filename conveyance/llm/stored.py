"""Intermediate tables written to the shared folder, so that a lost executor costs one
stage and not the whole lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from conveyance.workspace import fresh_path


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and return what was written.

    Later reads for given values of the columns ``parts`` open only the files that hold them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
