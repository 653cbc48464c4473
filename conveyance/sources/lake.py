"""The raw zone: Hive-style partitioned Parquet datasets and published tables.

* ``write_partitions`` replaces exactly the partitions present in new data
  (dynamic partition overwrite) and leaves the others alone.
* ``replace_partition`` rewrites one fixed partition and counts rows while writing.
* ``publish_table`` / ``read_published`` keep whole-table rebuilds safe: each build
  goes to a new version folder and a pointer names it only after the write has
  committed, so a failed rebuild leaves the previous table readable.
* ``write_bucketed`` / ``bucketed_rows`` keep rows in files by the hash of a key, so that a
  later join on it need not shuffle them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conveyance import workspace

POINTER = "_CURRENT"
COMPLETE = "_complete"


def write_partitions(df: DataFrame, root: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only its partitions.

    The rows are rebalanced on the partition column before the write: adaptive
    execution splits a partition value that holds a large share of the rows over
    several tasks and merges small ones, so files come out reasonably sized with
    no task holding a hot year. An empty ``df`` changes nothing. The partitions written
    are then noted as complete (see :func:`complete_partitions`).
    """
    before = _partition_files(df.sparkSession, root, partition_col)
    (df.hint("rebalance", partition_col)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(root))
    note_complete(df.sparkSession, root, partition_col, before)


def _partition_files(spark: SparkSession, root: str, key: str) -> dict[str, list[str]]:
    return {v: workspace.list_files(spark, f"{root}/{key}={v}") for v in list_partition_values(spark, root, key)}


def _noted(spark: SparkSession, root: str) -> dict[str, dict]:
    return json.loads(workspace.read_text_file(spark, f"{root}/{COMPLETE}") or "{}")


def note_complete(spark: SparkSession, root: str, key: str, before: dict[str, list[str]] | None = None) -> None:
    """Note the files and the number of rows of every partition whose files are not as ``before``.

    To be called once a write has ended, by the only job that writes to ``root``. The list is
    one small file beside the partitions, replaced in one step.
    """
    files, known = _partition_files(spark, root, key), _noted(spark, root)
    new = [v for v, names in files.items() if names != (before or {}).get(v)]
    if new:
        rows = (spark.read.schema(f"{key} STRING").option("basePath", root).parquet(*(f"{root}/{key}={v}" for v in new))
                .groupBy(key).count().collect())
        counts = {"__HIVE_DEFAULT_PARTITION__" if r[0] is None else r[0]: r["count"] for r in rows}
        known |= {v: {"rows": counts.get(v, 0), "files": files[v]} for v in new}
        workspace.write_text_file(spark, f"{root}/{COMPLETE}", json.dumps(known))


def complete_partitions(spark: SparkSession, root: str, key: str) -> dict[str, int]:
    """The partitions that hold exactly the files that a finished write left, with their rows.

    Spark moves finished files into their partitions one after another, and on object storage
    each move is a copy, so a job that was stopped may leave part of a partition, or old and
    new files together. Such a partition is not in the result, nor is one that lost a file.
    """
    files = _partition_files(spark, root, key)
    return {v: note["rows"] for v, note in _noted(spark, root).items() if files.get(v) == note["files"]}


def read_partitioned(spark: SparkSession, root: str, partition_col: str = "year",
                     partition_type: str = "int") -> DataFrame:
    """Scan a partitioned dataset with its partition folders recovered as a column."""
    df = spark.read.option("basePath", root).parquet(root)
    return df.withColumn(partition_col, F.col(partition_col).cast(partition_type))


def list_partition_values(spark: SparkSession, root: str, key: str) -> list[str]:
    """Partition values present under ``root`` for ``key``, sorted as text; empty
    when the dataset does not exist. Lists folders only, reading no data."""
    prefix = f"{key}="
    return sorted(name[len(prefix):] for name in workspace.list_subfolders(spark, root)
                  if name.startswith(prefix))


def list_partitions(spark: SparkSession, root: str, key: str) -> DataFrame:
    values = list_partition_values(spark, root, key)
    return spark.createDataFrame([(v,) for v in values], "partition_value string")


def replace_partition(df: DataFrame, root: str, key: str, value: str) -> int:
    """Replace the whole partition ``key=value`` with ``df``; other partitions stay.

    Returns the number of rows written, observed during the write itself.
    """
    obs = Observation(f"rows_{key}_{value}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").parquet(f"{root}/{key}={value}")
    return int(obs.get["rows"])


def publish_table(df: DataFrame, root: str, label: str = "v", partition_by: str | None = None) -> str:
    """Write a new version of a whole table, then point readers at it.

    Every attempt writes a folder of its own below ``label``, so what a stopped attempt
    leaves behind is never in the way of the next. ``partition_by`` gives each value of a
    column a folder within it, of evenly sized files.
    """
    spark = df.sparkSession
    version = f"{label}/{workspace.new_run_id()}"
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    writer.mode("errorifexists").parquet(f"{root}/{version}")
    workspace.write_text_file(spark, f"{root}/{POINTER}", version)
    return f"{root}/{version}"


def published_label(spark: SparkSession, root: str) -> str | None:
    """The label that the published version was given, or None."""
    version = workspace.read_text_file(spark, f"{root}/{POINTER}")
    return version.strip().split("/")[0] if version else None


def published_path(spark: SparkSession, root: str) -> str | None:
    version = workspace.read_text_file(spark, f"{root}/{POINTER}")
    return f"{root}/{version.split()[0]}" if version else None


def read_published(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The published version of a table, or None; a known ``schema`` skips the
    footer read that would otherwise infer it."""
    path = published_path(spark, root)
    if not path:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int, partition_by: str) -> None:
    """Write ``df`` as Parquet under a new ``path``, each folder's files bucketed by ``key``.

    Spark takes buckets from its catalogue only, so the files belong to a table for the time
    of the write; dropping an external table leaves its files.
    """
    name = f"written_{workspace.new_run_id()}"
    df.write.partitionBy(partition_by).bucketBy(buckets, key).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


@contextmanager
def bucketed_rows(spark: SparkSession, folders: str | list[str], schema: StructType, key: str, buckets: int) -> Iterator[DataFrame]:
    """Rows of folders of bucketed files, to be read before the context ends."""
    name, folders = f"read_{workspace.new_run_id()}", [folders] if isinstance(folders, str) else folders
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}, _folder INT) USING parquet PARTITIONED BY (_folder) "
              f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folders[0]}'")
    try:
        places = " ".join(f"PARTITION (_folder = {k}) LOCATION '{folder}'" for k, folder in enumerate(folders))
        spark.sql(f"ALTER TABLE {name} ADD {places}")
        yield spark.table(name).drop("_folder")
    finally:
        spark.sql(f"DROP TABLE {name}")
