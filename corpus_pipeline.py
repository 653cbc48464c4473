"""Turns crawled documents into a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; ``run`` writes
every stage's result to shared storage and hands it to the next. Given the folder of a run
that was stopped, it goes on with the first stage that did not finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conveyance.llm import decontamination, mixing, quality, secrets, shingle_join
from conveyance.sources import lake
from conveyance.workspace import fresh_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that rank below the quality threshold."""
    return quality.good_documents(docs, _table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_contaminated(docs, _table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights, in training order."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", mask_secrets),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``.

    ``folder`` keeps the result of each stage and belongs to one set of documents; without it, a
    new one is begun under the cluster's shared folder.
    """
    folder = folder or fresh_path(spark, "corpus")
    docs = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        if lake.published_path(spark, path) is None:
            lake.publish_table(stage(spark, docs, data_dir), path)
        docs = lake.read_published(spark, path)
    return docs
