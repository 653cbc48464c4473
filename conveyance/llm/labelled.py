"""Labelled rows for fitting classifiers, and the split that keeps some for measuring them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.llm.stored import stored


def fold(doc_id: Column, folds: int) -> Column:
    """The part of a fixed ``folds``-way split that a document belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents outside the held-out fold.

    Takes those with the smallest hash of their ``doc_id``, so reruns agree. At most ``limit``
    ids are sent to the executors. Null labels are left out. Equal texts count once, with the
    label that most of them have, 0 if both are as frequent.
    """
    chosen = (labels.where(F.col(label).isNotNull() & (fold(F.col("doc_id"), 5) != 0))
              .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(limit))
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
                  .where("text is not null").groupBy("text").agg((F.avg("label") > 0.5).cast("int").alias("label")), "labelled")
