"""Comparing all pairs of a group in many tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(members: DataFrame, key: str) -> DataFrame:
    """Deal each group's members to ``blocks`` blocks by a hash of ``key`` and give a copy of each
    member to every pair of blocks (``i``, ``j``) that its own ``block`` is in.

    Any two members of a group meet: of different blocks once, of the same block in each pair
    with it. A group of one block has the pair (0, 0).
    """
    placed = members.withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))"))
    return (placed.withColumn("other", other).withColumn("i", F.least("block", "other"))
            .withColumn("j", F.greatest("block", "other")).drop("other", "blocks"))
