"""Near-duplicate vectors by cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform rotate each vector; its hash is
the axis (with sign) that it then lies closest to. A few such hashes form a bucket. Each
vector also enters the buckets that its runner-up axis gives, which makes up for vectors
that lie near a border. All pairs within a bucket are compared exactly, in blocks of
bounded size, so a bucket of any size is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm.blocks import in_block_pairs
from conveyance.llm.components import connected_components
from conveyance.llm.runs import sorted_runs
from conveyance.llm.shingle_join import local_labels
from conveyance.llm.stored import stored
from conveyance.llm.words import mix

TABLES = 10
BUCKET_SIZE = 32
BLOCK_VECTORS = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, scaled to keep lengths; the width is a power of 2."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width) / math.sqrt(width)


def bucket_keys(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """For each vector, its bucket in every table and the bucket of the closest runner-up axis."""
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), width))
    padded[:, :x.shape[1]] = x
    signs = np.random.default_rng(3).choice([-1.0, 1.0], (tables, hashes, 3, width))
    rows, keys = np.arange(len(x)), np.zeros((len(x), tables, 2), np.uint64)
    for t in range(tables):
        axes, seconds, gaps = [], [], []
        for h in range(hashes):
            turned = padded
            for k in range(3):
                turned = hadamard(turned * signs[t, h, k])
            size = np.abs(turned)
            first = size.argmax(axis=1)
            gap = size[rows, first].copy()
            size[rows, first] = -1
            second = size.argmax(axis=1)
            axes.append(2 * first + (turned[rows, first] < 0))
            seconds.append(2 * second + (turned[rows, second] < 0))
            gaps.append(gap - size[rows, second])
        axes, closest = np.array(axes), np.argmin(gaps, axis=0)
        probed = axes.copy()
        probed[closest, rows] = np.array(seconds)[closest, rows]
        for p, chosen in enumerate((axes, probed)):
            key = np.full(len(x), t + 1, np.uint64)
            for axis in chosen:
                key = mix(key * np.uint64(2 * width + 1) + axis.astype(np.uint64))
            keys[:, t, p] = key
    return keys


def _into_buckets(tables: int, hashes: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2048):
                part = batch.slice(low, 2048)
                lists = part.column("embedding")
                widths = np.array([len(v) for v in lists])
                for width in np.unique(widths).tolist():
                    chosen = part.filter(pa.array(widths == width))
                    x = np.stack([v.values.to_numpy() for v in chosen.column("embedding")]).astype(np.float64)
                    x /= np.abs(x).max(axis=1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    keys = bucket_keys(x, tables, hashes) + np.uint64(width)
                    at = np.repeat(np.arange(len(x)), 2 * tables)
                    kept = chosen.select(["node", "copies"]).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel().view(np.int64)), *kept.columns,
                         pa.array([v.tobytes() for v in x], pa.binary()).take(pa.array(at)),
                         pa.array([v.tobytes() for v in keys], pa.binary()).take(pa.array(at))],
                        names=["bucket", "node", "copies", "vector", "keys"])
    return emit


def _compare(least: float):
    """Count, for each vector of two blocks of a bucket, the linked ones. A pair that shares several
    buckets counts in the first of them only, and one within a block in one pair of blocks only."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, i, j), run in sorted_runs(batches, ["bucket", "i", "j"]):
            if run.num_rows < 2:
                continue
            nodes, copies, block = (run.column(c).to_numpy() for c in ("node", "copies", "block"))
            x = np.frombuffer(b"".join(run.column("vector").to_pylist())).reshape(len(nodes), -1)
            linked = x @ x.T >= least
            np.fill_diagonal(linked, False)
            here = np.where(block == 0, j <= 1, i == 0)
            linked &= (block[:, None] != block) | here[:, None]
            keys = np.frombuffer(b"".join(run.column("keys").to_pylist()), np.int64).reshape(len(nodes), -1, 2)
            a, b = np.nonzero(linked)
            for low in range(0, len(a), 1 << 14):
                p, q = keys[a[low:low + (1 << 14)]], keys[b[low:low + (1 << 14)]]
                shared = (p[:, :, :, None] == q[:, :, None, :]).any(axis=3)
                table = shared.any(axis=2).argmax(axis=1)
                at = np.arange(len(p))
                first = np.where(shared[at, table], p[at, table], np.iinfo(np.int64).max).min(axis=1)
                linked[a[low:low + len(p)], b[low:low + len(p)]] = first == bucket
            if not linked.any():
                continue
            found = linked.any(axis=1)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(nodes[found]), "links": pa.array((linked @ copies)[found]),
                "nearest": pa.array(nodes[local_labels(linked)][found])})
    return emit


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``least_cosine``.

    Reads ``vec_id`` and ``embedding``. Returns one row per vector: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (whether that is itself). Equal vectors are compared once. Vectors that
    are null, empty, zero or hold a null or non-finite component are linked with nothing, as are
    vectors of different lengths. Pairs are found with a high probability, not always; none below
    the threshold is linked.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr("embedding is not null and vec_id is not null and size(embedding) > 0"
                   " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
                   " and exists(embedding, x -> x <> 0)")
    classes = stored(rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    shape = classes.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    axes = 2 * max(2, shape["width"] or 2)
    hashes = max(2, math.ceil(math.log(max(shape["n"], 1) / BUCKET_SIZE + 1) / math.log(axes)))
    tables = math.ceil(TABLES * 1.6 ** (hashes - 2))
    placed = classes.mapInArrow(_into_buckets(tables, hashes),
                                "bucket long, node long, copies long, vector binary, keys binary")
    crowded = (placed.groupBy("bucket").count().where(F.col("count") > 1)
               .select("bucket", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")))
    found = stored(
        in_block_pairs(placed.join(crowded, "bucket"), "node").repartition("bucket", "i", "j")
        .sortWithinPartitions("bucket", "i", "j").select("bucket", "i", "j", "block", "node", "copies", "vector", "keys")
        .mapInArrow(_compare(least_cosine), "node long, links long, nearest long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("nearest").alias("b")))
    known = (classes.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    usable = rows.withColumn("key", F.when(sound, F.col("embedding"))).drop("embedding")
    return (usable.join(known, F.col("key") == F.col("embedding"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))
