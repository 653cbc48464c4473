"""Documents linked by the Jaccard similarity of their word shingles.

The similarity join partitions vertically. All shingles have one global order, from rare
to common. The order is cut into fragments; overlaps are counted fragment by fragment and
summed per pair, and only the sums decide. Before that, each text's rarest shingles pick
out which texts can be similar at all:

* Texts with equal shingle sets form a class that is handled once.
* A pair at the threshold shares at least ``sure + slack`` of the first shingles of both sets,
  where ``sure`` is what the two smallest different sets at the threshold share, three at most,
  and the slack is a tenth of the set size. Shingles held by few classes give pairs, kept
  when at least ``sure`` shingles agree. A pair missed that way shares mostly shingles that
  many classes hold, so both its texts have more of those than the slack; only among such
  texts do common shingles link each holder to the smallest one.
* These links only form groups. Within a group every pair is compared, in blocks of
  bounded size, so a group of any size is spread over many tasks and no link is lost.

Sets hold 56-bit shingle hashes and 64-bit set digests; results are exact but for hash
collisions, which at ten billion different texts are expected a few times in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.llm import words
from conveyance.llm.bitmaps import bitmap_of, may_hold
from conveyance.llm.blocks import in_block_pairs
from conveyance.llm.components import connected_components
from conveyance.llm.runs import sorted_runs
from conveyance.llm.stored import stored

CELL_BITS = 20
CELL_BLOCKS = 16
FEW = 8
MOST_SURE = 3
SLACK = 0.1
FRAGMENTS = 4
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 20

_U = np.uint64


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, their bounds, and a digest of each set."""
    values, bounds = words.distinct_per_text(*words.shingle_hashes(*words.hash_words(batch.column("text"))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(values + _U(1)), dtype=np.uint64)])
    digests = words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return values, bounds, digests.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then how many texts' shingles fall in each cell of the order."""
    cells = np.zeros(1 << CELL_BITS, np.int64)
    held, n_held = [], 0
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()),
                        ("block", pa.int32()), ("counts", pa.binary())])

    def count() -> None:
        if held:
            np.add(cells, np.bincount(np.concatenate(held), minlength=len(cells)), out=cells)
            held.clear()

    for batch in words.slices(batches):
        values, bounds, digests = _sets(batch)
        held.append((values >> _U(64 - CELL_BITS)).astype(np.int32))
        n_held += len(values)
        if n_held > 1 << 22:
            count()
            n_held = 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(digests),
             pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())], schema=schema)
    count()
    if cells.any():
        none = pa.nulls(CELL_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(range(CELL_BLOCKS), pa.int32()),
             pa.array([x.tobytes() for x in np.split(cells.astype(np.int32), CELL_BLOCKS)], pa.binary())],
            schema=schema)


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
            sums[block] = sums[block] + part if block in sums else part
    if sums:
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})


def _order_levels(described: DataFrame) -> np.ndarray:
    """How common the shingles of each cell are, as a power of two; 0 for all that do not stand
    out. The table has a fixed size, 2**CELL_BITS bytes, whatever the corpus."""
    blocks = (described.where("block is not null").select("block", "counts").repartition("block")
              .mapInArrow(_add_cells, "block int, counts binary").collect())
    cells = np.zeros((CELL_BLOCKS, (1 << CELL_BITS) // CELL_BLOCKS), np.int64)
    for row in blocks:
        cells[row["block"]] += np.frombuffer(row["counts"], np.int64)
    levels = np.log2(cells.ravel() + 1)
    return np.where(levels <= np.median(levels) + 1, 0, levels).astype(np.uint8)


def _ordered(values: np.ndarray, bounds: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Place shingles in the global order and sort each text's by it."""
    keys = (levels[(values >> _U(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64) << _U(56)) | (values >> _U(8))
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        keys[low:high].sort()
    return keys


def sure_overlap(percent: int) -> int:
    """How many shingles any two different sets of this similarity share at least."""
    return MOST_SURE if percent >= 100 else min(MOST_SURE, -(-percent // (100 - percent)))


def _rarest(levels, threshold: float, sure: int):
    """For each different text: the shingles that come first in the global order."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in words.slices(batches):
            values, bounds, digests = _sets(batch)
            keys, sizes = _ordered(values, bounds, levels.value), np.diff(bounds)
            take = np.minimum(sizes, sizes - np.ceil(threshold * sizes).astype(np.int64) + sure
                              + (SLACK * sizes).astype(np.int64))
            for k, digest in enumerate(digests.tolist()):
                if digest in seen:
                    take[k] = 0
                seen.add(digest)
            at = np.arange(take.sum()) + np.repeat(bounds[:-1] - (np.cumsum(take) - take), take)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at].view(np.int64)), pa.array(np.repeat(digests, take))], names=["shingle", "class"])
    return emit


def _candidate_links(rarest: DataFrame, classes: DataFrame, threshold: float, sure: int) -> DataFrame:
    """Links between classes such that every similar pair ends up in one group."""
    by = Window.partitionBy("shingle")
    shared = stored(
        rarest.withColumn("fresh", ~F.col("class").eqNullSafe(F.lag("class").over(by.orderBy("class"))))
        .withColumn("holders", F.sum(F.col("fresh").cast("int")).over(by))
        .where("fresh and holders > 1").select("shingle", "class", "holders"), "shared-shingles")
    few = shared.where(F.col("holders") <= FEW).groupBy("shingle").agg(F.sort_array(F.collect_list("class")).alias("c"))
    pairs = (few.select(F.posexplode("c").alias("at", "a"), "c")
             .select("a", F.explode(F.expr("slice(c, at + 2, size(c))")).alias("b"))
             .groupBy("a", "b").count().where(F.col("count") >= sure).select("a", "b"))
    many = shared.where(F.col("holders") > FEW)
    crowded = (many.groupBy("class").count().join(classes, "class")
               .where(F.col("count") > F.floor(F.lit(SLACK * threshold) * F.col("n_shingles"))).select("class"))
    rest = many.join(crowded, "class", "left_semi").select("shingle", "class")
    stars = (rest.join(rest.groupBy("shingle").agg(F.min("class").alias("a")), "shingle")
             .select("a", F.col("class").alias("b")).distinct())
    return pairs.unionByName(stars)


def _pack(keys: np.ndarray) -> bytes:
    """Six bytes a key: enough to tell the shingles of two blocks apart within a fragment."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 6)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :6] = raw
    return keys.view(np.uint64).ravel()


def _candidate_texts(wanted):
    """The texts whose ids may be in ``wanted``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(may_hold(wanted.value, words.mix(ids)))).rename_columns(["node", "text"])
    return emit


def _fragments(levels):
    """Cut the ordered shingles of each text at fixed points of the order."""
    pivots = (np.arange(1, FRAGMENTS) * ((1 << 56) // (FRAGMENTS - 1))).astype(np.uint64)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            values, bounds, digests = _sets(batch)
            keys = _ordered(values, bounds, levels.value)
            # Of texts that repeat an id, each belongs to the class with its own digest.
            own = np.flatnonzero(digests == batch.column("class").to_numpy())
            rows = []
            for low, high in zip(bounds[own].tolist(), bounds[own + 1].tolist()):
                cuts = [0, *np.searchsorted(keys[low:high], pivots).tolist(), high - low]
                rows += [_pack(keys[low + a:low + b]) for a, b in zip(cuts[:-1], cuts[1:])]
            at = pa.array(np.repeat(own, FRAGMENTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in ("team", "blocks", "node", "n_shingles")),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(own))), pa.array(rows, pa.binary())],
                names=["team", "blocks", "node", "n_shingles", "fragment", "keys"])
    return emit


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(words.mix(ids).view(np.int64))], names=["hash"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of these sets share."""
    keys = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    token = np.cumsum(new) - 1
    shared = np.bincount(token, minlength=1)[token] > 1 if len(token) else np.zeros(0, bool)
    owner, token = owner[shared], token[shared]
    token = np.cumsum(np.diff(token, prepend=-1) > 0) - 1
    counts = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        start, stop = np.searchsorted(token, [low, low + 4096])
        held = np.zeros((len(sets), min(4096, int(token[-1]) + 1 - low)), np.float32)
        held[owner[start:stop], token[start:stop] - low] = 1
        counts += held @ held.T
    return counts.astype(np.int64)


def local_labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it can reach."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, labels, len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _links(nodes: np.ndarray, sizes: np.ndarray, both: np.ndarray, percent: int) -> pa.RecordBatch:
    """Of the pairs that reach the threshold, links enough to join what they join."""
    labels = local_labels(100 * both >= percent * (sizes[:, None] + sizes - both))
    moved = labels != np.arange(len(labels))
    return pa.RecordBatch.from_pydict({"a": pa.array(nodes[moved]), "b": pa.array(nodes[labels[moved]])})


def _compare_blocks(percent: int):
    """Count the overlaps of all pairs of two blocks fragment by fragment and link by their sums. The
    counts stay in the task: written out, they would grow with the square of a group."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, found = None, ()
        for (team, i, j, _), run in sorted_runs(batches, ["team", "i", "j", "fragment"]):
            order = np.argsort(nodes := run.column("node").to_numpy(), kind="stable")
            keys = run.column("keys").combine_chunks()
            counts = overlaps([_unpack(keys[int(k)]) for k in order])
            if pair == (team, i, j):
                np.add(found[2], counts, out=found[2])
                continue
            if pair:
                yield _links(*found, percent)
            pair, found = (team, i, j), (nodes[order], run.column("n_shingles").to_numpy()[order], counts)
        if pair:
            yield _links(*found, percent)
    return emit


def similar_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included. A text of
    one to four words has its whole word sequence as its only shingle. A null or blank text
    has an empty set and is linked with nothing. Repeated rows each get a row of their own.
    Only ``doc_id`` and ``text`` are read; a null ``doc_id`` is kept, linked with nothing.
    """
    threshold, sure = percent / 100, sure_overlap(percent)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, class long, block int, counts binary"), "described")
    levels = texts.sparkSession.sparkContext.broadcast(_order_levels(described))
    docs = described.where("block is null").select("doc_id", "n_shingles", "class")
    classes = (docs.where("n_shingles > 0 and doc_id is not null").groupBy("class")
               .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles")))
    rarest = texts.where("doc_id is not null").select("text").mapInArrow(
        _rarest(levels, threshold, sure), "shingle long, class long")
    teams = (connected_components(_candidate_links(rarest, classes, threshold, sure))
             .select(F.col("node").alias("class"), F.col("component").alias("team")))
    members = teams.join(classes, "class")
    blocks = members.groupBy("team").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = stored(members.join(blocks, "team"), "candidates")
    wanted = texts.sparkSession.sparkContext.broadcast(
        bitmap_of(placed.select("node").mapInArrow(_hashed_ids, "hash long")))
    # Texts meet their groups as they are: compressed, they take half the room of their shingles.
    cut = (texts.where("doc_id is not null").mapInArrow(_candidate_texts(wanted), "node long, text string")
           .join(placed, "node").mapInArrow(
               _fragments(levels), "team long, blocks int, node long, n_shingles long, fragment int, keys binary"))
    links = (in_block_pairs(cut, "node").select("team", "i", "j", "fragment", "node", "n_shingles", "keys")
             .repartition("team", "i", "j").sortWithinPartitions("team", "i", "j", "fragment")
             .mapInArrow(_compare_blocks(percent), "a long, b long"))
    groups = classes.join(connected_components(links), "node", "left").select(
        "class", F.coalesce("component", "node").alias("component_id"))
    return (docs.join(groups, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``doc_id``, and all others.

    Of rows that repeat a ``doc_id`` and its text one stays. Rows without a ``doc_id`` are all kept.
    """
    extra = similar_documents(documents, percent).where("doc_id <> component_id").select("doc_id")
    named = documents.where(documents["doc_id"].isNotNull())
    return (named.join(extra, named["doc_id"] == extra["doc_id"], "left_anti").dropDuplicates(["doc_id", "text"])
            .unionByName(documents.where(documents["doc_id"].isNull())))
