"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document finishes when its source has
sent all words up to and including it, divided by the source's target: a source with twice
the target sends twice as fast. All documents are then taken in the order of their finish
times until the budget is spent, which leaves every source close to its target. A source
whose target exceeds its size queues up a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conveyance.llm.stored import stored

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_PASSES = 2
# Parts of a queue, and of the finish times: sums over parts replace one long running sum.
PARTS = 4096

_ORDER = ("finish", "source_rank", "turn", "doc_id", "size")


def count_words(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """``source``, ``source_rank``, ``source_size`` and ``target`` of each source, given ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn. Together the targets make
    ``budget`` times all words. No target exceeds ``most_passes`` times its source; what a source
    cannot fill goes to the others by weight. The windows run over one row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_rank", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  ((F.col("source_rank") - 1) % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(float(most_passes))))
    # The lower a source's limit for its weight, the earlier it is full. The level is what is left of
    # the budget for each unit of weight, at the first source that it does not fill.
    by_limit, whole = Window.orderBy(F.col("most") / F.col("weight"), "source_rank"), Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (sources
            .withColumn("left", F.sum("source_size").over(whole) * F.lit(budget) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("open"))
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
                F.col("most") / F.col("weight"), "source_rank", F.col("level").alias("level")))).over(whole)["level"])
            .select("source", "source_rank", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def _turn(documents: DataFrame, seed: int) -> Column:
    """A document's place in the shuffled queue; only rows with equal id, source and text share one."""
    return F.xxhash64(F.lit(seed), *(F.coalesce(documents[c].cast("string"), F.lit("")) for c in ("doc_id", "source", "text")))


def _queued(sizes: DataFrame) -> DataFrame:
    """Each document's finish time in its source's first pass. The running sum of a queue is that of
    its parts, plus one within the part."""
    placed = sizes.withColumn("part", F.pmod(F.shiftrightunsigned("turn", 20), F.lit(PARTS)))
    parts = placed.groupBy("source_rank", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_rank", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before"))
    within = (Window.partitionBy("source_rank", "part").orderBy("turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.join(parts, ["source_rank", "part"])
            .withColumn("finish", F.try_divide(F.col("before") + F.sum("size").over(within), F.col("target")))
            .drop("part", "before"))


def _passes(queued: DataFrame, most_passes: int) -> DataFrame:
    """A row for each time that a document may be taken."""
    return (queued.where("size > 0 and target > 0")
            .withColumn("pass", F.explode(F.array(*map(F.lit, range(most_passes)))))
            .withColumn("finish", F.col("finish") + F.col("pass") * F.col("source_size") / F.col("target")))


def fair_mix(documents: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET,
             most_passes: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Reads ``doc_id``, ``text`` and ``source``. Returns one row per document: ``doc_id``, ``source``,
    ``size`` (words; 0 for a null text), ``source_size``, ``target`` (its source's), ``times`` and
    ``taken`` (words the mix takes, repeats counted), then ``finish`` and ``turn``, its places in the
    mix and in its queue. Reruns agree. Texts without words are taken 0 times.
    """
    sizes = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    count_words("text").alias("size"), _turn(documents, seed).alias("turn")), "sizes")
    targets = stored(source_targets(sizes, weights, budget, most_passes), "targets")
    ranked = sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select("d.*", "t.source_rank", "t.source_size", "t.target")
    queued = stored(_queued(ranked), "queued")
    passes = _passes(queued, most_passes).withColumn("slice", F.least(F.floor(F.col("finish") * PARTS), F.lit(2 * PARTS)))
    # The slices range-partition the finish times. The budget ends in one of them, and only there
    # does the exact order of documents matter.
    slices = passes.groupBy("slice").agg(F.sum("size").alias("slice_size"))
    running = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    last = (slices.withColumn("total", F.sum("slice_size").over(running)).where(F.col("total") > total + 0.5)
            .orderBy("slice").select("slice", (F.col("total") - F.col("slice_size")).alias("before")).first())
    key = F.struct(*_ORDER)
    if last is None:
        times = F.when((F.col("size") > 0) & (F.col("target") > 0), most_passes).otherwise(0)
        return _with_words(queued, times)
    order = Window.orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    cut = (passes.where(F.col("slice") == last["slice"]).withColumn("total", F.sum("size").over(order) + last["before"])
           .where(F.col("total") > total + 0.5).orderBy(*_ORDER).select(*_ORDER).first())
    end = F.struct(*(F.lit(cut[c]).alias(c) for c in _ORDER))
    times = sum((F.when(F.struct((F.col("finish") + F.lit(k) * F.col("source_size") / F.col("target")).alias("finish"),
                                 *_ORDER[1:]) < end, 1).otherwise(0) for k in range(most_passes)), F.lit(0))
    return _with_words(queued, F.when((F.col("size") > 0) & (F.col("target") > 0), times).otherwise(0))


def _with_words(queued: DataFrame, times: Column) -> DataFrame:
    return (queued.withColumn("times", times.cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"),
                    "finish", "turn"))


def mixed_documents(documents: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, range-sorted by finish time.

    Rows that repeat id, source and text are each taken as often as the first of them. Rows
    without an id take part like all others.
    """
    mix = fair_mix(documents, seed=seed, **options).where("times > 0").groupBy("turn").agg(
        F.max("times").alias("times"), F.min("finish").alias("finish"),
        F.first(F.col("source_size") / F.col("target")).alias("round"))
    chosen = mix.select("turn", F.explode(F.expr(
        "transform(sequence(0, times - 1), k -> finish + k * round)")).alias("finish"))
    return (documents.join(chosen, _turn(documents, seed) == chosen["turn"]).orderBy(chosen["finish"])
            .select(*(documents[c] for c in documents.columns)))
