"""Spelling variants: frequent words and the rarer ones that are one letter away from them.

All words form a trie. The search follows states (word, node, edits) down it level by level,
each level one join with a table of the trie's edges; a state with one edit that reaches the end
names a neighbour. Three things keep the number of states small:

* each edit is searched from the end of the word that is farther from it, over a trie of the
  words or of the words read backwards, so at least half of the word matches before it;
* words of different length have tries of their own, so every path ends where the word does;
* of two neighbours, only the longer one or the one with the greater letter is searched for.

Words above ``MOST_LETTERS`` letters would need as many levels. They are matched by digests of the
word without each of its letters instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.llm.stored import stored
from conveyance.llm.words import mix

LETTERS = "[A-Za-zÀ-ÿ]"
MOST_LETTERS = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def letter_runs(documents: DataFrame, least_letters: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of Latin letters of at least ``least_letters``, A-Z
    in lower case. Null texts have none."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select("doc_id", run.alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def _letter(text: Column, left: int) -> Column:
    """The letter that has ``left - 1`` more after it."""
    return F.substring(text, -left, 1)


def _edges(sides: DataFrame) -> DataFrame:
    """The letters that follow each node, for the second half of every word. ``left`` counts the
    letters from the node to the end of its words."""
    depth = F.explode(F.sequence(F.floor(F.length("text") / 2).cast("int"), F.length("text") - 1))
    return (sides.select("back", "text", depth.alias("depth"))
            .select("back", (F.length("text") - F.col("depth")).alias("left"), F.expr("left(text, depth)").alias("node"),
                    F.expr("substring(text, depth + 1, 1)").alias("letter"))
            .groupBy("left", "back", "node").agg(F.collect_set("letter").alias("letters")))


def _new_states(sides: DataFrame, left: int) -> DataFrame:
    """States that make their edit with ``left`` letters to go: to replace the next letter (no edit
    yet), or with one letter just left out. Of equal neighbouring letters only the last is left out."""
    length = F.length("text")
    half = F.when(F.col("back"), length - F.floor(length / 2)).otherwise(F.floor(length / 2))
    replace = sides.where(length - left >= half).select("back", "text", F.expr(f"left(text, length(text) - {left})").alias("node"), F.lit(0).alias("edits"))
    dropped = _letter(F.col("text"), left + 1)
    same = F.when(F.col("back"), dropped == _letter(F.col("text"), left + 2)).otherwise((dropped == _letter(F.col("text"), left)) if left else F.lit(False))
    leave_out = sides.where((length - 1 - left >= half) & ~same).select(
        "back", "text", F.expr(f"left(text, length(text) - {left + 1})").alias("node"), F.lit(1).alias("edits"))
    return replace.unionByName(leave_out) if left else leave_out


def _short_neighbours(words: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``near`` for each two words of up to ``MOST_LETTERS`` letters that are one edit apart."""
    side = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("text")),
                             F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text"))))
    sides = words.where(F.length("word") <= MOST_LETTERS).select(side.alias("side")).select("side.back", "side.text")
    edges = stored(_edges(sides), "trie-edges", "left")
    frontier = None
    for left in range((min(longest, MOST_LETTERS) + 1) // 2, -1, -1):
        states = _new_states(sides, left)
        states = frontier.unionByName(states) if frontier else states
        if left == 0:
            break
        letter = _letter(F.col("text"), left)
        step = F.when(F.col("edits") == 0, F.filter("letters", lambda c: c > letter)).otherwise(F.filter("letters", lambda c: c == letter))
        frontier = stored(states.join(edges.where(F.col("left") == left).drop("left"), ["back", "node"])
                          .select("back", "text", "node", F.explode(step).alias("next"))
                          .select("back", "text", F.concat("node", "next").alias("node"), F.lit(1).alias("edits")), "trie-frontier")
    forward = lambda name: F.when(F.col("back"), F.reverse(name)).otherwise(F.col(name))
    return states.select(forward("text").alias("word"), forward("node").alias("near"))


def _without_each_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the whole word (``place`` -1) and of the word without each letter."""
    for batch in batches:
        for key, word in zip(batch.column("key").to_pylist(), batch.column("word").to_pylist()):
            letters = mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
            powers = np.full(len(letters), _BASE, np.uint64)
            powers[0] = 1
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.multiply.accumulate(powers), dtype=np.uint64)])
            rests = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
            digests = np.concatenate([sums[-1:], rests]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(digests), key)), pa.array(np.arange(-1, len(letters))), pa.array(digests)],
                                             names=["key", "place", "digest"])


def _long_neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for each two words that are one edit apart, the longer above ``MOST_LETTERS``."""
    named = words.where(F.length("word") >= MOST_LETTERS).select("word", F.xxhash64("word").alias("key"))
    digests = stored(named.mapInArrow(_without_each_letter, "key long, place long, digest long"), "long-words")
    rests, wholes = digests.where("place >= 0"), digests.where("place = -1")
    shorter = rests.join(wholes.select(F.col("key").alias("other"), "digest"), "digest").select("key", "other").distinct()
    # Words that agree but for one place differ in its letter only, so few meet here.
    replaced = rests.join(rests.withColumnRenamed("key", "other"), ["place", "digest"]).where("key < other").select("key", "other")
    return (shorter.unionByName(replaced).join(named, "key")
            .join(named.select(F.col("word").alias("near"), F.col("key").alias("other")), "other")
            .where(F.greatest(F.length("word"), F.length("near")) > MOST_LETTERS).select("word", "near"))


def variant_groups(occurrences: DataFrame, least_letters: int = 7, least_times: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of words, given one row with a ``word`` for every occurrence.

    Looks at distinct words of at least ``least_letters`` letters that occur at least ``least_times``
    times (``n``). Two are near each other if one inserted, deleted or replaced letter tells them
    apart; ``n_near`` counts a word's near words. Its ``form`` is the most frequent of them (of
    equally frequent ones the first by code points), if that occurs at least ``ratio`` (above 1)
    times as often as the word itself (``form_n``), else null. ``root`` follows the forms to the last
    and is the word itself if it has none. Null words count for nothing.
    """
    words = stored(occurrences.groupBy("word").agg(F.count("*").alias("n"))
                   .where((F.length("word") >= least_letters) & (F.col("n") >= least_times)), "words")
    longest, most = words.agg(F.max(F.length("word")), F.max("n")).first()
    if longest is None:
        return words.select("word", *[F.lit(None).cast("string").alias(c) for c in ("form", "root")], "n", F.lit(0).cast("long").alias("n_near"), F.col("n").alias("form_n"))
    near = _short_neighbours(words, longest)
    if longest > MOST_LETTERS:
        near = near.unionByName(_long_neighbours(words))
    known = stored(near.join(words, "word").join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near-words")
    both = known.select("word", "n", "near", "near_n").union(known.select("near", "near_n", "word", "n"))
    best = (both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"), F.first("n").alias("n"))
            .select("word", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("found"))
            .select("word", "n_near", "found.form", "found.form_n"))
    best = stored(best, "word-forms")
    roots = best.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the last, and each pass doubles the steps taken.
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return (words.join(best, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
