"""Finding benchmark passages in training text with spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so a changed
word there does not hide a match. The hashes of all seeds of the benchmark are joined to
those of the documents. Around each hit, benchmark and document are laid side by side and
the words that agree are counted, which tolerates changed words anywhere and up to two
words put in or left out. Short items have masks of their own, laid over the whole item, so
that one of them misses the changed words wherever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm import words
from conveyance.llm.bitmaps import bitmap_of, may_hold, size_for
from conveyance.llm.stored import stored

MASKS = ("111111", "11011011", "1110010111", "101100110011")
SHORTEST = min(map(len, MASKS))
# Items up to this length get masks for exactly their number of words.
WHOLE = 14
# Scripts written without spaces between words: each character counts as a word.
UNSPACED = "([" + "".join(rf"\p{{{name}}}" for name in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan", "Tai_Le",
    "New_Tai_Lue", "Tai_Tham", "Tai_Viet", "Javanese", "Balinese")) + "])"
# Words compared on either side of a hit.
REACH = 64
SHIFTS = 2
# Hits sent at once: bounds the memory that the words around them take.
ROWS = 1 << 13
# Bits that the filter keeps for each seed; with a size that follows the benchmark, few others pass.
PROBES = 4

_U = np.uint64


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return words.hash_words(texts, words.IS_MARK)


def _seeds(hashes: np.ndarray, firsts: np.ndarray, mask: str, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """The seed hash at each word where the mask fits in the text, and these words."""
    last = np.repeat(firsts[1:], np.diff(firsts))
    at = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= last)
    total = np.full(len(at), salt, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * _U(0x9E3779B97F4A7C15) + hashes[at + k]
    return words.mix(total), at


def _windows(hashes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[bytes]:
    """The words around each position, cut at the ends of its text; 4 bytes a word."""
    short = (hashes >> _U(32)).astype(np.uint32)
    return [short[max(a, p - REACH):min(b, p + REACH)].tobytes()
            for p, a, b in zip(at.tolist(), low.tolist(), high.tolist())]


def whole_masks(n: int) -> list[str]:
    """Masks over items of ``n`` words. Below ``SHORTEST`` all words count. Longer items are cut into
    two parts more than a quarter of their words, which is how many may have changed, so two parts
    are untouched, and each mask uses two."""
    if n < SHORTEST:
        return ["1" * n]
    n_parts = n // 4 + 2
    return ["".join("1" if k * n_parts // n in pair else "0" for k in range(n)) for pair in combinations(range(n_parts), 2)]


def _emit_seeds(key: str, keep=None, short=range(1, WHOLE + 1)):
    """Rows of seed, ``key``, position in the text and the words around it. ``keep`` tells which
    seeds are worth sending; without it the texts are items. ``short`` has the lengths of items that
    are looked for as a whole."""
    masks = [(salt, mask, False) for salt, mask in enumerate(MASKS, 1)]
    masks += [(100 * n + k, mask, True) for n in short for k, mask in enumerate(whole_masks(n))]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            hashes, firsts = _hash_words(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
            for salt, mask, whole in masks:
                seeds, at = _seeds(hashes, firsts, mask, salt)
                if keep is not None:
                    wanted = np.flatnonzero(may_hold(keep.value, seeds, PROBES))
                    seeds, at = seeds[wanted], at[wanted]
                if whole and keep is None:
                    chosen = np.diff(firsts)[owner[at]] == len(mask)
                    seeds, at = seeds[chosen], at[chosen]
                elif len(mask) < SHORTEST:
                    # These copies are all exact, so the first in each text speaks for all.
                    chosen = np.sort(np.unique([owner[at], seeds.view(np.int64)], axis=1, return_index=True)[1])
                    seeds, at = seeds[chosen], at[chosen]
                for low in range(0, len(at), ROWS):
                    part = at[low:low + ROWS]
                    text = owner[part]
                    place = part - firsts[text]
                    around = _windows(hashes, part, firsts[text], firsts[text + 1])
                    # In text that repeats itself many hits see the same words: the first speaks for all.
                    seen = dict(zip(zip(text[::-1].tolist(), seeds[low:low + ROWS][::-1].tolist(),
                                        np.minimum(place, REACH)[::-1].tolist(), around[::-1]),
                                    range(len(part) - 1, -1, -1)))
                    rows = np.sort(np.fromiter(seen.values(), np.int64, len(seen)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds[low + rows].view(np.int64)), batch.column(key).take(pa.array(text[rows])),
                         pa.array(place[rows]), pa.array([around[k] for k in rows.tolist()], pa.binary())],
                        names=["seed", key, "place", "around"])
    return emit


def agreement(item: np.ndarray, item_at: int, text: np.ndarray, text_at: int) -> np.ndarray:
    """Which words of ``item`` the text has at the place the hit gives it, or up to ``SHIFTS`` words off."""
    found = np.zeros(len(item), bool)
    start = text_at - item_at
    for shift in range(-SHIFTS, SHIFTS + 1):
        low, high = max(0, -(start + shift)), min(len(item), len(text) - start - shift)
        if low < high:
            found[low:high] |= item[low:high] == text[low + start + shift:high + start + shift]
    return found


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares, starts, counts = [], [], []
        for item, item_at, text, text_at in zip(*(batch.column(c).to_pylist() for c in (
                "item_around", "item_place", "around", "place"))):
            item_words, text_words = np.frombuffer(item, np.uint32), np.frombuffer(text, np.uint32)
            found = agreement(item_words, min(item_at, REACH), text_words, min(text_at, REACH))
            shares.append(found.mean())
            counts.append(int(found.sum()))
            starts.append(max(0, text_at - min(item_at, REACH)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64()),
             pa.array(counts, pa.int64()), pa.array(starts, pa.int64())],
            names=["doc_id", "item_id", "share", "n_words", "first_word"])


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.75) -> DataFrame:
    """Every document and benchmark item (``doc_id``, ``item_id``) of which the document holds a copy.

    A copy agrees with the item in at least ``least_share`` of its words (of a long item: of the
    words within ``REACH`` of a hit). ``share`` and ``n_words`` tell how many agree and ``first_word``
    where the best copy begins. Words are runs of letters, digits and non-ASCII characters,
    A-Z read as a-z; in scripts written without spaces each character is a word. Items of fewer
    than six words, down to a single one, must be there word for word. Null and empty texts hold
    and give nothing; repeated rows give one row.
    """
    spark = documents.sparkSession
    columns = "seed long, {} long, place long, around binary"
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
                   .mapInArrow(_emit_seeds("item_id"), columns.format("item_id")), "benchmark-seeds")
    listed = spark.sparkContext.broadcast(bitmap_of(items.select("seed"), size_for(items.count()), PROBES))
    n_words = (F.length("around") / 4).cast("int")
    short = [r[0] for r in items.where(n_words <= WHOLE).select(n_words).distinct().collect()]
    hits = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(
        _emit_seeds("doc_id", listed, short), columns.format("doc_id"))
    joined = hits.join(items.select("seed", "item_id", F.col("place").alias("item_place"),
                                    F.col("around").alias("item_around")), "seed")
    return (joined.select("doc_id", "item_id", "place", "item_place", "around", "item_around")
            .mapInArrow(_verify, "doc_id long, item_id long, share double, n_words long, first_word long")
            .where(F.col("share") >= least_share).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("share", "n_words", -F.col("first_word"))).alias("best"))
            .select("doc_id", "item_id", "best.share", "best.n_words", (-F.col("best.col3")).alias("first_word")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns.

    Texts are told apart by what they hold, so null and repeated ids do no harm. Null and empty
    texts and repeated rows stay.
    """
    content = F.xxhash64(documents["text"])
    found = (contaminated_passages(documents.select(content.alias("doc_id"), "text"), benchmark)
             .select(F.col("doc_id").alias("found")).distinct())
    return documents.join(found, content == found["found"], "left_anti")
