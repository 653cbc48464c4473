"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one
vector: the first rotated twice, the second once, multiplied with the third. A language's
prototype bundles (sums) the vectors of all its texts, and a text belongs to the language
whose prototype has the highest cosine with the text's own bundle.

Bundling is linear, so a text's dot product with a prototype is the sum over its letter
triples of one number each. Those numbers are computed once for all triples, and a text is
then scored by looking them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm import words
from conveyance.llm.labelled import fold
from conveyance.llm.runs import sorted_runs

DIMENSIONS = 2048
SYMBOLS = 64


def _symbols() -> np.ndarray:
    """A symbol for each byte value: letters without regard to case, the trailing bytes of other
    alphabets (for Latin letters also without case), their leading bytes, and one for the rest."""
    out = np.zeros(256, np.int64)
    for k in range(26):
        out[65 + k] = out[97 + k] = 1 + k
    for k in range(0x80, 0xC0):
        out[k] = 27 + (k & 0x1F)
    out[0xC0:0xE0], out[0xE0:0xF0], out[0xF0:] = 59, 60, 61
    return out


_SYMBOLS = _symbols()
_LETTERS = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
_FIRST, _SECOND = np.roll(_LETTERS, 2, axis=1), np.roll(_LETTERS, 1, axis=1)


def bundle(counts: np.ndarray) -> np.ndarray:
    """The hypervector of a text or language from its count of each letter triple."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float32)
    total = np.zeros(DIMENSIONS)
    for k in np.flatnonzero(counts.any(axis=(1, 2))):
        total += _FIRST[k] * (_SECOND * (counts[k] @ _LETTERS)).sum(axis=0)
    return total


def triple_table(prototype: np.ndarray) -> np.ndarray:
    """The dot product of every letter triple's vector with a prototype."""
    return np.stack([(_FIRST[k] * prototype * _SECOND).astype(np.float32) @ _LETTERS.T
                     for k in range(SYMBOLS)]).ravel()


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each letter triple in a row of texts, each text padded to one triple at
    least, and where each text's begin."""
    raw, bounds = words.text_buffer(texts)
    symbols = np.concatenate([_SYMBOLS[raw], np.zeros(2, np.int64)])
    triples = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    for back in (1, 2):  # none reaches into the next text
        ends = bounds[1:] - back
        triples[ends[ends >= bounds[:-1]]] = 0
    return triples, bounds


def _bundle_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in words.slices(batches):
        triples, bounds = _triples(batch.column("text"))
        names, which = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        owner = np.repeat(which, np.diff(bounds))
        for k, name in enumerate(names.tolist()):
            part = np.bincount(triples[owner == k], minlength=SYMBOLS ** 3).astype(np.int32)
            counts[name] = counts[name] + part if name in counts else part
    for name, held in counts.items():
        held[0] = 0
        yield pa.RecordBatch.from_pydict({"lang": [name], "vector": [bundle(held).tobytes()]})


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (name,), run in sorted_runs(batches, ["lang"]):
        total = sum(np.frombuffer(v.as_buffer()) for v in run.column("vector"))
        yield pa.RecordBatch.from_pydict({"lang": [name], "vector": [total.tobytes()]})


def fit_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype of length 1 for each ``lang`` of the rows of ``text`` and ``lang``; the driver
    receives one vector a language. Rows with a null in either column teach nothing."""
    rows = (labelled.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(_bundle_languages, "lang string, vector binary")
            .repartition("lang").sortWithinPartitions("lang")
            .mapInArrow(_add_vectors, "lang string, vector binary").collect())
    vectors = {r["lang"]: np.frombuffer(r["vector"]) for r in rows}
    return {name: v / np.linalg.norm(v) for name, v in sorted(vectors.items()) if v.any()}


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text.

    ``score`` is the best language's share of all positive similarities, 0 to 1. A text that is
    null or has no letters, and any text if no language was learned, gets ``und`` with score 0.
    Of equally similar languages the first by name is taken.
    """
    names = pa.array([*prototypes, "und"], pa.string())
    tables = documents.sparkSession.sparkContext.broadcast([triple_table(v) for v in prototypes.values()])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            triples, bounds = _triples(batch.column("text"))
            scores = np.zeros((len(tables.value) + 1, batch.num_rows))
            for k, table in enumerate(tables.value):
                found = table[triples]
                found[triples == 0] = 0
                sums = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
                scores[k] = sums[bounds[1:]] - sums[bounds[:-1]]
            scores[-1] = -np.inf if len(tables.value) else 0
            best = scores.argmax(axis=0)
            best[~batch.column("has_letters").to_numpy(zero_copy_only=False)] = len(names) - 1
            positive = np.maximum(scores, 0)
            share = np.where(best < len(names) - 1, positive.max(axis=0) / np.maximum(positive.sum(axis=0), 1e-12), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(best)), pa.array(share)],
                names=["doc_id", "lang_pred", "score"])

    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters")).mapInArrow(
        emit, "doc_id long, lang_pred string, score double")


def document_languages(documents: DataFrame) -> DataFrame:
    """Learn from the languages given outside the held-out quarter and identify every document's."""
    part = fold(F.col("doc_id"), 4)
    prototypes = fit_languages(documents.where(part != 2))
    return identify_languages(documents, prototypes).select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score")
