"""Toxic passages as maximum-scoring segments of word log-odds.

Each word's score is the log-odds that a document holding it is toxic, with a Dirichlet
prior that pulls rare words to the share of toxic documents; words without evidence all
score that share, which is negative. One scan finds every maximal segment of positive
score. Karlin-Altschul statistics tell how often segments as good arise in clean text of
the same length, over the best segments together, and a logistic curve turns that
evidence into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm import words
from conveyance.llm.labelled import fold, labelled_sample

# Labelled documents to learn from.
SAMPLE_DOCUMENTS = 20_000
# How many documents' worth of evidence the Dirichlet prior counts for.
PRIOR_DOCUMENTS = 10.0


@dataclass
class ToxicityModel:
    table: words.WordTable
    rest: float
    decay: float = 1.0
    density: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """Minus the log-probability that clean text of this length has segments as good."""
        best = total = 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.decay * score - math.log(max(self.density * n_words, 1e-9))
            if total > 0:
                best = max(best, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r))
        return best

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * evidence))))


def maximal_segments(places: list[int], scores: list[float], rest: float) -> list[tuple[int, int, float]]:
    """All maximal segments (first word, last word, score) of a text whose words at ``places``
    have these positive ``scores`` and whose other words each score ``rest``, below 0."""
    # First, last, sum before it, sum after it, and the nearest earlier one with a lower sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        before = total + rest * (place - at)
        total, at = before + score, place + 1
        first, lower = place, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, _, before, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
        found.append((first, place, before, total, lower))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def _text_segments(batch: pa.RecordBatch, model: ToxicityModel) -> Iterator[tuple[int, list]]:
    """The number of words and the segments of each text."""
    hashes, firsts = words.hash_words(batch.column("text"), words.IS_MARK)
    at, scores = model.table.find(hashes)
    cuts = np.searchsorted(at, firsts).tolist()
    firsts, places, scores = firsts.tolist(), at.tolist(), scores.tolist()
    for k in range(batch.num_rows):
        low, high = cuts[k], cuts[k + 1]
        yield firsts[k + 1] - firsts[k], maximal_segments(
            [p - firsts[k] for p in places[low:high]], scores[low:high], model.rest) if high > low else []


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        hashes, bounds = words.distinct_per_text(*words.hash_words(batch.column("text"), words.IS_MARK))
        toxic = np.repeat(batch.column("label").to_numpy() == 1, np.diff(bounds))
        found, place = np.unique(hashes, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.bincount(place[toxic], minlength=len(found))),
             pa.array(np.bincount(place[~toxic], minlength=len(found)))], names=["word", "toxic", "clean"])


def logistic(x: np.ndarray, y: np.ndarray, weight_decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column of ``x`` may be ones."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + weight_decay * np.eye(len(w)),
                               x.T @ (y - p) - weight_decay * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from rows of ``text`` and ``label`` (1: toxic). The driver receives the
    words that speak for toxicity and one small row a text, both bounded by the size of the sample. Without both labels every text scores alike."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    rest = min(math.log(share / (1 - share)), -0.1)
    counts = sample.mapInArrow(_count_words, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + PRIOR_DOCUMENTS * share) / (F.col("clean") + PRIOR_DOCUMENTS * (1 - share)))
    kept = (counts.withColumn("score", odds).where("score > 0").select("word", "score").toPandas())
    model = ToxicityModel(words.WordTable(kept["word"].to_numpy(np.int64).view(np.uint64),
                                          kept["score"].to_numpy(np.float64)), rest)
    if not len(kept) or not n_clean:
        model.intercept, model.slope = rest, 0.0
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = list(_text_segments(batch, model))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for *_, s in segments] for _, segments in found], pa.list_(pa.float64()))],
                names=["label", "n_words", "scores"])

    rows = sample.mapInArrow(measure, "label int, n_words long, scores array<double>").collect()
    clean_words = max(sum(r["n_words"] for r in rows if r["label"] == 0), 1)
    clean_scores = [s for r in rows if r["label"] == 0 for s in r["scores"]]
    chance = (len(clean_scores) + 0.5) / clean_words
    typical = float(np.mean(clean_scores)) if clean_scores else float(kept["score"].mean())
    low, high = 1e-6, 50.0
    for _ in range(60):  # where the expected exponential of a clean word's score is 1
        model.decay = (low + high) / 2
        grows = math.exp(model.decay * rest) * (1 - chance) + chance * math.exp(min(model.decay * typical, 700)) > 1
        low, high = (low, model.decay) if grows else (model.decay, high)
    model.density = chance * math.exp(model.decay * min(typical, float(kept["score"].min())))
    x = np.array([[model.evidence(r["n_words"], r["scores"]), 1.0] for r in rows])
    model.slope, model.intercept = logistic(x, np.array([r["label"] == 1 for r in rows], float)).tolist()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``evidence`` and ``passages`` of every document.

    A passage has the first word, the number of words and the score of a maximal segment;
    words are runs of letters, digits and non-ASCII characters. A null, blank or empty text
    has no passages and the lowest score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in words.slices(batches):
            found = list(_text_segments(batch, model))
            evidence = [model.evidence(n, [s for *_, s in segments]) if segments else 0.0 for n, segments in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([model.probability(e) for e in evidence], pa.float64()),
                 pa.array(evidence, pa.float64()),
                 pa.array([[{"first_word": a, "n_words": b - a + 1, "score": s} for a, b, s in segments]
                           for _, segments in found], pa.list_(passage))],
                names=["doc_id", "score", "evidence", "passages"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        emit, "doc_id long, score double, evidence double, "
              "passages array<struct<first_word: long, n_words: long, score: double>>")


def toxic_documents(documents: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Learn from ``labels.toxic`` outside the held-out fifth and score every document."""
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", SAMPLE_DOCUMENTS))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= least_score).cast("int").alias("predicted"), "passages")
