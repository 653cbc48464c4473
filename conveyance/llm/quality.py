"""Document quality by Bradley-Terry ranking.

Of two documents, the one with the higher score is the likelier to be the better one. The
score is linear in features of the whole text: how often each kind of character occurs,
how long its words and lines are and how much it repeats. The weights come from preference
pairs (a good document against a bad one) by logistic loss on the differences of their
features. The score below which a document is rejected is the quantile of the labelled
scores that matches the share of bad documents. Every labelled text outside the held-out
fold takes part: weights and quantile come from sums over all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm import words
from conveyance.llm.labelled import fold
from conveyance.llm.runs import sorted_runs
from conveyance.llm.stored import stored

# Texts are compared within groups of about this size, each with this many of the other label or more.
GROUP_TEXTS = 5_000
OPPONENTS = 3
WEIGHT_DECAY = 1e-4
LEAST_SCORE = 0.3


def _kinds() -> np.ndarray:
    """A number for each byte value: lower case, upper case, digits, white space other than line
    ends, non-ASCII and control characters each share one; every other character has its own."""
    kinds, own = np.zeros(256, np.int64), 6
    for k in range(256):
        c = chr(k)
        if k >= 128:
            kinds[k] = 4
        elif c.isalpha():
            kinds[k] = 0 if c.islower() else 1
        elif c.isdigit():
            kinds[k] = 2
        elif c in " \t\r\v\f":
            kinds[k] = 3
        elif k < 32 and c != "\n" or k == 127:
            kinds[k] = 5
        else:
            kinds[k], own = own, own + 1
    return kinds


_KINDS = _kinds()
_N_KINDS = int(_KINDS.max()) + 1
N_FEATURES = _N_KINDS + 3


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text; an empty text has zeros only."""
    raw, bounds = words.text_buffer(texts)
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(n) * _N_KINDS, sizes)
    shares = np.bincount(owner + _KINDS[raw], minlength=n * _N_KINDS).reshape(n, _N_KINDS) / np.maximum(sizes, 1)[:, None]
    starts, ends, firsts = words.word_spans(raw, bounds)
    many = np.diff(firsts)
    _, distinct = words.distinct_per_text(words.hash_spans(raw, starts, ends), firsts)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    mean = (lengths[firsts[1:]] - lengths[firsts[:-1]]) / np.maximum(many, 1)
    varied = np.diff(distinct) / np.sqrt(np.maximum(many, 1))
    return np.column_stack([np.sqrt(shares), np.log1p(mean), np.log1p(many), np.log1p(varied)])


@dataclass
class QualityModel:
    weights: np.ndarray
    cut: float
    scale: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``LEAST_SCORE`` at the quantile that parts good from bad."""
        at_cut = np.log(LEAST_SCORE / (1 - LEAST_SCORE))
        return 1 / (1 + np.exp(-np.clip((features @ self.weights - self.cut) * self.scale + at_cut, -30, 30)))


def labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of all texts with a ``quality`` label outside the held-out fold, in groups: a row
    holds those of the ``good`` and of the ``bad`` texts of one group.

    Texts are measured before they meet their labels, so only features are shuffled. Equal texts
    count once, with the label that most of them have, 0 if both are as frequent.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"),
                 pa.array([x.tobytes() for x in text_features(batch.column("text")).astype(np.float32)], pa.binary())],
                names=["doc_id", "digest", "features"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in sorted_runs(batches, ["part"]):
            rows = [(label, x) for label, x in zip(run.column("label").to_pylist(), run.column("features").to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "good": pa.array([b"".join(x for label, x in rows if label == 1)], pa.binary()),
                "bad": pa.array([b"".join(x for label, x in rows if label != 1)], pa.binary())})

    learned = fold(F.col("doc_id"), 5) != 0
    measured = (documents.where(F.col("text").isNotNull() & learned)
                .select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("digest"))
                .mapInArrow(measure, "doc_id long, digest long, features binary"))
    marked = labels.where(F.col("quality").isNotNull() & learned).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    texts = stored(measured.join(marked, "doc_id").groupBy("digest").agg(
        (F.avg("label") > 0.5).cast("int").alias("label"), F.max("features").alias("features")), "labelled-features")
    groups = texts.count() // GROUP_TEXTS + 1
    return stored(texts.withColumn("part", F.pmod("digest", F.lit(groups))).repartition("part")
                  .sortWithinPartitions("part", "digest").mapInArrow(pack, "good binary, bad binary"), "feature-groups")


def _total(groups: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` (an array of fixed size) over all groups; the driver receives one array a task."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in zip(batch.column("good"), batch.column("bad")):
                part = measure(*(np.frombuffer(x.as_buffer(), np.float32).reshape(-1, N_FEATURES).astype(float) for x in row))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.astype(float).tobytes()]})

    return sum((np.frombuffer(r["total"]) for r in groups.mapInArrow(emit, "total binary").collect()), np.zeros(1))


def _differences(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Good texts minus bad ones: every text of a group meets at least ``OPPONENTS`` others, if there are as many."""
    if not len(good) or not len(bad):
        return np.zeros((0, N_FEATURES))
    at = np.arange(max(len(good), len(bad)))
    fewer = min(len(good), len(bad))
    shifts = sorted({k * fewer // OPPONENTS for k in range(OPPONENTS)})
    if len(good) < len(bad):
        return np.concatenate([good[(at + k) % fewer] - bad for k in shifts])
    return np.concatenate([good - bad[(at + k) % fewer] for k in shifts])


def _preference_weights(groups: DataFrame, spread: np.ndarray) -> np.ndarray:
    """Newton's method for the logistic loss on the differences; each step reads all groups once."""
    weights = np.zeros(N_FEATURES)
    for _ in range(25):
        def slopes(good: np.ndarray, bad: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = _differences(good, bad) / spread
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            return np.concatenate([[len(x)], x.T @ (1 - p), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        total = _total(groups, slopes)
        decay = max(total[0], 1) * WEIGHT_DECAY
        step = np.linalg.solve(total[1 + N_FEATURES:].reshape(N_FEATURES, -1) + decay * np.eye(N_FEATURES),
                               total[1:1 + N_FEATURES] - decay * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return weights / spread


def _quantile(groups: DataFrame, weights: np.ndarray, share: float, n: int) -> float:
    """The exact ``share`` quantile of all scores, between its two neighbours in order. Counts in ever
    narrower bins lead to both, whatever the number of texts."""
    place = share * (n - 1)
    ranks = [int(place), min(int(place) + 1, n - 1)]

    def ranked(rank: int) -> float:
        low, high = -np.inf, np.inf
        edges = np.concatenate([[-np.inf], np.linspace(-1e4, 1e4, 20_001), [np.inf]])
        while True:
            def count(good: np.ndarray, bad: np.ndarray, edges: np.ndarray = edges) -> np.ndarray:
                raw = np.concatenate([good, bad]) @ weights
                return np.bincount(np.searchsorted(edges, raw, "right"), minlength=len(edges) + 1)

            at = int(np.searchsorted(np.cumsum(_total(groups, count)), rank, "right"))
            low, high = edges[at - 1], edges[min(at, len(edges) - 1)]
            if not np.isfinite(low + high) or high - low <= 1e-9 * max(1.0, abs(low)):
                return float(low if np.isfinite(low) else high)
            edges = np.linspace(low, high, 20_001)

    lower, upper = (ranked(rank) for rank in ranks)
    return lower + (upper - lower) * (place - ranks[0])


def fit_quality(groups: DataFrame) -> QualityModel:
    """Learn from all of :func:`labelled_features`. Without both labels every text scores alike, as good."""
    def moments(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        both = np.concatenate([good, bad])
        return np.concatenate([[len(good), len(bad)], both.sum(axis=0), (both ** 2).sum(axis=0)])

    total = _total(groups, moments)
    if len(total) == 1 or not total[0] or not total[1]:
        return QualityModel(np.zeros(N_FEATURES), -1.0, 1.0)
    n = total[0] + total[1]
    mean, square = total[2:2 + N_FEATURES] / n, total[2 + N_FEATURES:] / n
    weights = _preference_weights(groups, np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3)
    return QualityModel(weights, _quantile(groups, weights, total[1] / n, int(n)), 1.0)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from its whole text;
    a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(text_features(batch.column("text"))))],
                names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        emit, "doc_id long, score double")


def ranked_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels.quality`` outside the held-out fifth and score every document."""
    model = fit_quality(labelled_features(documents, labels))
    return score_quality(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``LEAST_SCORE``, with all their columns."""
    model = fit_quality(labelled_features(documents, labels))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield batch.filter(pa.array(shared.value.scores(text_features(batch.column("text"))) >= LEAST_SCORE))

    return documents.mapInArrow(emit, documents.schema)
