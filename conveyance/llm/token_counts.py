"""Token counts from a cache keyed by what a text holds and which tokenizer counts it.

A document's content digest is joined to the counts stored for this tokenizer version.
Only texts whose digest is missing are encoded, each once, and their counts are appended
to the cache for later runs.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.llm import words
from conveyance.llm.stored import stored
from conveyance.workspace import folder_exists, fresh_path

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
MOST_KNOWN_WORDS = 3_000_000


class WordCounter:
    """Counts tokens by the words between white space, each encoded by the library once.

    Fits tokenizers that drop white space and never join across it: there, a text has as many
    tokens as its words have one by one. The table of known words is bounded.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        if len(self.known) + len(hashes) > MOST_KNOWN_WORDS:
            self.known, self.counts = self.known[:0], self.counts[:0]
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.counts = np.concatenate([self.counts, np.array([len(x) for x in found], np.int64)])[order]

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def count(self, texts: pa.Array) -> np.ndarray:
        raw, bounds = words.text_buffer(texts)
        starts, ends, firsts = words.word_spans(raw, bounds)
        hashes, first, which = np.unique(words.hash_spans(raw, starts, ends, words.EXACT_CASE),
                                         return_index=True, return_inverse=True)
        counts = np.zeros(len(hashes), np.int64)
        at, hit = self._place(hashes)
        counts[hit] = self.counts[at[hit]]
        if not hit.all():
            new = np.flatnonzero(~hit)
            self._learn(hashes[new], [raw[a:b].tobytes().decode("utf-8", "replace")
                                      for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            counts[new] = self.counts[self._place(hashes[new])[0]]
        total = np.concatenate([[0], np.cumsum(counts[which])])
        return total[firsts[1:]] - total[firsts[:-1]]


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> WordCounter:
    return WordCounter(path)


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer's file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(documents: DataFrame, tokenizer: str, cache: str | None = None, most_tokens: int = 2048) -> DataFrame:
    """Count the tokens of every whole text with a word-level BPE tokenizer.

    ``tokenizer`` is the path of its file, readable on every executor; it must drop white
    space. ``cache`` is a folder in shared storage that holds counts of earlier runs and gets
    the new ones; without it, a new one is begun. Texts that differ only in white space share
    an entry. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, one row per
    document; a null text counts as empty.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    cache = cache or fresh_path(spark, "token-counts")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), 256))
    keys = stored(texts.select("doc_id", F.xxhash64("text").alias("content"), F.octet_length("text").cast("long").alias("n_bytes"),
                               digest.alias("digest")), "text-digests")

    def stored_counts() -> DataFrame:
        if not folder_exists(spark, cache):
            return spark.createDataFrame([], CACHE_SCHEMA).select("digest", "n_tokens")
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array([version] * batch.num_rows, pa.string()),
                 pa.array(counter.count(batch.column("text")))], names=["digest", "tokenizer", "n_tokens"])

    # One row speaks for each missing digest. Ids may be null or repeat, so its text's hash names it too.
    missing = (keys.groupBy("digest").agg(F.min(F.struct("doc_id", "content")).alias("chosen"))
               .join(stored_counts(), "digest", "left_anti"))
    (texts.join(missing.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("chosen.doc_id"))
                & (F.xxhash64("text") == F.col("chosen.content")))
     .select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache))
    return keys.join(stored_counts(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > most_tokens).alias("over_limit"))
