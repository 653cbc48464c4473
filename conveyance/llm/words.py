"""Word and shingle hashes of many texts at once, for use inside Arrow tasks.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D), with
A-Z read as a-z. Its hash is a polynomial over per-byte random values modulo 2**64,
taken from running sums over the text buffer, so no Python code runs per word. Equal
words always have equal hashes; different ones share a hash with a chance of about
2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Text bytes handled at once: bounds the memory of a task however long its batches are.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 17
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits, for callers that read "stupid***" as "stupid".
IS_MARK = np.zeros(256, bool)
IS_MARK[[k for k in range(128) if not chr(k).isalnum()]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


ANY_CASE, EXACT_CASE = _byte_values(True), _byte_values(False)
_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``limit`` bytes; a longer
    text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(raw: np.ndarray, bounds: np.ndarray,
               between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word. ``between``
    tells for each byte value whether it parts words."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~between[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[bounds] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def _long_word(raw: np.ndarray, values: np.ndarray) -> int:
    total, scale = 0, 1
    for at in range(0, len(raw), _BLOCK):
        part = values[raw[at:at + _BLOCK]]
        total += scale * int(np.sum(part * _POWERS[:len(part)], dtype=np.uint64))
        scale = scale * int(_POWERS[_BLOCK]) % (1 << 64)
    return total % (1 << 64)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = ANY_CASE) -> np.ndarray:
    """The hash of each span of bytes; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = int(np.searchsorted(ends, low + _BLOCK, "right"))
        if stop <= at:
            out[at] = _long_word(raw[low:ends[at]], values)
            at += 1
            continue
        part = values[raw[low:ends[stop - 1]]]
        part *= _POWERS[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        begin = starts[at:stop] - low
        out[at:stop] = (sums[ends[at:stop] - low] - sums[begin]) * _INVERSES[begin]
        at = stop
    return mix(out)


def hash_words(texts: pa.Array, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more entry than texts)."""
    raw, bounds = text_buffer(texts)
    starts, ends, firsts = word_spans(raw, bounds, between)
    return hash_spans(raw, starts, ends), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and where each text's begin.

    A text of fewer words gives its whole sequence as one; a text without words gives none.
    """
    counts = np.diff(firsts)
    many = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(many)]).astype(np.int64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    at = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], many)
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(np.minimum(counts, size), many)
    for k in range(size):
        part = (padded[at + k] + _U(k + 1)) * _U(pow(_BASE, k + 2, 1 << 64))
        if k and (counts < size).any():
            part[short <= k] = 0
        out += part
    return mix(out), bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and the new bounds."""
    values = values.copy()
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[low:high].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


class WordTable:
    """A bounded table from word hash to a value, looked up for whole arrays."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.hashes >> _U(44)).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``words`` the listed ones are, and their values."""
        at = np.flatnonzero(self.maybe[(words >> _U(44)).astype(np.int64)])
        if not len(at):
            return at, self.values[:0]
        place = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        hit = self.hashes[place] == words[at]
        return at[hit], self.values[place[hit]]
