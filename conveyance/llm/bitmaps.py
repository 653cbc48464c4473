"""A filter of bounded size that says which rows may matter, to skip work in a scan.

It never says no to a listed key. To others it says yes by chance, more often the fuller it
is, so callers must still compare or join the keys themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 24
MOST_BITS = 30
_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, bits: int, probe: int = 0) -> np.ndarray:
    """A bit for each key. Keys are taken as they are, so they should be well-mixed hashes."""
    return ((keys.view(np.uint64) * np.uint64(pow(_STEP, probe, 1 << 64))) >> np.uint64(64 - bits)).astype(np.int64)


def _mark(size: int, probes: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << (size - 3), np.uint8)
        for batch in batches:
            for probe in range(probes):
                place = _places(batch.column(0).to_numpy(), size, probe)
                np.bitwise_or.at(bits, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))
        if bits.any():
            yield pa.RecordBatch.from_pydict({"bits": [bits.tobytes()]})
    return emit


def size_for(n_keys: int) -> int:
    """The size, as a power of two, that gives each key 16 bits or more, up to ``MOST_BITS``."""
    return min(MOST_BITS, max(BITS, (16 * n_keys).bit_length()))


def bitmap_of(hashes: DataFrame, size: int = BITS, probes: int = 1) -> np.ndarray:
    """The filter of 2**``size`` bits for the only column (long) of ``hashes``, with ``probes`` bits
    for each key. The driver holds one array at a time."""
    bits = np.zeros(1 << (size - 3), np.uint8)
    for row in hashes.mapInArrow(_mark(size, probes), "bits binary").toLocalIterator():
        bits |= np.frombuffer(row["bits"], np.uint8)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray, probes: int = 1) -> np.ndarray:
    """Which keys may be listed; ``probes`` as the filter was made with."""
    size = len(bits).bit_length() + 2
    at = np.arange(len(keys))
    for probe in range(probes):
        place = _places(keys[at], size, probe)
        at = at[(bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
    found = np.zeros(len(keys), bool)
    found[at] = True
    return found
