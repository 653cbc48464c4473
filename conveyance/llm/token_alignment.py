"""How the tokens of two tokenizers line up in each text.

Both token sequences cover the same bytes. All tokens are sorted by where they start; a new
group begins where a start reaches the largest end so far, so a group is the smallest piece
of text that both tokenizers cut out. Within groups, tokens whose bytes overlap are linked.

Neither tokenizer joins across a space that follows a word, so text is cut there and each
different piece is encoded and aligned once. How many documents link two ids is summed
over the whole corpus from one table of pairs for each block of documents.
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

MOST_KNOWN_PIECES = 300_000
PIECES_AT_ONCE = 10_000
BLOCK_BYTES = 2 << 20
BLOCK_SCHEMA = """doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
    groups_sha256 array<string>, n_held array<int>, held binary, times binary, pairs array<long>, documents array<long>"""
RESULT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"""


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level BPE vocabularies: printable Latin-1
    characters for themselves, the others for characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def cuts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Spaces right after a character that is surely no white space, with more text after them."""
    at = np.flatnonzero(raw == 0x20)
    ends = np.zeros(len(raw) + 1, bool)
    ends[bounds] = True
    at = at[~ends[at] & ~ends[at + 1]]
    padded = np.concatenate([np.zeros(3, np.uint8), raw])
    last, second, third = padded[at + 2], padded[at + 1], padded[at]
    # UTF-8 lead bytes C2, E1, E2 and E3 also begin characters that are white space.
    word = ((last > 0x20) & (last < 0x7F)) | ((second >= 0xC3) & (second < 0xE0)) | ((third >= 0xE4) & (third < 0xF0))
    return at[word & (raw[at + 1] > 0x20)]


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``counts[0]`` values, then the same for the next."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _packed(values: np.ndarray, most: int) -> bytes:
    """Whole numbers up to ``most`` in as few bytes each as they need."""
    return values.astype(np.min_scalar_type(most)).tobytes()


def _unpacked(packed: pa.Scalar, count: int) -> np.ndarray:
    raw = packed.as_buffer()
    return np.frombuffer(raw, f"u{raw.size // max(count, 1) or 1}").astype(np.int64)


def align(a: np.ndarray, a_bytes: np.ndarray, b: np.ndarray, b_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group two token sequences over the same bytes, given ids and byte lengths.

    Returns each token's group (those of ``a``, then of ``b``) and the linked positions in each.
    """
    a_end, b_end = np.cumsum(a_bytes), np.cumsum(b_bytes)
    start, end = np.concatenate([a_end - a_bytes, b_end - b_bytes]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[True], start[order][1:] >= reach[:-1]])[:len(order)]) - 1
    first = np.searchsorted(b_end, a_end - a_bytes, "right")
    many = np.searchsorted(b_end - b_bytes, a_end, "left") - first
    return group, np.repeat(np.arange(len(a)), many), _expand(first, many)


class Aligner:
    """Both tokenizers, and how the pieces seen so far align. The table of pieces is bounded."""

    def __init__(self, byte_level: str, sentence_pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces)
        alphabet = byte_level_alphabet()
        vocabulary = self.a.get_vocab()
        self.a_tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.a_tokens[k] = bytes(alphabet[c] for c in token)
        self.b_tokens = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(k) else p.replace("\u2581", " ").encode()
                         for k in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(k)]]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in x], np.int64) for x in (self.a_tokens, self.b_tokens))
        tokens = self.a_tokens + self.b_tokens
        self.cut = not len(cuts(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])))
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.link_bounds, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: list[int], texts: list[bytes]) -> None:
        """Align new pieces. ``groups`` is None where a tokenizer does not give back the piece."""
        rests = [t.decode() for t in texts]
        a_ids = [e.ids for e in self.a.encode_batch_fast([" " + t for t in rests], add_special_tokens=False)]
        b_ids = self.b.encode(rests, num_threads=1)
        whole = [b" " + t for t in texts]
        good = np.array([b"".join(map(self.a_tokens.__getitem__, a)) == t == b"".join(map(self.b_tokens.__getitem__, b))
                         for a, b, t in zip(a_ids, b_ids, whole)], bool)
        n_a, n_b = (np.array([len(x) if ok else 0 for x, ok in zip(ids, good)], np.int64) for ids in (a_ids, b_ids))
        a, b = (np.array([k for x, ok in zip(ids, good) if ok for k in x], np.int64) for ids in (a_ids, b_ids))
        group, left, right = align(a, self.a_lengths[a], b, self.b_lengths[b])
        side, ids = np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b])
        piece = np.concatenate([np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)])
        order = np.lexsort((side, group))
        group, side, piece = group[order], side[order], piece[order]
        # After a token: a comma within its group's side, a bar between the sides, a semicolon between groups.
        mark = np.where(group[1:] != group[:-1], 2, side[1:] - side[:-1])
        marks = ",|;"
        shown = [f"{k}{marks[m]}" for k, m in zip(ids[order].tolist(), [*mark.tolist(), 2])]
        ends = np.searchsorted(piece, np.arange(len(texts) + 1))
        firsts = np.concatenate([[True], group[1:] != group[:-1]])[:len(group)]
        n_groups = np.bincount(piece[firsts], minlength=len(texts))
        self.place.update(zip(hashes, range(len(self.groups), len(self.groups) + len(hashes))))
        self.groups += ["".join(shown[low:high])[:-1] if ok else None for low, high, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), good)]
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups], 1)])
        per_piece = np.bincount(np.repeat(np.arange(len(texts)), n_a)[left], minlength=len(texts))
        self.link_bounds = np.concatenate([self.link_bounds, self.link_bounds[-1] + np.cumsum(per_piece)])
        self.links = np.concatenate([self.links, (a[left] << 32) | b[right]])

    def block(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        """One row for a block of documents, as ``BLOCK_SCHEMA`` names it."""
        raw, bounds = words.text_buffer(texts)
        at = cuts(raw, bounds) if self.cut else np.zeros(0, np.int64)
        filled = np.diff(bounds) > 0
        starts, ends = np.sort(np.concatenate([bounds[:-1][filled], at + 1])), np.sort(np.concatenate([at, bounds[1:][filled]]))
        hashes, first, piece = np.unique(words.hash_spans(raw, starts, ends, words.EXACT_CASE), return_index=True, return_inverse=True)
        if len(self.groups) > MOST_KNOWN_PIECES:
            self.forget()
        keys = hashes.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.place]
        for low in range(0, len(new), PIECES_AT_ONCE):
            part = new[low:low + PIECES_AT_ONCE]
            self._learn([keys[k] for k in part], [raw[starts[k]:ends[k]].tobytes() for k in first[part].tolist()])
        known = np.array([self.place[key] for key in keys], np.int64)
        groups = [self.groups[k] for k in known.tolist()]

        # A text with a piece that a tokenizer does not give back has no tokens.
        doc = np.searchsorted(bounds, starts, "right") - 1
        lost = np.array([g is None for g in groups], bool)
        fine = ~np.isin(doc, doc[lost[piece]]) if lost.any() else np.ones(len(doc), bool)
        doc, piece = doc[fine], piece[fine]
        limits = np.searchsorted(doc, np.arange(len(texts) + 1))
        sha = [hashlib.sha256(";".join([groups[k] for k in piece[low:high].tolist()]).encode()).hexdigest() if high > low else ""
               for low, high in zip(limits[:-1].tolist(), limits[1:].tolist())]

        n_links = np.diff(self.link_bounds)[known]
        pairs, links = np.unique(self.links[_expand(self.link_bounds[known], n_links)], return_inverse=True)
        link_first, many = np.cumsum(n_links) - n_links, n_links[piece]
        held, times = _counted(np.repeat(doc, many) * len(pairs) + links[_expand(link_first[piece], many)])
        holder, held = np.divmod(held, max(len(pairs), 1))
        documents = np.bincount(held, minlength=len(pairs))

        def per_document(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values[piece])])
            return total[limits[1:]] - total[limits[:-1]]

        sizes = self.sizes[known]
        row = {"doc_id": doc_ids.cast(pa.int64()), **{name: per_document(sizes[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups"))},
               "n_links": per_document(n_links), "groups_sha256": sha, "n_held": np.bincount(holder, minlength=len(texts)).astype(np.int32),
               "held": _packed(held, len(pairs)), "times": _packed(times, times.max(initial=1)), "pairs": pairs, "documents": documents}
        return pa.RecordBatch.from_arrays([_one_row(v) for v in row.values()], names=list(row))


def _one_row(values) -> pa.Array:
    if isinstance(values, bytes):
        return pa.array([values], pa.binary())
    values = values if isinstance(values, pa.Array) else pa.array(values, pa.string() if isinstance(values, list) else None)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, sentence_pieces: str) -> Aligner:
    return Aligner(byte_level, sentence_pieces)


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum, for each document of a block, what the corpus says about its links."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].values for name in batch.schema.names if name not in ("held", "times")}
            place, ends = row["place"].to_numpy(), np.cumsum(row["n_held"].to_numpy().astype(np.int64))
            held, times = (_unpacked(batch.column(name)[at], ends[-1]) for name in ("held", "times"))
            sums = []
            for name in ("best", "total"):
                by_pair = np.zeros(len(place), np.int64)
                by_pair[place] = row[name].to_numpy(zero_copy_only=False)
                along = np.concatenate([[0], np.cumsum(by_pair[held] * times)])
                sums.append(pa.array(np.diff(along[np.concatenate([[0], ends])])))
            yield pa.RecordBatch.from_arrays([*(row[k] for k in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *sums, row["groups_sha256"]],
                                             names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_documents(documents: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a sentencepiece model (B) in every text.

    ``byte_level`` and ``sentence_pieces`` are paths of their files, readable on every executor.
    A encodes the text after a space, which B puts there itself; special tokens inside texts are
    plain text. Per document: numbers of tokens, groups and links (overlapping A and B tokens);
    ``count_sum``, the number of documents that link the same two ids, summed over its links;
    ``n_best``, its links to the B id that most documents link to that A id, ties included; and
    ``groups_sha256``, a digest of all groups (``a1,a2|b1;a3|b2,b3``). Null and empty texts, and those
    that a tokenizer does not give back byte for byte, have zeros and an empty digest. Each row
    counts as a document of its own, also where ids repeat or are null.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentence_pieces)
        for batch in words.slices(batches, limit=BLOCK_BYTES):
            yield aligner.block(batch.column("doc_id"), batch.column("text"))
        aligner.forget()  # an idle worker should not hold memory that the next stage needs

    blocks = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, BLOCK_SCHEMA)
                    .withColumn("block", F.monotonically_increasing_id()), "aligned-blocks")
    held = (blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held"))
            .select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents")))
    totals = held.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.shiftright("pair", 32))
    # One row for each id of the first vocabulary.
    highest = F.broadcast(totals.groupBy("a").agg(F.max("total").alias("highest")))
    known = totals.join(highest, "a").select("pair", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))
    by_block = (held.join(known, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("found"))
                .select("block", F.col("found.place").alias("place"), F.col("found.total").alias("total"), F.col("found.best").alias("best")))
    empty = F.array().cast("array<int>")
    joined = blocks.drop("pairs", "documents").join(by_block, "block", "left").select(
        *[c for c in blocks.columns if c not in ("pairs", "documents", "block")],
        *[F.coalesce(F.col(c), empty.cast(t)).alias(c) for c, t in (("place", "array<int>"), ("total", "array<long>"), ("best", "array<int>"))])
    return joined.mapInArrow(_scored, RESULT_SCHEMA)
