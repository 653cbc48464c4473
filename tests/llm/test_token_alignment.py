"""Aligned tokens against whole-text encoding and plain loops over byte offsets."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from conveyance.llm.token_alignment import align_documents, byte_level_alphabet

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(ids, sizes):
    at, out = 0, []
    for k, size in zip(ids, sizes):
        out.append((at, at + size, k))
        at += size
    return out


def by_loops(texts):
    """Rows as (n_a, n_b, n_groups, n_links, n_best, count_sum, sha256) from the definition."""
    a_model, b_model = Tokenizer.from_file(A_PATH), sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    a_model.encode_special_tokens = True
    alphabet, links, rows = byte_level_alphabet(), [], []
    for text in texts:
        target = (" " + (text or "")).encode()
        encoding = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a_bytes = [bytes(alphabet[c] for c in t) for t in encoding.tokens]
        b_ids = b_model.encode(text or "")
        b_bytes = [bytes([int(b_model.id_to_piece(k)[3:5], 16)]) if b_model.is_byte(k) else b_model.id_to_piece(k).replace("\u2581", " ").encode() for k in b_ids]
        if not text or b"".join(a_bytes) != target or b"".join(b_bytes) != target:
            links.append([])
            rows.append((0, 0, 0, ""))
            continue
        a, b = spans(encoding.ids, map(len, a_bytes)), spans(b_ids, map(len, b_bytes))
        both = sorted({x[1] for x in a} & {x[1] for x in b})
        groups, low = [], 0
        for high in both:
            groups.append("|".join(",".join(str(k) for s, e, k in side if low <= s and e <= high) for side in (a, b)))
            low = high
        links.append([(i, j) for s, e, i in a for t, f, j in b if s < f and t < e])
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(pair for found in links for pair in set(found))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(*row[:3], len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), row[3]) for row, found in zip(rows, links)]


def made_up_texts():
    rng = random.Random(4)
    parts = ["the", "reading", "Öffentlichkeit", "été", "don't", "1234", "<|endoftext|>", "</s>", "日本語", "\u00a0", "\u2003", "\u3000", "\n", "\t",
             " ", "  ", "...", "😀", "x\u0301", "_under_", "\x00", "ß", "\u0085", "'s", "привет", "한국어", "-"]
    texts = [None, "", " ", "  ", "a", "a ", "a  b", " lead", "trail \n", "with \u2581 mark", "x" * 3000, "the cat sat on the mat " * 40]
    return texts + ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randint(1, 40))) for _ in range(250)]


def test_equals_plain_loops(spark):
    texts = made_up_texts()
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, pairs string").repartition(5)
    found = {r["doc_id"]: tuple(r)[1:] for r in align_documents(docs, A_PATH, B_PATH).collect()}
    assert len(found) == len(texts)
    for k, expected in enumerate(by_loops(texts)):
        assert found[k] == expected, texts[k]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (None, "same"), (2, None)], "doc_id long, text string")
    rows = align_documents(docs, A_PATH, B_PATH).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 1, 3), (1, 2, 5), (1, 2, 5), (2, 0, 0)]
    assert align_documents(docs.limit(0), A_PATH, B_PATH).count() == 0
