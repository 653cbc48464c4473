"""Spelling variants against a comparison of all words. All words are made up for the test."""

import random
from collections import Counter

from conveyance.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1:] == b[same + (len(a) == len(b)):]


def by_all_pairs(words, letters=7, times=2, ratio=10):
    n = {w: k for w, k in Counter(w for w in words if w).items() if len(w) >= letters and k >= times}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def made_up_words():
    rng = random.Random(8)
    words = [None, "short", "once-only"] + ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 40 + ["aaaaaaaaa"] * 400 + ["ÿaaaaaaa"] * 2 + ["zebrafish"] * 30 + ["zebrafisch"] * 2
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(7, 10)))
        words += [word] * rng.choice([1, 2, 30])
        for _ in range(6):
            k = rng.randrange(len(word))
            words += [word[:k] + rng.choice(["", "a", "b", "ß"]) + word[k + rng.randint(0, 1):]] * 2
    for size in (63, 64, 65, 66, 200):
        words += ["x" * size] * 2 + ["x" * (size // 2) + "y" + "x" * (size - size // 2 - 1)] * 30
    return words + ["q" * 50_000] * 2 + ["q" * 49_999 + "é"] * 25


def test_equals_all_pairs(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5)
    assert {tuple(r) for r in spelling.variant_groups(table).collect()} == by_all_pairs(words)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Änderung READING-Letters 1234567 éÀ×÷abcd shorty"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "Änderung"), (1, "reading"), (1, "letters"), (1, "éÀ×÷abcd")]
    assert spelling.variant_groups(spelling.letter_runs(docs.limit(0))).count() == 0
    assert spelling.variant_groups(spelling.letter_runs(docs)).count() == 0
