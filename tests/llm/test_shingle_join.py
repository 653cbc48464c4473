"""The similarity join against all pairs compared one by one, on made-up word lists."""

import random
import re

import pytest

from conveyance.llm import shingle_join
from conveyance.llm.shingle_join import one_of_each_group, similar_documents

SCHEMA = "doc_id long, text string, n_shingles string, component_id string"


def shingle_set(text):
    text = (text or "").translate({k: k + 32 for k in range(65, 91)})
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[k:k + 5]) for k in range(len(found) - 4)}


def by_brute_force(rows, percent=75):
    sets = {doc: shingle_set(text) for doc, text in rows}
    smallest = {doc: doc for doc in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return {doc: (len(sets[doc]), smallest[doc]) for doc in sets}


def found_by_join(spark, rows, percent=75):
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    out = similar_documents(docs, percent).collect()
    assert len(out) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out}


def near_copies(rng, base, count, most_edits):
    for _ in range(count):
        copy = list(base)
        for _ in range(rng.randint(0, most_edits)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
        yield " ".join(copy)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    common = " ".join(rng.choices(vocabulary, k=60))
    texts += [common + " " + " ".join(rng.choices(vocabulary, k=rng.randint(5, 60))) for _ in range(40)]
    for edits in (3, 8, 14):
        texts += near_copies(rng, rng.choices(vocabulary, k=rng.randint(80, 200)), 60, edits)
    texts += texts[:10] * 3
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = by_brute_force(rows)
    assert len({c for _, c in expected.values()}) < len(rows) - 100
    assert found_by_join(spark, rows) == expected


def test_a_group_of_many_blocks_leaves_no_table_of_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", 25)
    written, compare = [], shingle_join.connected_components
    monkeypatch.setattr(shingle_join, "connected_components", lambda links: written.append(links) or compare(links))
    rng = random.Random(9)
    rows = list(enumerate(near_copies(rng, [f"w{k}" for k in range(150)], 200, 9)))
    assert found_by_join(spark, rows) == by_brute_force(rows)
    plan = written[1]._jdf.queryExecution().executedPlan().toString()
    assert "team" in plan and "counts" not in plan


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É é"),
            (8, "é é"), (9, "x" * 400_000), (10, "x" * 400_000), (11, "y " * 50_000), (12, "y " * 60_000),
            (-3, "one\ttwo\n"), (13, "a b c d e"), (14, "a b c d e f"), (15, "one two")]
    assert found_by_join(spark, rows) == by_brute_force(rows)


def test_no_rows(spark):
    assert found_by_join(spark, []) == {}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text), (2, text + " more"), (5, text), (5, text), (8, "other words"), (8, "other words"), (9, None), (9, None),
            (10, ""), (None, text), (None, "no id")]
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    kept = one_of_each_group(docs)
    assert kept.schema == docs.schema
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(2, text + " more"), (8, "other words"), (9, ""), (10, ""), (0, text), (0, "no id")])
    assert one_of_each_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [50, 90])
def test_other_thresholds(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = ["a b c d e", "a b c d e f", "a b c d e f g"]
    for size in (6, 8, 12, 30, 90):
        rows += near_copies(rng, rng.choices(vocabulary, k=size), 12, size // 12 + 1)
        base = rng.choices(vocabulary, k=size)
        rows += [" ".join(base[:size - k]) for k in range(min(size, 12))]
    rows = list(enumerate(rows))
    assert found_by_join(spark, rows, percent) == by_brute_force(rows, percent)
