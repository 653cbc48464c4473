import random

import numpy as np
from pyspark.sql import functions as F

from conveyance.llm import decontamination
from conveyance.llm.bitmaps import bitmap_of, may_hold, size_for
from conveyance.llm.decontamination import contaminated_passages, without_contaminated


def test_copies_with_changed_words_are_found(spark):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(3000)] + ["the"] * 500

    def text(n):
        return rng.choices(vocabulary, k=n)

    items = [text(rng.randint(15, 60)) for _ in range(40)] + [text(300)]
    docs, expected = [], set()
    for k in range(400):
        body = text(rng.randint(0, 200))
        if k % 4 == 0:
            item = rng.randrange(len(items))
            copy = [w if rng.random() > 0.1 else "changed" for w in items[item]]
            if k % 8 == 0:
                copy.insert(len(copy) // 2, "extra")
            if sum(a == b for a, b in zip(copy, items[item])) >= 0.8 * len(copy) or k % 8 == 0:
                expected.add((k, item))
            docs.append((k, " ".join(body[:50]) + "\n" + "*** ".join(copy).upper() + " ." + " ".join(body[50:])))
        else:
            docs.append((k, " ".join(body + items[k % 40][:5])))
    docs += [(900, None), (901, ""), (None, " ".join(items[0])), (902, " ".join(items[1])), (902, " ".join(items[1]))]
    expected.add((902, 1))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, seed string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(98, None), (99, "too short")],
                                      "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated_passages(frame, benchmark).collect()}
    assert found - expected <= {(d, i) for d, i in found if d % 4 == 0}
    assert len(expected - found) <= 0.02 * len(expected)
    kept = without_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and kept.count() == len(docs) - len({d for d, _ in found}) - 2
    assert contaminated_passages(frame, benchmark.limit(0)).count() == 0
    assert contaminated_passages(frame.limit(0), benchmark).count() == 0


def test_exact_excerpts_of_a_long_item_are_found(spark):
    item = [f"w{k}" for k in range(1000)]
    docs = [(1, item[100:900]), (2, ["before"] * 70 + item[437:537] + ["after"] * 70), (3, item[300:340] + ["other"] * 200)]
    found = contaminated_passages(
        spark.createDataFrame([(k, " ".join(t)) for k, t in docs], "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7)}
    assert {r["doc_id"]: r["share"] for r in found}[1] == 1.0


def test_a_full_filter_hides_no_copy(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "bitmap_of", lambda *_: np.full(1 << 21, 255, np.uint8))
    item = " ".join(f"w{k}" for k in range(20))
    text = " ".join(f"before{k}" for k in range(200)) + f" {item} " + " ".join(f"after{k}" for k in range(200))
    found = contaminated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                  spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["share"], r["first_word"]) for r in found] == [(1, 7, 1.0, 200)]


def test_the_filter_grows_with_its_keys(spark):
    n = 3_000_000
    bits = bitmap_of(spark.range(n).select(F.xxhash64("id")), size_for(n), 4)
    others = np.random.default_rng(1).integers(0, 1 << 63, 1 << 18, dtype=np.uint64) * np.uint64(2)
    listed = np.array([r[0] for r in spark.range(1000).select(F.xxhash64("id")).collect()])
    assert may_hold(bits, listed, 4).all()
    assert may_hold(bits, others, 4).mean() < 0.005


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Who wrote Hamlet?"), (2, "photosynthesis"), (3, "水在标准大气压下的沸点是多少度"), (4, "光合作用"),
             (5, "ประเทศไทยมีกี่จังหวัด"), (6, "one two three four five")]
    docs = [(1, "Q: who wrote Hamlet? Who wrote Hamlet!"), (2, "Who really wrote Hamlet"), (3, "Photosynthesis"),
            (4, "请问水在标准大气压下的沸点是多少度呢"), (5, "植物的光合作用很重要"), (6, "ถามว่าประเทศไทยมีกี่จังหวัดครับ"),
            (7, "one two three four"), (8, "zero one two three four five six"), (9, "光合的作用")]
    found = contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2), (4, 3), (5, 4), (6, 5), (8, 6)}
    assert {r["first_word"] for r in found if r["doc_id"] == 1} == {1}


def test_items_of_every_length_are_found_with_changed_words(spark):
    rng = random.Random(2)
    items, docs, copies = [], [], 12
    for size in range(6, 61):
        items.append((size, " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))))
        for copy in range(copies):
            words = items[-1][1].split()
            for k in rng.sample(range(size), size // 4):
                words[k] = "changed"
            docs.append((size * 100 + copy, " ".join(["before"] * copy + words + ["after"] * (copy % 3))))
    found = contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert all(doc // 100 == item for doc, item in pairs)
    assert all(sum(doc // 100 == size for doc, _ in pairs) == copies for size in range(6, 15))
    assert len(pairs) >= 0.95 * len(docs)
