import random

from conveyance.llm.mixing import fair_mix, mixed_documents


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, full, targets = 1.5 * sum(sizes.values()), set(), {}
    while True:
        open_ = [s for s in names if s not in full]
        level = (left - sum(2 * sizes[s] for s in full)) / max(sum(weights[s] for s in open_), 1)
        over = [s for s in open_ if level * weights[s] > 2 * sizes[s]]
        if not over:
            return {s: 2.0 * sizes[s] if s in full else level * weights[s] for s in names}
        full |= set(over)


def made_up_docs(spark):
    rng = random.Random(1)
    rows = [(k, " ".join("w" for _ in range(rng.randint(0, 60))), rng.choice(["a", "b", "b", "b", "b", "c", "d", None]), 1)
            for k in range(3000)]
    rows += [(5000, None, "a", 1), (5001, "one\ttwo x\nthree", "é", 1), (None, "no id", "z", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_every_source_comes_near_its_target(spark):
    rows, docs = made_up_docs(spark)
    out = fair_mix(docs).collect()
    assert len(out) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in out:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(r["source_size"] == sizes[r["source"]] for r in out)
    for source, t in expected_targets(sizes).items():
        assert abs(target[source] - t) < 1e-6 * max(t, 1)
        assert abs(taken[source] - t) <= 130, source
    assert {r["doc_id"]: r["size"] for r in out}[5001] == 3
    again = fair_mix(docs.repartition(5)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_documents_come_as_often_as_taken(spark):
    _, docs = made_up_docs(spark)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r["doc_id"]: r["times"] for r in fair_mix(docs).collect() if r["times"]}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b", "x", 1.0)] * 3 + [(1, "c d e", "x", 1.0), (None, "f", "x", 1.0), (None, "g h", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, finish double")
    mixed = mixed_documents(docs, budget=2.0)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(str(r) for r in docs.collect() for _ in range(2))


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert fair_mix(empty).count() == 0 and mixed_documents(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None), (1, " ", None)], empty.schema)
    assert [r["taken"] for r in fair_mix(blank).collect()] == [0, 0]
