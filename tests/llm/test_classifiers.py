"""Held-out accuracy of the learned operators on made-up texts, and odd rows."""

import random
import time

from conveyance.llm.language import document_languages
from conveyance.llm.quality import N_FEATURES, good_documents, labelled_features, ranked_documents
from conveyance.llm.toxicity import maximal_segments, toxic_documents

ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "12 34 !?"), (9005, "z" * 300_000), (None, "no id")]


def frame(spark, rows):
    return spark.createDataFrame([(d, t, "x", 0.5) for d, t in rows + ODD], "doc_id long, text string, source string, score double")


def accuracy(out, truth, column):
    held = [r for r in out if r["held_out"] and r["doc_id"] in truth]
    assert len(held) > 50
    return sum(r[column] == truth[r["doc_id"]] for r in held) / len(held)


def test_toxicity(spark):
    rng = random.Random(4)
    plain, rude = [f"word{k}" for k in range(800)], ["vilething", "nastything", "badthing"]
    truth = {k: int(k % 6 == 0) for k in range(1500)}
    rows = [(k, " ".join(rng.choices(plain, k=rng.randint(5, 200)) + rng.choices(rude, k=4) * toxic)) for k, toxic in truth.items()]
    labels = spark.createDataFrame([*truth.items(), (9001, 1), (9003, None)], "doc_id long, toxic int")
    out = toxic_documents(frame(spark, rows), labels).collect()
    assert len(out) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in out)
    assert accuracy(out, truth, "predicted") > 0.97
    none = toxic_documents(frame(spark, rows[:5]), labels.limit(0)).collect()
    assert len(none) == 5 + len(ODD) and not any(r["predicted"] for r in none)


def test_segments_equal_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randint(1, 14)
        scores = [rng.choice([-1.0, -1.0, 1.5, 0.75, 2.25]) for _ in range(n)]

        def split(low, high):  # by definition: the best segment first, then those beside it
            best = max(((sum(scores[a:b]), a - b, -a) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            a, size = -best[2], -best[1]
            return split(low, a) + [sum(scores[a:a + size])] + split(a + size, high)

        places = [k for k, s in enumerate(scores) if s > 0]
        found = maximal_segments(places, [scores[k] for k in places], -1.0)
        assert abs(sum(s for *_, s in found) - sum(split(0, n))) < 1e-9
        assert all(abs(sum(scores[a:b + 1]) - s) < 1e-9 for a, b, s in found)


def test_quality(spark):
    rng = random.Random(5)
    words = [f"word{k}" for k in range(500)]
    truth = {k: int(k % 5 != 0) for k in range(1500)}
    rows = [(k, (" " if good else "!! ## ").join(rng.choices(words, k=rng.randint(20, 200)))) for k, good in truth.items()]
    labels = spark.createDataFrame([*truth.items(), (9001, 0)], "doc_id long, quality int")
    docs = frame(spark, rows)
    out = ranked_documents(docs, labels).collect()
    assert len(out) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in out)
    assert accuracy(out, truth, "predicted") > 0.97
    kept = good_documents(docs, labels)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in out if r["predicted"]}
    assert ranked_documents(docs.limit(0), labels).count() == 0
    assert good_documents(docs, labels.limit(0)).count() == len(rows) + len(ODD)


def test_quality_learns_from_every_labelled_text(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "concat('made-up text ', id, if(id % 3 = 0, ' !!', '')) text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 <> 0) quality")
    learned = docs.where("crc32(string(doc_id)) % 5 <> 0")
    groups = labelled_features(docs, labels).collect()
    assert sum(len(r["good"]) for r in groups) == 4 * N_FEATURES * learned.where("doc_id % 3 <> 0").count()
    assert sum(len(r["bad"]) for r in groups) == 4 * N_FEATURES * learned.where("doc_id % 3 = 0").count()
    out = ranked_documents(docs, labels)
    assert out.where("predicted <> int(doc_id % 3 <> 0)").count() == 0


def test_languages(spark):
    rng = random.Random(6)
    parts = {"aa": ["lor", "em", "ips", "um"], "bb": ["qué", "ñan", "zos", "ía"], "cc": ["при", "вет", "мир", "да"]}
    truth, rows = {}, []
    for k in range(600):
        lang = rng.choice([*parts])
        truth[k] = lang
        rows.append((k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(5, 60))), lang if k % 7 else None))
    rows += [(9001, None, "aa"), (9002, "", "aa"), (9003, "12 34 !?", None), (9004, "Lorem" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = document_languages(docs).collect()
    assert len(out) == len(rows) and all(0 <= r["score"] <= 1 for r in out)
    assert accuracy(out, truth, "lang_pred") > 0.98
    assert {r["doc_id"]: r["lang_pred"] for r in out if r["doc_id"] > 9000} == {9001: "und", 9002: "und", 9003: "und", 9004: "aa"}
    assert {r["lang_pred"] for r in document_languages(docs.withColumn("lang", docs["lang"].substr(9, 1)).where("lang is null")).collect()} == {"und"}
    assert document_languages(docs.limit(0)).count() == 0


def test_maximal_segments_equal_their_definition():
    """Each is the best run of words, then the best of those left on either side of it, and so on."""
    def by_definition(scores, start):
        sums = [0.0]
        for s in scores:
            sums.append(sums[-1] + s)
        best = max(((sums[b] - sums[a], -a, -b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a, b = -best[1], -best[2]
        return [*by_definition(scores[:a], start), (start + a, start + b - 1, best[0]), *by_definition(scores[b:], start + b)]

    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.random() * 3 if rng.random() < 0.4 else -0.7 for _ in range(rng.randint(0, 25))]
        places = [k for k, s in enumerate(scores) if s > 0]
        found = maximal_segments(places, [scores[k] for k in places], -0.7)
        expected = by_definition(scores, 0)
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert all(abs(f[2] - e[2]) < 1e-9 for f, e in zip(found, expected))


def test_long_texts_take_time_in_proportion():
    started = time.perf_counter()
    maximal_segments([3 * k for k in range(200_000)], [1.0 + k % 7 / 10 for k in range(200_000)], -0.9)
    assert time.perf_counter() - started < 10
