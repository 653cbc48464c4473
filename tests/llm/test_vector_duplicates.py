import numpy as np

from conveyance.llm.vector_duplicates import near_duplicate_vectors


def made_up_vectors():
    rng = np.random.default_rng(2)
    rows = [v for v in rng.normal(size=(300, 48))]
    for size, noise in ((700, 0.25), (40, 0.2), (5, 0.3)):
        base = rng.normal(size=48)
        rows += [base + noise * rng.normal(size=48) for _ in range(size)]
    rows += [rows[310]] * 30 + [rows[0] * 5, rows[1] * 1e-30]
    return np.array(rows, np.float32)


def test_recall_and_counts(spark):
    vectors = made_up_vectors()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, copies int")
    rows = {r["vec_id"]: r for r in near_duplicate_vectors(frame).collect()}
    assert len(rows) == len(vectors)
    found, true = np.array([rows[k]["n_links"] for k in range(len(vectors))]), linked.sum(axis=1)
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum()
    for k, r in rows.items():
        assert r["component_id"] <= k and r["kept"] == (r["component_id"] == k)
        assert r["n_links"] == 0 or linked[k].any()
    assert rows[len(vectors) - 2]["component_id"] == 0 and rows[len(vectors) - 1]["component_id"] == 1


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 0.0]), (8, [1.0, 0.0]),
            (9, [1.0, 0.0, 0.0]), (10, [0.0, 0.0]), (11, [nan, 1.0]), (None, [1.0, 0.0]), (12, [3.0])]
    out = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(out) == len(rows)
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in out if r["n_links"] and r["vec_id"]} == {(7, 1, 7), (8, 1, 7)}
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
