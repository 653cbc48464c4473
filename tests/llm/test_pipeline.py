"""The chained stages go on where a stopped run left off."""

import pytest

import corpus_pipeline
from conveyance.llm.labelled import labelled_sample


def test_a_stopped_run_goes_on_with_the_next_stage(spark, tmp_path, monkeypatch):
    spark.range(10).selectExpr("id doc_id", "'x' text").write.parquet(str(tmp_path / "documents.parquet"))
    ran, broken = [], [True]

    def stage(k):
        def keep(spark, docs, data_dir):
            ran.append(k)
            if k == 3 and broken:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id <> {k}")
        return keep

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(f"stage {k}", stage(k)) for k in (1, 2, 3, 4)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    broken.clear()
    kept = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    assert ran == [1, 2, 3, 3, 4]
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 5, 6, 7, 8, 9]


def test_equal_texts_count_once_with_their_most_frequent_label(spark):
    docs = spark.range(400).selectExpr("id doc_id", "concat('t', id % 4) text")
    labels = spark.range(400).selectExpr("id doc_id", "int(id % 4 = 1 or (id % 4 = 2 and id % 8 = 2 and id > 40)) toxic")
    found = {r["text"]: r["label"] for r in labelled_sample(docs, labels, "toxic", 10_000).collect()}
    assert found == {"t0": 0, "t1": 1, "t2": 0, "t3": 0}
