"""Stages from raw documents to training tokens."""

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def test_unlabelled_documents_pass_the_language_stage(spark):
    texts = ["plain words", "日本語", "é", None, "", "12 !?"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


@pytest.mark.parametrize("stage", [corpus_pipeline.without_copies, corpus_pipeline.without_near_copies])
def test_one_row_of_each_text_stays_whatever_the_ids(spark, stage):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (2, b), (3, b), (2, c), (3, d), (None, a), (None, c)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], DOCS)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    b_id = 3 if stage is corpus_pipeline.without_copies else 2
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(a, 1), (b, b_id), (c, 2), (d, 3)]


def test_a_leak_takes_only_its_own_row(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, item, None), (1, "clean", None), (None, item, None)], DOCS)
    assert [r["text"] for r in corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()] == ["clean"]
