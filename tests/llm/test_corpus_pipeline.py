"""The pipeline's stages on documents with odd rows and columns named like results."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_decide(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("*", "7 as size", "'k' as class_id")
    odd = docs.limit(3).selectExpr("doc_id", "cast(null as string) text", "cast(null as string) lang",
                                   "cast(null as string) source", "n_chars", "size", "class_id")
    docs = docs.unionByName(odd).unionByName(docs.limit(20))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.settled(stage(spark, docs, sf001), "test")
        assert kept.columns == docs.columns, name
        assert kept.where("size = 7 and class_id = 'k'").count() == kept.count() > 0, name
        docs = kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.count() == docs.count() and {"shard", "slot"} <= set(last.columns)


def test_stages_accept_empty_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0, name


def test_different_texts_under_one_identity_are_kept(spark):
    # Made-up texts, each held twice.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == texts
