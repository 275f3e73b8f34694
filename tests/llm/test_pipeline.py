"""The pipeline's stages over a small folder of tables, each on its predecessor's output."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import documents, odd_documents


def tables(spark, folder):
    """Made-up documents: plain ones, insulting ones, copies and a shared footer."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(300):
        words = [f"w{rng.randrange(400)}" for _ in range(80)]
        toxic = i % 5 == 0
        if toxic:
            words[3:3] = ["zorbrat"] * 6
        footer = "\nAll rights reserved here" if i % 4 == 0 else ""
        rows.append((i, " ".join(words) + footer, f"s{i % 3}"))
        labels.append((i, 1, int(toxic)))
    rows += [(1000 + k, rows[1][1], "s1") for k in range(20)]
    docs = documents(spark, rows).unionByName(odd_documents(spark))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_every_stage_takes_effect(spark, scratch):
    docs = tables(spark, scratch)
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch)
        out.write.parquet(f"{scratch}/{k}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{k}")
        if k < 4:
            assert docs.columns == before.columns
        if name == "toxicity":
            assert docs.where("doc_id < 300 and doc_id % 5 = 0").count() < 5
            assert docs.where("doc_id < 300 and doc_id % 5 > 0").count() > 230
        if name == "line dedup":
            assert docs.where("text like '%rights reserved%'").count() == 0 and docs.count() == before.count()
            assert docs.where("text is not null and n_chars <> length(text)").count() == 0
        if name == "near-duplicates":
            assert docs.where("doc_id = 1 or doc_id >= 1000").count() == 1
    assert docs.where("offset + length > 2048").count() == 0
    assert docs.select("doc_id").distinct().count() > 150


def test_empty_table(spark, scratch):
    tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
