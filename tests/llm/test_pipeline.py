"""The corpus pipeline on the small tables, and each stage on rows with nulls."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_work_on_what_the_one_before_kept(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*docs.columns, "shard", "slot", "curve"]
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    rows = result.select("doc_id", "shard", "slot").collect()
    assert {r["doc_id"] for r in rows} <= ids and len({(r["shard"], r["slot"]) for r in rows}) == len(rows) > 50


def test_empty_and_null_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    odd = docs.limit(0).union(spark.createDataFrame([(None, None, None, None, None), (3, None, "en", None, 0)], docs.schema))
    for rows in (docs.limit(0), odd):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, sf0001).columns == docs.columns
        assert corpus_pipeline.shard(spark, rows, sf0001).count() == rows.count()
