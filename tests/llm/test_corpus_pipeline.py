"""The stages that lead from documents to a mix of tokens."""

from __future__ import annotations

import corpus_pipeline
from connwatch.llm import jobs, mixing


def test_tokens_keep_the_order_of_the_mix(spark, scratch):
    rows = [(i, f"text {i}", f"src{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix(spark, docs, "").write.parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    wanted = [r.doc_id for r in mixing.mix(docs, jobs.MIX).orderBy("position").collect()]
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == wanted
