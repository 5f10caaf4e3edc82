"""The corpus pipeline keeps clean documents and drops the others."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.written(stage(spark, docs, folder), "test_pipeline")
        sizes.append(after.count())
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert after.columns == docs.columns
        docs = after
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] // 2


def test_columns_named_like_those_of_stages(spark, data_root):
    """Made-up columns that stages use inside; the last stage gives each text back but for white space and rare signs."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("score", "items", "spans", "kept", "keep_id", "label", "set", "n_words", "lang_pred", "_text", "_row", "n_shingles"):
        docs = docs.withColumn(name, F.lit("x"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test_pipeline")
        assert docs.columns == columns
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder).join(docs.select("doc_id", "text"), "doc_id")
    assert last.where("decoded = text").count() > 0.9 * docs.count() > 0
