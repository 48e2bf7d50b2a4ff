"""The corpus pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, sf_tiny):
    columns = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).columns
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0 and counts[4] > 0
    result = corpus_pipeline.run(spark, sf_tiny)
    assert result.count() == counts[4]
    assert result.where(F.octet_length("ids") != 4 * F.col("n_tokens")).count() == 0


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    empty = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0
