"""The corpus pipeline keeps its columns and lets every decision take effect."""

import os

import corpus_pipeline


def test_stages_over_a_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), spark.createDataFrame(stage(spark, left, folder).collect(), docs.schema)
        assert left.columns == docs.columns and 0 < left.count() <= before
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, folder)
    assert tokens.count() == left.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
