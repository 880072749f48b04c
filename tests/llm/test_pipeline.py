"""The whole corpus pipeline over a small corpus, odd rows included."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_runs_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = corpus_pipeline.run(spark, folder).cache()
    assert set(docs.columns) <= set(mix.columns)
    assert 0 < mix.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count()
    assert mix.join(docs.select("doc_id").distinct(), "doc_id", "left_anti").where(F.col("doc_id").isNotNull()).isEmpty()
