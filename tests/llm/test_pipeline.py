"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from barsmith.runtime import stored


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    first = docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), "stage")
        assert docs.dtypes == first.dtypes
        left.append(docs.count())
    assert left[0] > left[1] > left[2] == left[3] == left[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == left[-1]
