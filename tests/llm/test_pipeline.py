"""The corpus pipeline end to end on small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from dayloom.llm.corpus import documents, written


def test_each_stage_keeps_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = documents(spark, folder)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    assert docs.where("length(text) != n_chars").count() == 0
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == ids


def test_odd_and_empty_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).count() > 0
        assert stage(spark, docs.limit(0), folder).count() == 0
