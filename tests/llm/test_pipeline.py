"""The corpus pipeline over a small table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data)
        assert docs.columns == columns, name
    assert corpus_pipeline.run(spark, data).columns == ["doc_id", "n_tokens", "token_ids"]


def test_stages_take_odd_and_missing_rows(spark, documents, no_documents):
    """Null, empty, very long and repeated texts, null ids, and columns of the stages' own names."""
    for rows in (documents, no_documents):
        docs = rows
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == rows.columns, name
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0) == (rows is documents)
