"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import corpus_pipeline


def test_rows_are_told_apart_without_ids(spark):
    # made-up texts and addresses
    texts = [(None, "one clean text about the sea and its many ships"), (None, "please write to ann@mail.example about the garden"),
             (7, "the first text says mail bob@mail.example for more"), (7, "another text altogether, ask for eve@host.example today"),
             (8, "a row that stands in the table twice as it is"), (8, "a row that stands in the table twice as it is")]
    rows = [(i, t, len(t), k) for k, (i, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, {corpus_pipeline.ROW} long")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    clean = corpus_pipeline.redact_personal_data(spark, single, "").collect()
    assert sorted(r["text"] for r in clean) == sorted([
        texts[0][1], "please write to <EMAIL> about the garden", "the first text says mail <EMAIL> for more",
        "another text altogether, ask for <EMAIL> today", texts[4][1]])
