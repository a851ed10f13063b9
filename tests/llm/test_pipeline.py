"""Stages of the corpus pipeline drop documents and leave the others as they are."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_with_the_names_of_results(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns(
        {c: F.concat(F.lit("own "), F.col("doc_id").cast("string")) for c in ("items", "lang_score", "n_words", "lang_pred")})
    before = {r.doc_id: r for r in docs.collect()}
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_clear_language, corpus_pipeline.keep_one_of_each,
                  corpus_pipeline.drop_contaminated):
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(before[r.doc_id] == r for r in rows) and len({r.doc_id for r in rows}) == len(rows)
