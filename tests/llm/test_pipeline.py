"""All stages over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_thin_out(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.cut_lineage(stage(spark, docs, tables))
        if name != "packing":
            assert kept.columns == docs.columns
            assert kept.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
            counts.append(kept.count())
            docs = kept
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert kept.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
