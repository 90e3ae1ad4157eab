"""The stages together: what must go goes, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns, name
        kept = after.checkpoint()
        assert 600 < kept.count() <= 1000, name
    mix = corpus_pipeline.weighted_mix(spark, kept, folder)
    rows = mix.select("doc_id", "repeats").collect()
    assert 0 < len(rows) <= kept.count() and all(1 <= r.repeats <= 3 for r in rows)
