"""The stages of the pipeline on sample and odd tables."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables_dir).checkpoint()
        assert docs.columns == columns
        if name != "source_mix":
            assert 0 < docs.count() < before, name
            before = docs.count()
    assert docs.count() > 0
