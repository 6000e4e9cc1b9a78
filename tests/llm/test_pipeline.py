import os

import corpus_pipeline


def test_stages_run_on_each_other_and_keep_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        assert 0.7 * count < docs.count() <= 1.3 * count


def test_run_returns_sequences(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.where("n_chars > 16384 or size(doc_ids) <> size(texts)").count() == 0
    assert packed.count() > 0
