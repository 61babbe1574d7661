"""The corpus pipeline on the small tables."""

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, before = documents, {r[0] for r in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, folder), "test")
        ids = {r[0] for r in docs.select("doc_id").collect()}
        assert ids and ids <= before, name
        if name in ("quality rules", "near copies"):
            assert ids < before, name
        if name != "sharding":
            assert docs.columns == documents.columns
        before = ids
    assert docs.where("shard is null").count() == 0
    kept = documents.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    assert kept.select("text").distinct().count() == kept.count()  # no copies
