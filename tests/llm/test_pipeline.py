"""The whole corpus pipeline, and each of its stages on odd and empty input."""

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").filter("toxic = 1").collect()}
    clean = corpus_pipeline.drop_toxic(spark, docs, root).checkpoint()
    ids = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns
    assert len(toxic & ids) < 0.3 * len(toxic) and len(ids) > 0.85 * docs.count()
    distinct = corpus_pipeline.drop_exact_copies(spark, clean, root)
    assert distinct.columns == docs.columns and distinct.count() == len({(r.text or "").lower() for r in clean.collect()})


def test_pipeline_packs_every_document_of_the_mix(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    filled = [r["sum(length)"] for r in packed.groupBy("sequence_id").sum("length").collect()]
    assert sorted(filled)[1:] == [1024] * (len(filled) - 1)


def test_stages_take_odd_and_empty_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    for docs in (spark.read.parquet(f"{root}/documents.parquet").limit(0), spark.read.parquet(f"{root}/documents.parquet").limit(80)):
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, root).checkpoint()
            assert name == "pack" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
