import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_pass_the_documents_on(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(ids) < 0.95 * docs.count()


def test_stages_take_odd_and_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        some = stage(spark, docs, folder)
        assert some.columns == docs.columns and 0 < some.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
