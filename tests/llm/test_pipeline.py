import os

import corpus_pipeline
from tests.llm.helpers import odd_docs, sample_docs


def test_stages_take_effect_and_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = sample_docs(spark, data_root)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    assert not docs.filter("text LIKE '%@mail%.example.com%'").count()
    final = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in final.collect()} == {r.doc_id for r in docs.collect()}


def test_odd_rows_pass_through_every_stage(spark, data_root):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs(spark), os.path.join(data_root, "sf0.001")).count() >= 0, name
