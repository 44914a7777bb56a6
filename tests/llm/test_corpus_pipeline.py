"""The whole pipeline on the smallest test folder."""

import corpus_pipeline
from reviewscope.sources.tables import read_table


def test_stages_narrow_the_corpus(spark, root):
    folder = f"{root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    assert left < ids and len(left) > len(ids) / 3


def test_run(spark, root):
    packed = corpus_pipeline.run(spark, f"{root}/odd")
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()
