import os

import corpus_pipeline
from comanda.llm import mixing
from comanda.llm.tables import checkpoint


def test_stages_act_on_odd_rows(spark, data_dir, make_docs):
    base = os.path.join(data_dir, "sf0.001")
    prose = " ".join(f"word{k}" for k in range(60))
    rows = [(k, f"{prose} {k} tail{k}", "ab"[k % 2]) for k in range(4)] + [(10, f"password=made-up-for-test {prose[::-1]}", None), (None, None, None), (11, "", "a"), (11, "", "a")]
    docs = make_docs(rows)
    for name, stage in corpus_pipeline.STAGES:
        for some in (docs, docs.limit(0)):
            result = checkpoint(stage(spark, some, base))
            assert stage is corpus_pipeline.encode or result.columns == docs.columns
            if stage is corpus_pipeline.keep_one_of_each and some is docs:
                assert [r.doc_id for r in result.orderBy("doc_id").collect()] == [None, 0, 10]  # one of the three empty texts
            if stage is corpus_pipeline.redact_secrets and some is docs:
                assert [r.text for r in result.where("doc_id = 10").collect()] == [f"[SECRET] {prose[::-1]}"]


def test_mixed_documents_hold_the_words_taken(make_docs):
    docs = make_docs([(k, " a\nb  c d", "big" if k % 4 else "a") for k in range(40)] + [(None, None, "a")])
    words = docs.select(mixing.word_count("text").alias("n")).groupBy().sum("n").first()[0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - words) <= 1
    assert all(" a\nb  c d".startswith(r.text) for r in mixed.collect())
