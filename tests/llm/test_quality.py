import os
import random

import numpy as np

from comanda.llm import quality
from comanda.llm.queries import quality_scores


def test_held_out_documents_are_told_apart(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in quality_scores(spark, base).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.97 * len(rows)
    good, bad = ([r.score for r in rows if labels[r.doc_id] == x] for x in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.98 * len(good) * len(bad)


def test_good_texts_with_shuffled_letters_are_rejected(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train(docs, labels)
    good = docs.join(labels.where("quality = 1"), "doc_id").where(quality.held_out()).orderBy("doc_id").limit(200)
    rng = random.Random(8)
    shuffled = ["".join(rng.sample(r.text, len(r.text))) for r in good.select("text").collect()]
    scores = model.score(np.array([quality.features(text) for text in shuffled]))
    assert (scores < quality.THRESHOLD).mean() > 0.95


def test_odd_rows_get_scores(spark, make_docs):
    rng = random.Random(5)
    good = [(k, " ".join(rng.choices(["the", "cat", "sat", "on", "a", "mat"], k=30))) for k in range(60)]
    docs = make_docs([*good, *((100 + k, "$$$ ### " * 20) for k in range(20)), (None, None), (7, ""), (7, "")])
    labels = spark.createDataFrame([(k, 1) for k in range(60)] + [(100 + k, 0) for k in range(20)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [r[0] for r in docs.select(quality.score("text", model)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert min(scores[:60]) > max(scores[60:80])
    empty = quality.train(make_docs([]), labels.limit(0))
    assert [r[0] for r in docs.limit(1).select(quality.score("text", empty)).collect()] == [0.5]
    assert make_docs([]).select(quality.score("text", model)).collect() == []
