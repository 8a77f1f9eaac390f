import math
import random

import pytest

from comanda.llm import topk


@pytest.fixture
def vectors(spark):
    rng = random.Random(6)
    rows = [(k, [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(5)]) for k in range(300)]
    rows += [(40, rows[3][1]), (301, None), (302, [None] * 5), (303, [float("nan")] * 5), (304, [float("inf")] * 5), (None, rows[1][1]), (305, [1.0] * 2)]
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("scale", [64, 2**21])
def test_lists_equal_a_full_comparison(vectors, monkeypatch, scale):
    monkeypatch.setattr(topk, "SHARD_ROWS", 40)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 9)
    monkeypatch.setattr(topk, "FAN_IN", 3)
    all_rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.vec_id is not None and r.embedding]
    known = [(i, [math.floor(scale * x) for x in v]) for i, v in all_rows if None not in v and all(map(math.isfinite, v))]
    wanted = []
    for query_id, query in ((i, v) for i, v in known if i % 20 == 0 and (i != 40 or v == min(v for j, v in known if j == 40))):
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in known if i != query_id and len(v) == len(query))
        wanted += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scored[:20], 1)]
    found = topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), scale=scale)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_fewer_vectors_than_asked_for(spark):
    pair = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in topk.top_k(pair, pair.where("vec_id = 0")).collect()] == [(0, 1, 1, 64 * 32)]
    assert topk.top_k(pair.limit(0), pair.limit(0)).collect() == []
