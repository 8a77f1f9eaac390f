import math
import random

import pytest
from pyspark.sql import functions as F

from comanda.llm import hard_negatives, tiles


def mined_slowly(rows, is_anchor):
    """Compare every anchor with every row."""
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, anchor, label in known:
        if not is_anchor(a):
            continue
        others = sorted((-sum(map(int.__mul__, anchor, v)), i, lab) for i, v, lab in known if i != a and len(v) == len(anchor))
        for p, positive, _ in [x for x in others if x[2] == label][:5]:
            fitting = [(i, -s) for s, i, lab in others if lab != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.fixture
def table(spark):
    def make(rows):
        rows = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        return rows.withColumns({name: F.lit("other") for name in ("score", "rank", "vector", "shard", "length", "anchor_id")})

    return make


@pytest.mark.parametrize("size", [1, 2**18])
def test_equals_comparing_all_rows(table, monkeypatch, size):
    monkeypatch.setattr(tiles, "COMPONENTS", 800)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "SPLIT_POINTS", 4)
    rng = random.Random(3)
    centers = [[size * rng.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    rows = [(k, [c + size * rng.choice([0, 0, 0.25, rng.gauss(0, 0.1)]) for c in rng.choice(centers)], rng.randrange(3)) for k in range(500)]
    rows += [(k, rows[7][1], k % 2) for k in range(500, 700)]  # copies, which no split point divides
    rows += [(700, None, 1), (750, [0.5] * 4, None), (800, [float("nan")] * 4, 1), (850, [None] * 4, 1), (None, rows[0][1], 1), (900, [1.0], 1), (901, [1.0], 1), (902, [0.8], 2), (950, [], 1)]
    found = hard_negatives.mine(table(rows), table(rows).where("vec_id % 20 = 0"))
    expected = mined_slowly(rows, lambda i: i % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 100


def test_subtrees_outside_the_window_are_left_out(monkeypatch):
    """Twenty clusters far apart: a search for the neighbours of one vector compares few rows."""
    import numpy as np

    rng, compared = np.random.default_rng(2), []
    vectors = np.floor(np.repeat(rng.normal(size=(20, 8)) * 1000, 200, axis=0) + rng.normal(size=(4000, 8)))
    shard = np.arange(4000), np.zeros(4000, int), vectors, hard_negatives.tree(vectors, np.arange(4000))
    asked = hard_negatives.Asked(np.array([[5, 0, 0]]), vectors[5:6], np.zeros(1, int), np.array([0]), np.array([2**63 - 1]))
    compare = hard_negatives.Search.compare
    monkeypatch.setattr(hard_negatives.Search, "compare", lambda self, rows, active: compared.append(len(rows)) or compare(self, rows, active))
    asked.lowest = np.array([int((vectors[5] ** 2).sum()) - 2000])
    found = hard_negatives.Search(shard, asked, True, 3).result()
    scores = vectors @ vectors[5]
    scores[5] = -np.inf
    assert found["vec_id"].to_pylist() == np.argsort(-scores, kind="stable")[:3].tolist()
    assert sum(compared) < 1500


def test_no_rows(table):
    assert hard_negatives.mine(table([]), table([])).collect() == []
