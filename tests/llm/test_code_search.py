import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comanda.llm import code_search, tiles


@pytest.fixture
def table(spark):
    def make(rows):
        rows = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        return rows.withColumns({name: F.lit("other") for name in ("score", "rank", "vector", "shard", "length", "query_id")})

    return make


def cosine(a, b):
    return math.fsum(map(float.__mul__, a, b)) / math.sqrt(math.fsum(x * x for x in a)) / math.sqrt(math.fsum(x * x for x in b))


def test_codes_within_the_radius_are_all_found():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (3000, 6), dtype=np.uint8) & rng.integers(0, 256, (3000, 6), dtype=np.uint8)
    index = code_search.indexed(np.arange(3000), np.zeros((3000, 1)), codes)
    for radius in (0, 1, 5, 6, 7, 13, 20, 48):
        expected = np.flatnonzero(np.unpackbits(codes ^ codes[9], axis=1).sum(axis=1) <= radius)
        assert code_search.within(index, codes[9], radius).tolist() == expected.tolist()


def test_nearly_all_true_neighbours_are_found(table, monkeypatch):
    monkeypatch.setattr(tiles, "COMPONENTS", 8_000)
    monkeypatch.setattr(code_search, "SAMPLE_ROWS", 500)
    rng = random.Random(8)
    rows = [(k, [rng.gauss(0, 1) for _ in range(16)]) for k in range(1500)]
    rows += [(k, rows[50][1]) for k in range(1500, 1600)]  # copies: ties go to the smaller id
    known = dict(rows)
    odd = [(2000, None), (2050, [None] * 16), (2100, [float("nan")] * 16), (2150, [0.0] * 16), (2200, []), (None, rows[1][1])]
    short = [(3000, [1e200, 0.0]), (3001, [1e-200, 1e-200]), (3002, [-1.0, 0.0])]
    found = {}
    for r in code_search.nearest(table(rows + odd + short), table(rows + odd + short).where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert [v for _, v, _ in sorted(found.pop(3000))] == [3001, 3002]
    assert found.keys() == {k for k in known if k % 50 == 0}
    hits = 0
    for query, listed in found.items():
        truth = sorted((-round(cosine(known[query], v), 12), i) for i, v in rows if i != query)[:5]
        hits += len({i for _, i in truth} & {i for _, i, _ in listed})
        assert [rank for rank, *_ in sorted(listed)] == [1, 2, 3, 4, 5]
        assert sorted(listed) == [(n, i, s) for n, (s, i) in enumerate(sorted(((s, i) for _, i, s in listed), key=lambda x: (-x[0], x[1])), 1)]
        assert all(abs(s - cosine(known[query], known[i])) < 1e-12 for _, i, s in listed)
    assert hits >= 0.95 * 5 * len(found)
    assert [i for _, i, _ in sorted(found[50])] == [1500, 1501, 1502, 1503, 1504]


def test_queries_with_few_near_codes_still_get_all_their_neighbours(table, monkeypatch):
    monkeypatch.setattr(code_search, "COVERED", 0.0)
    rng = random.Random(4)
    rows = [(k, [rng.gauss(0, 1) for _ in range(8)]) for k in range(200)]
    lists = code_search.nearest(table(rows), table(rows).where("vec_id < 40")).groupBy("query_id").count().collect()
    assert [r["count"] for r in lists] == [5] * 40


def test_no_rows(table):
    assert code_search.nearest(table([]), table([])).collect() == []
