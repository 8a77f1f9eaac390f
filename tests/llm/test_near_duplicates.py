import random

import numpy as np

from comanda.llm import near_duplicates
from comanda.llm.components import components


def brute_force(rows, least=0.8):
    """Classes by comparing every two texts; all shingles here are so rare that they weigh the same."""
    rows = [(i, t or "") for i, t in rows if i is not None]
    weighted = [near_duplicates.shingles(t) for _, t in rows]
    weighted = [(keys, 1 + np.log(counts)) for keys, counts in weighted]
    of = {i: i for i, _ in rows}

    def root(x):
        return x if of[x] == x else root(of[x])

    for a, (i, text) in enumerate(rows):
        for b, (j, other) in enumerate(rows[:a]):
            if text == other or near_duplicates.similarity(weighted[a], weighted[b]) >= least:
                x, y = sorted((root(i), root(j)))
                of[y] = x
    return {i: root(i) for i in of}


def corpus(rng):
    """Texts with copies, chains of edits, a passage that most texts share, and odd rows."""
    words = [f"w{k}" for k in range(3000)]
    passage = rng.choices(words, k=45)
    rows = []
    for _ in range(60):
        text = rng.choices(words, k=rng.randint(40, 120)) + passage * (rng.random() < 0.6)
        for _ in range(rng.choice([1, 1, 2, 6])):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
    odd = ["", None, " \n", "a b", "a b", "a  b", "a b c d e f"]
    return rows + [(1000 + k, t) for k, t in enumerate(odd)] + [(None, "a b"), (5, rows[5][1])]


def test_classes_equal_those_of_all_comparisons(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "RARE_SHARE", 1.0)  # all shingles weigh the same
    rows = corpus(random.Random(7))
    found = near_duplicates.duplicate_classes(make_docs(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == brute_force(rows)
    assert [r.class_id for r in found if r.doc_id is None] == [None]


def test_a_group_with_a_third_of_all_rows_stays_whole(make_docs):
    rng = random.Random(11)
    words = [f"w{k}" for k in range(3000)]
    passage, first = rng.choices(words, k=40), rng.choices(words, k=100)
    rows = [(k, rng.choices(words, k=100) + passage * (k % 2)) for k in range(200)]
    for k in range(200, 300):
        text = list(first)
        for at in rng.sample(range(100), 2 * (k > 230)):  # the others are exact copies
            text[at] = "edited"
        rows.append((k, text))
    found = near_duplicates.duplicate_classes(make_docs([(k, " ".join(text)) for k, text in rows])).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: min(k, 200) for k, _ in rows}


def test_what_many_texts_share_counts_less(make_docs):
    """Half of all texts carry a notice. Two of them that differ in the rest are no copies, though most words agree."""
    rng = random.Random(12)
    words = [f"w{k}" for k in range(3000)]
    notice, rare = rng.choices(words, k=100), rng.choices(words, k=100)
    rows = [(k, rng.choices(words, k=100) + notice * (k % 2)) for k in range(200)]
    rows += [(200 + k, notice + rng.choices(words, k=12)) for k in range(2)]  # plain similarity 0.8
    rows += [(300 + k, rare + rng.choices(words, k=9)) for k in range(2)]  # plain similarity 0.84, in two texts only
    plain = [near_duplicates.shingles(" ".join(text)) for _, text in rows[200:]]
    ones = [(keys, np.ones(len(keys))) for keys, _ in plain]
    assert near_duplicates.similarity(*ones[:2]) >= 0.8 and near_duplicates.similarity(*ones[2:]) >= 0.8
    found = near_duplicates.duplicate_classes(make_docs([(k, " ".join(text)) for k, text in rows])).collect()
    assert {r.doc_id: r.class_id for r in found if r.doc_id != r.class_id} == {301: 300}


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(8)
    keys = np.unique(rng.integers(0, 2**63, 600, dtype=np.uint64))
    a, b = (keys[:450], rng.uniform(1, 4, 450)), (keys[150:], np.ones(len(keys) - 150))
    b[1][:300] = a[1][150:] * rng.choice([1, 1, 0.5], 300)
    drawn = [near_duplicates.samples(*x, number=8000) for x in (a, b)]
    assert abs((drawn[0] == drawn[1]).mean() - near_duplicates.similarity(a, b)) < 0.02


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100 + k, 100) for k in range(30)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_empty_table(make_docs):
    assert near_duplicates.duplicate_classes(make_docs([])).collect() == []


def test_tiles_find_the_same_links_as_single_comparisons():
    rng = random.Random(9)
    texts = [t or "" for _, t in corpus(rng)[:80]] + ["", " ", "a b", "x y " * 40, "x y " * 44]
    rarity = np.random.default_rng(1).uniform(1, 4, 64)
    nodes, sides = np.arange(len(texts)), np.arange(len(texts)) % 2
    weighted = [(keys, near_duplicates.weights(keys, counts, rarity)) for keys, counts in map(near_duplicates.shingles, texts)]
    alike = lambda a, b: near_duplicates.similarity(weighted[a], weighted[b]) >= 0.8
    for side in (sides, np.zeros_like(sides)):
        pairs = [(a, b) for a in nodes for b in nodes if a != b and side[a] == side.min() and side[b] == side.max() and alike(a, b)]
        found = near_duplicates.links_within(nodes, side, list(map(near_duplicates.shingles, texts)), rarity, 0.8)
        assert len(pairs) > 10 and list(map(tuple, found.tolist())) == pairs
