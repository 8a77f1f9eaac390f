from collections import Counter, defaultdict

from comanda.llm import mixing


def water_fill(sizes):
    """Share out by weight again and again, as long as a source has more than it can use."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(sizes.values()))
    while True:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        free, rest = free - full, rest - sum(3 * sizes[s] for s in full)


def test_mix_meets_every_target_exactly(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 4)
    rows = [(k, "w " * (k % 7), "big") for k in range(200)] + [(1000 + k, "a b c\n", "small") for k in range(3)]
    rows += [(2000 + k, "x y", None) for k in range(40)] + [(None, None, "Z"), (5, "", "é"), (5, "one", "é"), (5, "one", "é")]
    mixed = mixing.mix(make_docs(rows)).collect()
    assert len(mixed) == len(rows)
    sizes = Counter({s: 0 for _, _, s in rows})
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    wanted = water_fill(sizes)
    taken = defaultdict(int)
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size, round(r.target, 6)] += r.taken
    assert set(taken) == {(sizes[s], round(t, 6)) for s, t in wanted.items()}
    assert all(abs(words - target) <= 0.5 for (_, target), words in taken.items())
    assert sorted(mixing.mix(make_docs(rows[::-1])).collect(), key=str) == sorted(mixed, key=str)


def test_no_rows_and_no_words(make_docs):
    assert mixing.mix(make_docs([])).collect() == []
    assert [tuple(r) for r in mixing.mix(make_docs([(1, None, None)])).collect()] == [(1, 0, 0, 0.0, 0)]
