import random

from comanda.llm import passages


def brute_force(rows):
    """Removed spans by looking up every string of 100 bytes."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        edges = [k for k in range(len(data) + 1) if (gone[k - 1] if k else 0) != (gone[k] if k < len(data) else 0)]
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        found[doc_id] = (len(data), list(zip(edges[::2], edges[1::2], strict=True)), kept)
    return found


def test_removed_spans_equal_a_full_search(make_docs):
    rng = random.Random(9)
    letters = lambda n, alphabet="abcdefgh é": "".join(rng.choices(alphabet, k=n))
    shared = [letters(n) for n in (80, 99, 100, 101, 130, 400)]
    rows = [(k, "".join(rng.choice([letters(rng.randint(0, 90)), rng.choice(shared)]) for _ in range(rng.randint(1, 7)))) for k in range(200)]
    rows += [(300, "a" * 99), (301, "a" * 100), (302, "a" * 101), (303, "b" * 500), (304, "xy" * 90), (305, letters(40) * 6), (306, letters(70) * 3)]
    rows += [(400, None), (401, ""), (-5, rows[7][1]), (402, rows[9][1]), (None, rows[3][1]), (403, rows[5][1][30:] + "é"), (404, shared[5][:250] + letters(9) + shared[5][120:])]
    found = passages.without_repeats(make_docs(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found} == brute_force(rows)


def test_empty_table_and_repeated_rows(make_docs):
    assert passages.without_repeats(make_docs([])).collect() == []
    twice = passages.without_repeats(make_docs([(1, "short"), (1, "short")])).collect()
    assert [(r.doc_id, r.removed, bytes(r.kept)) for r in twice] == [(1, [], b"short")] * 2
