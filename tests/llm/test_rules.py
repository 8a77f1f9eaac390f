import random
import re
from collections import Counter

from comanda.llm import rules


def slow_measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum("A" <= c <= "Z" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measurements_equal_a_slow_count(make_docs):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "é\x85ü\xa0|", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 9, "A\n\nA\n A\n"]
    texts += ["".join(rng.choices(["a ", "b ", "C\n", "\x0b", "é* "], k=rng.randint(1, 120))) for _ in range(200)]
    rows = rules.ledger(make_docs(enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[2:]) == slow_measure(texts[r.doc_id])
        assert bool(r.failures & 1) == (r.n_words < 20)
        assert bool(r.failures & 2) == (100 * r.n_repeat_words > 30 * r.n_words)


def test_policies_and_ablations(make_docs):
    prose = " ".join(f"word{k}" for k in range(30))
    ledger = rules.ledger(make_docs([(1, prose), (2, "short"), (3, prose.upper()), (None, None), (5, "A* " + "B# " * 30), (5, prose)]))
    assert sorted(r.doc_id for r in ledger.where(rules.passes()).collect()) == [1, 5]
    assert sorted(r.doc_id for r in ledger.where(rules.passes("base")).collect()) == [1, 3, 5]
    effects = {r.rule: (r.failed, r.only_here) for r in rules.ablations(ledger).collect()}
    assert effects["few_words"] == (2, 2)
    assert effects["capitals"] == (1, 1)


def test_empty_table(make_docs):
    assert rules.ledger(make_docs([])).collect() == []
    assert rules.ablations(rules.ledger(make_docs([]))).collect() == []
