import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from comanda.llm import filter_audit


def slow_failures(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
    }
    return {name for name, failing in failed.items() if failing}


def slow_audit(rows, labels):
    """Run all filters in every order, one document after another."""
    good, toxic = ({d for d, *marks in labels if d is not None and marks[k] == 1} for k in (0, 1))
    judged = [(lang or "", i, slow_failures(i, text or "", rows)) for i, text, lang in rows]
    found = {}
    for part in {part for part, *_ in judged}:
        here, total = [(i, failed) for p, i, failed in judged if p == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, name in enumerate(order, 1):
                lost = [(i, failed) for i, failed in left if name in failed]
                left = [(i, failed) for i, failed in left if name not in failed]
                total[name] += len(lost)
                failing = sum(name in failed for _, failed in here)
                found[part, order, step] = [
                    len(left), len(lost), failing - len(lost), sum(failed == {name} for _, failed in here),
                    sum(i in good for i, _ in lost), sum(i in toxic for i, _ in lost),
                ]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return found


def test_equals_running_every_order(spark):
    rng = random.Random(5)
    varied = lambda n: " ".join(f"w{rng.random():.6f}" for _ in range(n))
    rows = [(None, None, None), (1, "", "en"), (2, None, "en"), (None, "", "en"), (3, "É\x85\xa0" * 90, None), (3, varied(210), "de"), (3, varied(210), "de")]
    for k in range(4, 120):
        text = rng.choice([varied(200), varied(199), varied(100) + " x" * rng.choice([99, 101, 102])])
        text += rng.choice(["", "", " A" * 40, " |"])
        rows.append((k, rng.choice([text, rows[rng.randrange(k)][1]]), rng.choice(["en", "de", None, ""])))
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 120, 2)] + [(4, 1, 1), (4, 0, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumns({name: F.lit("other") for name in ("part", "label", "failures", "digest", "first_id")})
    found = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("part", F.lit(1))).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == slow_audit(rows, labels)
    assert len(found) == 600 * 3


def test_positional_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 1000, 4097):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> k & 1).sum()) for k in range(32)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
