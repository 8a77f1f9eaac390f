"""How text filters interact: what each removes, in every order in which they could run.

Every document becomes a word of 32 bits, one for each subset of the five filters, set where the document survives that
subset. Counting each bit over all words tells how many documents survive any subset, and from these 32 numbers per part
and label follow the figures of all 120 orders. Texts are read once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.tables import checkpoint

#: Each filter by its letter, whose place gives its bit, with the condition on which a document fails.
FILTERS: dict[str, str] = {
    "A": "under 200 words",
    "B": "under half of the words are distinct",
    "C": "over 3 percent of the characters are capitals",
    "D": "a character of markup or code",
    "E": "the text of a document with a smaller id",
}
SUBSETS = 2 ** len(FILTERS)
CAPITALS, MARKUP = bytes(range(65, 91)), b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # every byte of a character in UTF-8 but its first

#: The survival word of each set of failures: a document survives the subsets that hold none of them.
WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failures) for failures in range(SUBSETS)], dtype=np.uint32)


def failures(text: bytes) -> int:
    """The bits of the filters A to D that a text in UTF-8 fails."""
    words = text.split()  # bytes are split at ASCII white space only
    without = lambda characters: len(text.translate(None, characters))
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(text) - without(CAPITALS)) > 3 * without(CONTINUATION),
        without(MARKUP) < len(text),
    )
    return sum(1 << k for k, failing in enumerate(failed) if failing)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``failures`` of A to D and ``digest``, which equal texts share. Null texts count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch["text"]]
            columns = [batch["doc_id"], batch["part"], pa.array(map(failures, texts), pa.int32()), pa.array([hashlib.sha256(t).digest() for t in texts])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failures", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, part string, failures int, digest binary")


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    A carry-save adder turns three words into one of sums and one of carries, for all positions at once. Carries weigh
    double, so they are added in the next round, until at most two words of each weight are left.
    """
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * n :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def survivors(judged: DataFrame) -> DataFrame:
    """Documents that survive each subset of filters, ``s0`` to ``s31``, by ``part`` and ``label``."""
    names = [f"s{s}" for s in range(SUBSETS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            keys = parts.indices.to_numpy() * 4 + batch["label"].to_numpy()
            order = np.argsort(keys)
            found, starts = np.unique(keys[order], return_index=True)
            words = np.split(WORDS[batch["failures"].to_numpy()[order]], starts[1:])
            counts = np.stack([positional_counts(w) for w in words[: len(found)]]) if len(found) else np.zeros((0, SUBSETS), np.int64)
            columns = [parts.dictionary.take(pa.array(found // 4)), pa.array(found % 4, pa.int32()), *(pa.array(counts[:, s]) for s in range(SUBSETS))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "label", *names])

    counted = judged.select("part", "label", "failures").mapInArrow(count, ", ".join(["part string, label int", *(f"{n} long" for n in names)]))
    return counted.groupBy("part", "label").agg(*(F.sum(n).alias(n) for n in names))


def figures(table: pa.Table) -> pa.Table:
    """The report of one part from its survivors, at most one row for each combination of labels."""
    label = table["label"].to_numpy()
    by_label = np.stack([table[f"s{s}"].to_numpy() for s in range(SUBSETS)], axis=1)
    alive, good, toxic = by_label.sum(axis=0), by_label[label & 1 > 0].sum(axis=0), by_label[label & 2 > 0].sum(axis=0)
    bit, every = {name: 1 << k for k, name in enumerate(FILTERS)}, SUBSETS - 1
    rows, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bit[name]
            removed = int(alive[before] - alive[after])
            total[name] += removed
            rows.append({
                "part": table["part"][0].as_py(), "filter_order": "".join(order), "step": step,
                "kept": alive[after], "removed": removed, "redundant": alive[0] - alive[bit[name]] - removed,
                "unique_fails": alive[every ^ bit[name]] - alive[every],
                "good_lost": good[before] - good[after], "toxic_lost": toxic[before] - toxic[after],
            })
            before = after
    return pa.Table.from_pylist([{**row, "shapley": total[row["filter_order"][row["step"] - 1]]} for row in rows])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at every step of every order, a row for each ``part``, ``filter_order`` and ``step``.

    A part is a language, null the empty string. Documents of the part are counted: ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and ``shapley``, what the filter removes summed
    over all orders. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of several labels any 1 counts.

    A document without an id fails E never, and no other because of it. Rows with equal ids are judged each on its own,
    and equal texts under one id are no copies of each other. No documents give no rows.
    """
    rows = checkpoint(measured(docs))
    firsts = rows.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id")).where("first_id IS NOT NULL")
    flag = lambda name, bit: F.max(F.when(F.col(name) == 1, bit).otherwise(0))
    marks = labels.groupBy(F.col("doc_id").alias("marked_id")).agg((flag("quality", 1) + flag("toxic", 2)).alias("label"))
    copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    judged = (
        rows.join(firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
        .join(marks, F.col("doc_id") == F.col("marked_id"), "left")
        .select("part", F.coalesce("label", F.lit(0)).alias("label"), (F.col("failures") + F.when(copy, 16).otherwise(0)).alias("failures"))
    )
    counts = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    schema = ", ".join(["part string, filter_order string, step long", *(f"{c} long" for c in counts)])
    return survivors(judged).groupBy("part").applyInArrow(figures, schema).withColumn("step", F.col("step").cast("int"))
