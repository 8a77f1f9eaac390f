"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier. Not every suffix of the corpus needs to
be sorted for that. Each window of ``LENGTH`` bytes is filed under the smallest hash of the short strings in it, so equal
windows lie in the same file, and neighbouring windows mostly do too: a text becomes a few stretches of windows. Files
with one stretch hold nothing that repeats. Of equal stretches all but the first go whole. Only stretches that share a
file and differ, as at the ends of a repeated passage, have their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.hashing import Hashed, mixed
from comanda.llm.tables import checkpoint

LENGTH = 100
#: Length of the short strings whose smallest hash files a window.
SEED_BYTES = 32
#: Documents without an id come last.
LAST = 2**63 - 1


def stretches(data: bytes, length: int = LENGTH) -> dict[str, np.ndarray]:
    """The stretches of a text: ``file``, ``whole`` (a hash of the stretch), ``start``, ``size`` in bytes, and ``again``,
    which tells whether the smallest hash occurs more than once, without which no two windows in it are equal."""
    n = len(data) - length + 1
    if n <= 0:
        return {name: np.zeros(0, np.int64) for name in ("file", "whole", "start", "size", "again")}
    hashed, seeds = Hashed(data), length - SEED_BYTES + 1
    seed = low = hashed.windows(SEED_BYTES)
    span = 1
    while 2 * span <= seeds:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:n], low[seeds - span : seeds - span + n])
    start = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    end = np.append(start[1:], n)
    at_first = np.concatenate([[0], np.cumsum(seed[:n] == low)])
    in_last = np.lib.stride_tricks.sliding_window_view(seed, seeds)[end - 1] == low[start][:, None]
    again = at_first[end - 1] - at_first[start] + in_last.sum(axis=1) > 1
    whole = hashed.spans(start, end + length - 1)
    return {"file": low[start].view(np.int64), "whole": whole.view(np.int64), "start": start, "size": end - start + length - 1, "again": again.astype(np.int64)}


def _filed(texts: DataFrame) -> DataFrame:
    names = ["file", "whole", "start", "size", "again"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                found = stretches(text.as_py().encode())
                docs = np.full(len(found["file"]), doc, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(docs), *(pa.array(found[x]) for x in names)], ["doc", *names])

    return texts.mapInArrow(each, "doc long, file long, whole long, start long, size long, again long")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the listed stretches once in a batch, by its hash, and the later ones in runs marked ``later``."""
    for batch in batches:
        hashes, docs, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for doc, text, parts in zip(batch["doc"].to_pylist(), batch["text"], batch["parts"].to_pylist(), strict=True):
            of_text = Hashed(text.as_py().encode()).windows(LENGTH)
            at = np.concatenate([np.arange(p["start"], p["start"] + p["size"] - LENGTH + 1) for p in parts])
            at = np.unique(at[at < len(of_text)])
            hashes.append(of_text[at])
            docs.append(np.full(len(at), doc, np.int64))
            places.append(at)
        window, doc, start = map(np.concatenate, (hashes, docs, places))
        order = np.lexsort((start, doc, window))
        window, doc, start = window[order], doc[order], start[order]
        same = np.zeros(len(window), bool)
        same[1:] = (window[1:] == window[:-1]) & ((doc[1:] != doc[:-1]) | (start[1:] != start[:-1]))
        first = (window[~same].view(np.int64), doc[~same], start[~same], np.full((~same).sum(), LENGTH), np.zeros((~same).sum(), bool))
        doc, start = doc[same], start[same]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        head = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[: len(doc)])
        tail = np.append(head[1:], len(doc)) - 1
        own = mixed(doc[head].view(np.uint64) ^ mixed(start[head].astype(np.uint64))).view(np.int64)
        later = (own, doc[head], start[head], start[tail] - start[head] + LENGTH, np.ones(len(head), bool))
        for rows in (first, later):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, rows)), ["window", "doc", "start", "size", "later"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, parts in zip(batch["text"], batch["parts"].to_pylist(), strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            covered = np.zeros(len(data) + 1, np.int64)
            for part in parts or []:
                covered[min(part["start"], len(data))] += 1
                covered[min(part["start"] + part["size"], len(data))] -= 1
            gone = np.cumsum(covered[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            kept.append(data[~gone].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch["doc_id"], pa.array([len(x.as_py().encode()) for x in batch["text"]], pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a string of 100 bytes covers which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one. Overlapping strings count, and all are
    judged on the input. Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans of bytes, ends exclusive) and
    ``kept`` (the other bytes), one row per input row. Null texts are empty; a null id comes after all others. Rows
    with equal ids count as one place: what is found in one of them at some offset is cut from all.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")
    )
    filed = _filed(texts.select("doc", "text"))
    files = filed.groupBy("file").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 OR again = 1").select("file")
    shared = checkpoint(filed.join(checkpoint(files), "file"))
    place = F.struct("doc", "start")
    firsts = checkpoint(shared.groupBy("file", "whole").agg(F.min(place).alias("first"), F.max("size").alias("size"), F.max("again").alias("again")))
    copies = shared.join(firsts.select("file", "whole", "first"), ["file", "whole"]).where(place > F.col("first")).select("doc", "start", "size")
    differing = checkpoint(firsts.groupBy("file").agg(F.count("*").alias("n"), F.max("again").alias("any")).where("n > 1 OR any = 1").select("file"))
    compared = firsts.join(differing, "file").select("first.doc", "first.start", "size")
    by_doc = lambda spans: spans.groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("parts"))
    columns = ["doc_id", "doc", "text", "parts"]  # the same in both joins, so the texts are shuffled once
    windows = texts.join(checkpoint(by_doc(compared)), "doc").select(columns)
    windows = windows.mapInArrow(_windows, "window long, doc long, start long, size long, later boolean")
    rank = F.rank().over(Window.partitionBy("window").orderBy("doc", "start"))
    repeated = windows.withColumn("rank", rank).where("later OR rank > 1").select("doc", "start", "size")
    cut = texts.join(by_doc(copies.unionByName(repeated)), "doc", "left").select(columns)
    return cut.mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
