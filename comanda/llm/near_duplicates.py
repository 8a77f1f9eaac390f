"""Near-duplicate documents by consistent weighted sampling.

Texts are compared as sets of five-word shingles, weighted by how often a shingle occurs in the text and how rare it is
in the corpus. Each text is read once: its shingles are stored as hashes, and everything after works on those. Samples
are drawn so that two texts share one with a probability equal to their weighted Jaccard similarity. Bands of several
samples put likely duplicates into buckets, and an exact comparison decides.

Copies don't make a text common: otherwise what an edit changes would outweigh all that a large group shares. So a text
counts towards the frequencies only if no earlier text is much like it, which a few plain hashes tell well enough.

Within a bucket, documents are compared with the first one. That settles groups of duplicates, at the cost of one
comparison for each member, not one for each pair. A few bands join most copies; in the others, one document stands for
each class found so far. Buckets that still hold different classes mostly hold texts with a common passage. Their
documents get new buckets from longer bands, which such texts seldom share. Those that still meet there are compared with
each other in tiles: products of matrices, of which only links leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.components import components
from comanda.llm.hashing import Hashed, mixed
from comanda.llm.tables import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Samples of a text, and those that make a band: band j has the samples j + step, modulo their number. Two texts with
#: the least similarity share no band in about one case of a thousand.
SAMPLES, BAND_STEPS = 32, (0, 1, 4, 9, 11)
#: Bands of the first comparisons, which already join most copies.
FIRST_BANDS = 4
#: The same as above for documents that the first buckets leave in different classes.
LONG_SAMPLES, LONG_BAND_STEPS = 96, (0, 1, 4, 9, 15, 22, 32, 34)
#: Most texts, and about most distinct shingles, in each half of a tile, and features multiplied at a time.
CHUNK_ROWS, CHUNK_SHINGLES, FEATURES_AT_ONCE = 512, 400_000, 1_024
#: Shingles for which samples are drawn at a time, which bounds the memory for a long text.
SHINGLES_AT_ONCE = 4_096
#: Texts in one batch of stored shingles.
SIGNED_AT_ONCE = 512
#: Document frequencies are counted by a hash of the shingle with so many values. Shingles that share a value add to
#: a frequency about the mean number of shingles in a text divided by this, far less than RARE_SHARE.
FREQUENCY_SLOTS = 1 << 19
#: Tables of frequencies that one task adds up.
ADDED_AT_ONCE = 16
#: Shingles in a smaller share of all documents count as equally rare.
RARE_SHARE = 0.005
#: Plain hashes by which a text finds earlier ones like it, and how many must agree.
PLAIN_HASHES, PLAIN_AGREEING = 8, 4
#: The shingles of a text as they are stored: their hashes in ascending order, and how often each occurs, unless once.
STORED = ["keys", "counts"]


def shingles(text: str, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of 32 bits in ascending order, and how often each occurs. A shorter text is one shingle."""
    words = text.encode().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - length + 1)
    return np.unique(Hashed(b" ".join(words)).spans(starts[:n], ends[-n:] - 1) >> np.uint64(32), return_counts=True)


def stored(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return keys.astype("<u4").tobytes(), b"" if (counts == 1).all() else counts.astype("<u4").tobytes()


def loaded(keys: pa.Scalar, counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The shingles and counts of :func:`shingles` from their stored form."""
    keys, counts = (np.frombuffer(x.as_buffer() or b"", "<u4") for x in (keys, counts))
    return keys.astype(np.uint64), counts.astype(np.int64) if len(counts) else np.ones(len(keys), np.int64)


def weights(keys: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * rarity[keys % np.uint64(len(rarity))]


def _uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """Numbers above 0 and up to 1 from 21 bits."""
    return ((bits >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.float32) * np.float32(2**-21) + np.float32(2**-22)


def samples(keys: np.ndarray, weight: np.ndarray, number: int = SAMPLES) -> np.ndarray:
    """Improved consistent weighted samples: hashes that two texts share as often as they are similar."""
    seeds, row = mixed(np.arange(1, number + 1, dtype=np.uint64))[:, None], np.arange(number)
    lowest, drawn = np.full(number, np.inf, np.float32), np.zeros(number, np.uint64)
    for at in range(0, len(keys), SHINGLES_AT_ONCE):
        some = keys[at : at + SHINGLES_AT_ONCE]
        first, second = mixed(some ^ seeds), mixed(some + seeds)
        r = -np.log(_uniform(first, 0) * _uniform(first, 21))
        c = -np.log(_uniform(first, 42) * _uniform(second, 0))
        shift = _uniform(second, 21)
        level = np.floor(np.log(weight[at : at + SHINGLES_AT_ONCE].astype(np.float32)) / r + shift)
        rank = np.log(c) - r * (level - shift + 1)
        best = rank.argmin(axis=1)
        lower = rank[row, best] < lowest
        lowest = np.where(lower, rank[row, best], lowest)
        drawn = np.where(lower, mixed(first[row, best] + level[row, best].astype(np.int64).astype(np.uint64)), drawn)
    return drawn


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two (shingles, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1e-9))


def signed(docs: DataFrame) -> DataFrame:
    """``node``, ``digest`` of the text, the stored shingles, and ``plain``, the smallest of its shingles in several orders."""
    seeds = mixed(np.arange(1, PLAIN_HASHES + 1, dtype=np.uint64))[:, None]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, SIGNED_AT_ONCE):
                part, rows = batch.slice(k, SIGNED_AT_ONCE), []
                for text in part["text"]:
                    text = text.as_py()
                    found = shingles(text)
                    plain = mixed(found[0] + seeds).min(axis=1).view(np.int64) if len(found[0]) else ()
                    rows.append((hashlib.md5(text.encode()).digest(), *stored(*found), plain))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.binary()] * 3 + [pa.list_(pa.int64())])]
                yield pa.RecordBatch.from_arrays([part["node"], *columns], ["node", "digest", *STORED, "plain"])

    return docs.select("node", "text").mapInArrow(sign, "node long, digest binary, keys binary, counts binary, plain array<long>")


def followers(texts: DataFrame) -> DataFrame:
    """The nodes whose text is much like that of a smaller node, as far as plain hashes tell."""
    hashes = texts.select("node", F.explode("plain").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    agreeing = hashes.join(shared, "hash").where("node > low").groupBy("node").count()
    return agreeing.where(F.col("count") >= PLAIN_AGREEING).select("node")


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency by shingle slot, 1 for rare ones. Its size doesn't depend on the texts.

    A shingle of a single text is rare, however few texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, n = np.zeros(FREQUENCY_SLOTS, np.int32), 0
        for batch in batches:
            n += batch.num_rows
            for keys in batch["keys"]:
                slots[np.unique(np.frombuffer(keys.as_buffer(), "<u4") % np.uint32(FREQUENCY_SLOTS))] += 1
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([slots.astype(np.int64).tobytes()])], ["n", "slots"])

    def add(tables: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in tables["slots"])
        return pa.table({"part": tables["part"][:1], "n": [sum(tables["n"].to_pylist())], "slots": [total.tobytes()]})

    parts = texts.select("keys").mapInArrow(count, "n long, slots binary").withColumn("part", F.spark_partition_id())
    while True:
        parts = parts.withColumn("part", F.floor(F.col("part") / ADDED_AT_ONCE))
        parts = checkpoint(parts.groupBy("part").applyInArrow(add, "part long, n long, slots binary"))
        if parts.count() <= 1:
            break
    n, slots = 0, np.zeros(FREQUENCY_SLOTS)
    for row in parts.collect():  # one row at most
        n, slots = row.n, np.frombuffer(row.slots, np.int64)
    share, rare = slots / max(1, n), max(RARE_SHARE, 1 / max(1, n))
    return np.where(share > rare, (1 - np.log(np.clip(share, rare, 1))) / (1 - np.log(rare)), 1.0)


def _linked(pairs: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted = lambda keys, counts: (x := loaded(keys, counts), (x[0], weights(*x, rarity.value)))[1]
        last, right = None, None
        for batch in batches:
            keep = []
            for b, *sides in zip(*(batch[name] for name in ("b", "keys_a", "counts_a", "keys_b", "counts_b")), strict=True):
                if (place := (b.as_py(), sides[2], sides[3])) != last:
                    last, right = place, weighted(*sides[2:])
                keep.append(similarity(weighted(*sides[:2]), right) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in STORED))
    columns = ["a", "b", *(f"{c}_{name}" for name in "ab" for c in STORED)]
    return pairs.join(side("a"), "a").join(side("b"), "b").select(*columns).mapInArrow(compare, "a long, b long")


def _bands(rarity, number: int = SAMPLES, steps: tuple[int, ...] = BAND_STEPS) -> Column:
    """The bands of a text from its stored shingles, none if it has no words."""

    def each(keys: pa.Scalar, counts: pa.Scalar) -> np.ndarray:
        found = loaded(keys, counts)
        if not len(found[0]):
            return np.zeros(0, np.int64)
        drawn = samples(found[0], weights(*found, rarity.value), number)
        band = np.arange(number, dtype=np.uint64)
        for step in steps:
            band = mixed(band + np.roll(drawn, -step))
        return band.view(np.int64)

    return F.arrow_udf(lambda keys, counts: pa.array(map(each, keys, counts), pa.list_(pa.int64())), "array<long>")(*STORED)


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _meetings(rows: DataFrame) -> DataFrame:
    """The rows (``band``, ``node``, ``component``) of bands in which different components meet."""
    ends = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return checkpoint(rows.join(checkpoint(ends.where("low < high").select("band")), "band"))


def _by_band(banded: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """``band``, ``node`` and ``component`` from ``node`` and ``bands``; without groups, each node is its own."""
    known = banded.withColumn("component", F.col("node")) if groups is None else _with_component(banded, groups)
    return known.select(F.explode("bands").alias("band"), "node", "component")


def _texts_of(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The stored shingles of the nodes in ``rows``."""
    return checkpoint(texts.join(checkpoint(rows.select("node").distinct()), "node"))


def _joined(rows: DataFrame, links: DataFrame | None, texts: DataFrame, rarity, least: float) -> tuple[DataFrame, DataFrame]:
    """Compare the nodes of each band with its first one: all links so far, and their components."""
    first = rows.groupBy("band").agg(F.min(F.struct("node", "component")).alias("first"))
    pairs = rows.join(first, "band").where("component <> first.component").select(F.col("node").alias("a"), F.col("first.node").alias("b"))
    found = checkpoint(_linked(checkpoint(pairs.distinct()), _texts_of(rows, texts), rarity, least))
    links = found if links is None else links.unionByName(found)
    return links, checkpoint(components(links))


def links_within(node_groups: np.ndarray, sides: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], rarity: np.ndarray, least: float) -> np.ndarray:
    """The pairs of groups, one for each row, that hold similar texts on the two ``sides``.

    The k-th occurrence of a shingle in a text is a feature of its own, which adds what the k-th one adds to the weight.
    The shared weight of two texts is then a product of matrices. Features of one text only can be left out there.
    """
    found, total = [], np.zeros(len(texts))
    for row, (keys, counts) in enumerate(texts):
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + 1
        keys = np.repeat(keys, counts)
        gain = weights(keys, nth, rarity) - np.where(nth > 1, weights(keys, np.maximum(nth - 1, 1), rarity), 0)
        total[row] = gain.sum()
        found.append((mixed(keys + mixed(nth.astype(np.uint64))), gain, np.full(len(keys), row)))
    keys, gain, row = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, gain, row = keys[order], gain[order], row[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    size = np.diff(np.append(np.flatnonzero(new), len(keys)))
    common = np.repeat(size > 1, size)
    column, gain, row = np.cumsum(new[common]) - 1, gain[common], row[common]
    left, right = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())
    shared = np.zeros((len(left), len(right)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, FEATURES_AT_ONCE):
        i, j = np.searchsorted(column, [at, at + FEATURES_AT_ONCE])
        held = np.zeros((len(texts), FEATURES_AT_ONCE))
        held[row[i:j], column[i:j] - at] = np.sqrt(gain[i:j])
        shared += held[left] @ held[right].T
    i, j = np.nonzero(shared >= least * (total[left][:, None] + total[right] - shared) - 1e-9)
    pairs = np.column_stack([node_groups[left[i]], node_groups[right[j]]])
    return np.unique(pairs[(pairs[:, 0] != pairs[:, 1]) & (total[left[i]] > 0)], axis=0)


def _in_tiles(left: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """Links between the components in ``left`` (``band``, ``node``, ``component``), as pairs of components.

    Nodes that bands connect form a cluster. Each cluster is cut into chunks of bounded size, and each two chunks make
    a tile, in which all texts are compared at once.
    """
    first = left.groupBy("band").agg(F.min("node").alias("b"))
    clusters = checkpoint(components(left.join(first, "band").select(F.col("node").alias("a"), "b")).withColumnRenamed("component", "cluster"))
    rows = left.select("node", "component").distinct().join(clusters, "node").join(texts, "node")
    rows = checkpoint(rows.select("component", "cluster", *STORED, F.xxhash64("node", *STORED).alias("place")))
    chunks = F.ceil(F.greatest(F.count("*") / CHUNK_ROWS, F.sum(F.length("keys") / 4) / CHUNK_SHINGLES))
    sizes = checkpoint(rows.groupBy("cluster").agg(chunks.alias("chunks")))
    own, other = F.pmod("place", "chunks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    tiles = rows.join(sizes, "cluster").select("cluster", "component", *STORED, own.alias("own"), other.alias("other"))
    tiles = tiles.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(tile: pa.Table) -> pa.Table:
        found = links_within(tile["component"].to_numpy(), tile["own"].to_numpy(), list(map(loaded, *(tile[c] for c in STORED))), rarity.value, least)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return tiles.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def _groups(banded: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """The components of similar texts among all nodes, from their ``bands``."""
    few = banded.withColumn("bands", F.slice("bands", 1, FIRST_BANDS))
    links, groups = _joined(_meetings(_by_band(few)), None, texts, rarity, least)
    # Classes only grow, so bands in which none meet now need no second look.
    met = _meetings(_by_band(banded, groups))
    links, groups = _joined(met.groupBy("band", "component").agg(F.min("node").alias("node")), links, texts, rarity, least)
    left = _meetings(_with_component(met.drop("component"), groups))
    if left.isEmpty():
        return groups
    texts = _texts_of(left, texts)
    again = checkpoint(texts.select("node", _bands(rarity, LONG_SAMPLES, LONG_BAND_STEPS).alias("bands")))
    left = _meetings(_by_band(again, groups))
    return components(links.unionByName(_in_tiles(left, texts, rarity, least)))


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``, the smallest id among its exact and near copies.

    One row per input row. Texts are in one class if a chain of links joins them, each between equal texts or texts
    with a similarity of ``least`` or more. Null texts count as empty, and texts without words only equal themselves.
    Rows with equal ids are one document, which links all its texts. A null id has a null class.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    texts = checkpoint(signed(rows.where("node IS NOT NULL")))
    one_of_each = texts.join(checkpoint(followers(texts)), "node", "left_anti")
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(one_of_each))
    banded = checkpoint(texts.select("node", "digest", _bands(rarity).alias("bands")))
    firsts = checkpoint(banded.groupBy("digest").agg(F.min("node").alias("first"), F.first("bands").alias("bands")))
    groups = _groups(firsts.select(F.col("first").alias("node"), "bands"), texts, rarity, least)
    classes = firsts.join(groups, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("class_id"))
    return texts.select(F.col("node").alias("doc_id"), "digest").join(classes, "digest").select("doc_id", "class_id").unionByName(
        rows.where("node IS NULL").select(F.col("node").alias("doc_id"), F.col("node").alias("class_id"))
    )
