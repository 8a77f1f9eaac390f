"""Approximate nearest neighbours by cosine, through binary codes that are indexed piece by piece.

A rotation learned from a sample turns each vector into a code of bits. Two codes that differ in at most r bits agree
within r / m bits in one of their m pieces at least, so looking up the pieces near a query's own finds every code within
r. The vectors behind these codes are then compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm import tiles
from comanda.llm.tables import checkpoint

#: Rotations and the search radius are fitted on this many vectors, those with the smallest hashes of their ids.
SAMPLE_ROWS = 4_096
#: Codes have at least this many bits; several rotations together if vectors are shorter.
CODE_BITS = 256
#: Share of the sample's true neighbours within the radius. Neighbours in the whole table are nearer still.
COVERED = 0.98
ROUNDS = 20

BITS_SET = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)


@dataclass
class Codes:
    """How vectors of one length become codes, and the number of differing bits within which neighbours are sought."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bytes for each vector; only its direction counts."""
        return np.packbits((unit(vectors) - self.center) @ self.rotation > 0, axis=1)


@dataclass
class Index:
    """A shard: its vectors and codes, and for each piece the rows by the value of that piece."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    rows: np.ndarray  # piece by piece, rows in the order of their value there
    starts: np.ndarray  # where each value of each piece starts in ``rows``


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by powers of two, which changes no cosine but keeps squares of extreme components finite."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Sums run over each row alone, so equal vectors get equal results wherever they stand."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / lengths


def learned(sample: np.ndarray, k: int) -> Codes:
    """Rotations under which the sample's components lie far from zero, so that few neighbours differ in sign."""
    directions = unit(scaled(sample))
    center, n = directions.mean(axis=0), sample.shape[1]
    rng, rotations = np.random.default_rng(0), []
    for _ in range(-(-CODE_BITS // n)):
        turn = np.linalg.qr(rng.normal(size=(n, n)))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd((directions - center).T @ np.where((directions - center) @ turn > 0, 1.0, -1.0))
            turn = left @ right
        rotations.append(turn)
    codes = Codes(center, np.hstack(rotations), 0)
    signs = np.where((directions - center) @ codes.rotation > 0, 1.0, -1.0)
    asked = slice(0, 1_024)
    likeness = directions[asked] @ directions.T
    np.fill_diagonal(likeness, -np.inf)
    nearest = np.argsort(-likeness, axis=1)[:, : min(k, len(sample) - 1)]
    differing = (signs.shape[1] - np.take_along_axis(signs[asked] @ signs.T, nearest, axis=1)) / 2
    codes.radius = int(np.quantile(differing, COVERED, method="higher")) if differing.size else signs.shape[1]
    return codes


def indexed(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray) -> Index:
    rows = np.argsort(codes, axis=0, kind="stable").T.astype(np.min_scalar_type(len(ids)))
    counts = np.stack([np.bincount(piece, minlength=256) for piece in codes.T])
    starts = np.cumsum(counts.ravel()) - counts.ravel() if counts.size else counts.ravel()
    return Index(ids, vectors, codes, rows.ravel(), np.append(starts, rows.size))


def within(index: Index, code: np.ndarray, radius: int) -> np.ndarray:
    """The rows whose codes differ from ``code`` in at most ``radius`` bits.

    If the first ``radius % m + 1`` pieces differed in more than ``radius // m`` bits each, and all others in at least
    that many, the codes would differ in more than ``radius``. So one piece is nearer than that.
    """
    each, extra = divmod(radius, len(code))
    allowed = np.where(np.arange(len(code)) <= extra, each, each - 1)
    pieces, values = np.nonzero(BITS_SET[np.arange(256) ^ code[:, None]] <= allowed[:, None])
    places = pieces * 256 + values
    starts, sizes = index.starts[places], index.starts[places + 1] - index.starts[places]
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.zeros(len(index.ids), dtype=bool)
    found[index.rows[np.repeat(starts, sizes) + steps]] = True
    rows = np.flatnonzero(found)
    return rows[BITS_SET[index.codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine.

    Both tables have ``vec_id`` and ``embedding``. Equal scores go to the smaller id, and a query never finds its own id.
    A query that finds fewer than ``k`` vectors within the radius is compared with all of them. Vectors take no part if
    they or their ids are null, or if they are zero or hold null or non-finite components; only vectors of the same
    length are compared. Of queries with equal ids the smallest vector counts; equal ids among the vectors stay apart.
    """
    cleaned = lambda df: df.where(F.col("vec_id").isNotNull() & tiles.usable() & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    known, asked = cleaned(vectors), cleaned(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sample = known.orderBy(F.xxhash64("vec_id"), "vector").limit(SAMPLE_ROWS).toArrow()
    lengths = np.array([len(v) for v in sample["vector"]])
    models = {int(n): learned(tiles.values(sample.filter(pa.array(lengths == n))), k) for n in np.unique(lengths)}

    def codes_for(length: int) -> Codes:
        """A length that the sample lacks is rare, so its vectors are all compared."""
        return models.get(length) or Codes(np.zeros(length), np.eye(length), length)

    def pack_shard(table: pa.Table) -> Index:
        rows = scaled(tiles.values(table))
        return indexed(table["vec_id"].to_numpy(), tiles.compact(rows), codes_for(rows.shape[1]).of(rows))

    def pack_block(table: pa.Table) -> tuple:
        rows = scaled(tiles.values(table))
        return table["vec_id"].to_numpy(), rows, codes_for(rows.shape[1]).of(rows)

    def search(everything: bool):
        def search_tile(index: Index, block: tuple) -> pa.RecordBatch:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for query_id, query, code in zip(*block):
                radius = 8 * len(code) if everything else codes_for(len(query)).radius
                rows = within(index, code, radius)
                rows = rows[index.ids[rows] != query_id]
                scores = cosines(index.vectors[rows].astype("f8"), query)
                top = np.argsort(-scores, kind="stable")[:k]  # rows ascend by id
                found.append((np.full(len(top), query_id), index.ids[rows[top]], scores[top]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

        return search_tile

    schema = "query_id long, vec_id long, score double"
    shards = tiles.packed(known, "shard", pack_shard)
    near = checkpoint(tiles.best(tiles.searched(shards, tiles.packed(asked, "block", pack_block), search(False), schema), ["query_id"], k))
    complete = near.where(F.col("rank") == k).select("query_id")
    lacking = checkpoint(asked.join(complete, F.col("vec_id") == F.col("query_id"), "left_anti"))
    if not lacking.isEmpty():
        rest = tiles.searched(shards, tiles.packed(lacking, "block", pack_block), search(True), schema)
        near = near.join(complete, "query_id", "left_semi").unionByName(tiles.best(rest, ["query_id"], k))
    return near.select("query_id", "rank", "vec_id", "score")
