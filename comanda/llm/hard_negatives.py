"""Hard negatives: for an anchor and a vector like it, the nearest vectors of other labels within a window of likeness.

Every shard of vectors is a tree. A node deals its vectors to the nearest of some split points, and keeps for each split
point the range of distances to the vectors of every subtree. A window of scores is a ring of distances around the
anchor. With the anchor's own distances to the split points, subtrees that can't reach into the ring are left out. The
leaves are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm import tiles
from comanda.llm.tables import checkpoint

SCALE = 256
SPLIT_POINTS = 16
LEAF_ROWS = 512


@dataclass
class Node:
    """A subtree: a leaf with its rows, or split points with one child each."""

    rows: np.ndarray
    squares: tuple[float, float]  # least and greatest squared length of the vectors
    points: np.ndarray | None = None
    low: np.ndarray | None = None  # least distance from a split point (row) to the vectors of a child (column)
    high: np.ndarray | None = None
    children: tuple[Node, ...] = ()


@dataclass
class Asked:
    """Queries of one block: which scores they seek, and in vectors of their own label or of others."""

    keys: np.ndarray  # anchor, and the positive with its score
    vectors: np.ndarray
    labels: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def split_points(vectors: np.ndarray) -> np.ndarray:
    """Vectors far from each other, among three times as many spread over the rows."""
    offered = vectors[np.linspace(0, len(vectors) - 1, 3 * SPLIT_POINTS).astype(int)]
    chosen = [0]
    apart = distances(offered, offered)
    for _ in range(SPLIT_POINTS - 1):
        chosen.append(int(apart[chosen].min(axis=0).argmax()))
    return offered[chosen]


def tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over some rows. Rows that no split point divides, such as copies, stay one leaf."""
    squares = (vectors[rows] ** 2).sum(axis=1)
    node = Node(rows, (squares.min(initial=np.inf), squares.max(initial=0)))
    if len(rows) <= LEAF_ROWS:
        return node
    points = split_points(vectors[rows])
    apart = distances(vectors[rows], points)
    nearest = apart.argmin(axis=1)
    used = np.unique(nearest)
    if len(used) == 1:
        return node
    parts = [nearest == child for child in used]
    node.rows, node.points = rows[:0], points
    node.low, node.high = (np.stack([limit(apart[part], axis=0) for part in parts], axis=1) for limit in (np.min, np.max))
    node.children = tuple(tree(vectors, rows[part]) for part in parts)
    return node


class Search:
    """The ``k`` best rows of a shard for each query of a block. Rows ascend by id, so ties go to the smaller row."""

    def __init__(self, shard: tuple, asked: Asked, same_label: bool, k: int) -> None:
        self.ids, self.labels, vectors, root = shard
        self.asked, self.same_label, self.k = asked, same_label, k
        bound = np.abs(vectors).max(initial=0).astype("f8") * np.abs(asked.vectors).max(initial=0) * vectors.shape[1]
        kind = np.float64 if bound < 2**53 else np.longdouble  # exact either way, the first much faster
        self.vectors, self.queries = vectors.astype(kind), asked.vectors.astype(kind)
        self.scores = np.full((len(asked.labels), k), -np.inf, dtype=kind)
        self.rows = np.full((len(asked.labels), k), len(self.ids))
        self.lengths = (asked.vectors**2).sum(axis=1)
        self.visit(root, np.flatnonzero(asked.lowest <= asked.highest))

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not node.children:
            self.compare(node.rows, active)
            return
        apart = distances(self.asked.vectors[active], node.points)
        for child in np.argsort(node.low.min(axis=0)):
            low, high = node.low[:, child], node.high[:, child]
            nearest = np.maximum(apart - high, low - apart).max(axis=1)
            farthest = (apart + high).min(axis=1)
            least, greatest = node.children[child].squares
            lowest = np.maximum(self.asked.lowest[active], self.scores[active, -1].astype("f8"))  # what is found narrows the ring
            inner = np.sqrt(np.maximum(self.lengths[active] + least - 2.0 * self.asked.highest[active], 0))
            outer = np.sqrt(np.maximum(self.lengths[active] + greatest - 2 * lowest, 0))
            slack = 1e-6 * (1 + np.sqrt(self.lengths[active] + greatest))  # rounding of distances
            reached = active[(nearest <= outer + slack) & (farthest >= inner - slack)]
            if len(reached):
                self.visit(node.children[child], reached)

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        for at in range(0, len(active), LEAF_ROWS):
            asked = active[at : at + LEAF_ROWS]
            scores = self.queries[asked] @ self.vectors[rows].T
            fits = (self.labels[rows] == self.asked.labels[asked, None]) == self.same_label
            fits &= (scores >= self.asked.lowest[asked, None]) & (scores <= self.asked.highest[asked, None])
            fits &= self.ids[rows] != self.asked.keys[asked, :1]
            scores = np.where(fits, scores, -np.inf)
            top = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
            found = np.hstack([self.scores[asked], np.take_along_axis(scores, top, axis=1)])
            places = np.hstack([self.rows[asked], rows[top]])
            for sort_key in (lambda: places, lambda: -found):  # the last decides, equal scores stay in the order of rows
                order = np.argsort(sort_key(), axis=1, kind="stable")
                found, places = (np.take_along_axis(x, order, axis=1) for x in (found, places))
            self.scores[asked], self.rows[asked] = found[:, : self.k], places[:, : self.k]

    def result(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self.scores > -np.inf)
        columns = [*self.asked.keys[query].T, self.ids[self.rows[query, rank]], self.scores[query, rank].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def pack_shard(table: pa.Table) -> tuple:
    vectors = tiles.values(table)
    root = tree(vectors.astype("f8"), np.arange(len(vectors)))
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), tiles.compact(vectors), root


def pack_block(table: pa.Table) -> Asked:
    keys = np.stack([table[name].to_numpy() for name in ("vec_id", "positive_id", "positive_score")], axis=1)
    return Asked(keys, tiles.values(table).astype("f8"), *(table[name].to_numpy() for name in ("label", "lowest", "highest")))


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables have ``vec_id``, ``embedding`` and ``label``. The score of two vectors is the inner product of their
    components times 256, rounded down. Higher scores come first, and equal ones by id. The first ``positives`` vectors
    of the anchor's label are its positives. For each, the first ``negatives`` vectors of other labels are returned
    whose score lies within ``window``, in percent of the positive's score. A positive without any gives no row.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Vectors are compared
    with those of their own length, and never with their own id. Of anchors with equal ids the smallest vector counts;
    equal ids among the vectors stay apart.
    """
    cleaned = lambda df: df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & tiles.usable()).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("vector"),
        F.col("label").cast("long"),
    )
    asked = cleaned(anchors).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*")
    shards, n_shards = tiles.packed(cleaned(vectors), "shard", pack_shard)
    shards = checkpoint(shards)  # both searches use the trees

    def search(queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        blocks = tiles.packed(queries, "block", pack_block)
        schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
        found = tiles.searched((shards, n_shards), blocks, lambda shard, block: Search(shard, block, same_label, k).result(), schema)
        return tiles.best(found, ["anchor_id", "positive_id", "positive_score"], k)

    none, highest = F.lit(0).cast("long"), F.lit(2**63 - 1)
    everything = asked.withColumns({"positive_id": none, "positive_score": none, "lowest": -highest, "highest": highest})
    near = search(everything, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = (F.col("positive_score") * F.lit(share) for share in window)
    hundredths = lambda product: F.call_function("div", product, F.lit(100))
    windows = asked.join(near.distinct(), F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    windows = checkpoint(windows.withColumns({"lowest": hundredths(low + F.pmod(-low, F.lit(100))), "highest": hundredths(high - F.pmod(high, F.lit(100)))}))
    columns = ["anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return search(windows, False, negatives).select(*columns)
