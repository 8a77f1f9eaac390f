"""Exact nearest vectors by integer inner product.

Vectors are packed into shards and queries into blocks. Each pair of a block and a shard is a tile: one matrix product,
of which only the best of every query leave the task. The lists of a query are then merged as a tree, a bounded number
of tiles at each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
BLOCK_ROWS = 4_096
#: Queries multiplied at a time within a tile, which bounds the memory for scores.
STRIP_ROWS = 256
#: Lists of a query merged in one group at each level.
FAN_IN = 16
SCALE = 64


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of each component times ``scale``, without null or non-finite vectors."""
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(scale * value(x))).alias("vector")
    )


def packed(vectors: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
    """One row for each group of about ``rows`` vectors of equal length, and the number of groups for each length."""
    groups = max(1, ceil(vectors.count() / rows))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids = table["vec_id"].to_numpy().astype("<i8")
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<i8")
        return pa.table({"length": table["length"][:1], name: table["part"][:1], f"{name}_ids": [ids.tobytes()], f"{name}_values": [values.tobytes()]})

    parts = vectors.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part"))
    schema = f"length int, {name} long, {name}_ids binary, {name}_values binary"
    return parts.groupBy("length", "part").applyInArrow(pack, schema), groups


def best(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, shard_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Id, best scores and their vectors' ids for each query; ``shard_ids`` ascend, and a query never finds its own id."""
    n, k = len(shard_ids), min(k, len(shard_ids))
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(1, queries.shape[1]) * n
    kind = np.float64 if bound < 2**52 else np.int64  # products of doubles are fast, and exact within this bound
    columns = np.ascontiguousarray(shard.T, dtype=kind)
    for at in range(0, len(queries), STRIP_ROWS):
        strip, ids = queries[at : at + STRIP_ROWS].astype(kind), query_ids[at : at + STRIP_ROWS]
        scores = strip @ columns
        if kind is np.float64:  # score first, then the smaller id, in one number
            order = scores * n - np.arange(n)
            top = np.argpartition(-order, k - 1, axis=1)[:, :k]
        else:
            top = np.argsort(-scores, axis=1, kind="stable")
        for row, query_id in enumerate(ids):
            found = top[row]
            if own := int(np.count_nonzero(shard_ids == query_id)):
                found = np.argsort(-scores[row], kind="stable")[: k + own]
                found = found[shard_ids[found] != query_id]
            yield int(query_id), scores[row, found[:k]].astype(np.int64), shard_ids[found[:k]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest scores for every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Equal scores go to the smaller id. Vectors that are null or hold
    null or non-finite components take no part, nor do null ids; vectors of another length than the query's are not
    compared with it. Of queries with equal ids the smallest vector counts; equal ids among the vectors stay apart.
    """
    asked = quantized(queries, scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards, n_shards = packed(quantized(vectors, scale), "shard", SHARD_ROWS)
    blocks, n_blocks = packed(asked, "block", BLOCK_ROWS)
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    tiles = shards.withColumn("block", numbers(n_blocks)).join(blocks.withColumn("shard", numbers(n_shards)), ["length", "shard", "block"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = {side: np.frombuffer(tile[f"{side}_ids"], "<i8") for side in ("block", "shard")}
                values = {side: np.frombuffer(tile[f"{side}_values"], "<i8").reshape(len(ids[side]), -1) for side in ids}
                found = best(values["block"], ids["block"], values["shard"], ids["shard"], k)
                query_ids, scores, vec_ids = zip(*found, strict=True)
                query_ids = np.repeat(query_ids, [len(x) for x in scores])
                columns = [query_ids, np.full(len(query_ids), tile["shard"]), np.concatenate(vec_ids), np.concatenate(scores)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "part", "vec_id", "score"])

    lists = tiles.mapInArrow(multiply, "query_id long, part long, vec_id long, score long")
    while True:
        n_shards = ceil(n_shards / FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN))
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if n_shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
