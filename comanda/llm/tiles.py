"""A grid of tiles for vector searches: every block of queries meets every shard of vectors once.

Shards hold a bounded number of components, whatever the length of the vectors, and rows are dealt by a hash, so that
copies and popular labels spread over all of them. What a search needs to know about a shard is built once, where the
shard is packed.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components in a shard or block: 2 MB of doubles.
COMPONENTS = 2**18
MAX_PARTITIONS = 20_000


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def values(table: pa.Table) -> np.ndarray:
    """The column ``vector`` of a group as a matrix."""
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def compact(matrix: np.ndarray) -> np.ndarray:
    """The same numbers in a smaller type where that holds them exactly, as shards are copied to every block."""
    with np.errstate(over="ignore", invalid="ignore"):
        smaller = (matrix.astype(kind) for kind in ("i2", "f4"))
        return next((m for m in smaller if np.array_equal(m, matrix)), matrix)


def packed(rows: DataFrame, name: str, pack: Callable[[pa.Table], object]) -> tuple[DataFrame, int]:
    """``pack`` applied to groups of rows with equally long vectors, sorted by ``vec_id``, and the number of groups.

    The result has ``length``, the group's number as ``name``, and ``<name>_data``.
    """
    components = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    groups = ceil(components / COMPONENTS) or 1

    def pack_group(table: pa.Table) -> pa.Table:
        data = pickle.dumps(pack(table.sort_by("vec_id")), protocol=5)
        return pa.table({"length": table["length"][:1], name: table[name][:1], f"{name}_data": [data]})

    dealt = rows.withColumns({"length": F.size("vector"), name: F.pmod(F.xxhash64("vec_id"), F.lit(groups))})
    return dealt.groupBy("length", name).applyInArrow(pack_group, f"length int, {name} long, {name}_data binary"), groups


def searched(shards: tuple[DataFrame, int], blocks: tuple[DataFrame, int], search: Callable[[object, object], pa.RecordBatch], schema: str) -> DataFrame:
    """All rows that ``search(shard, block)`` finds in the tiles of two results of :func:`packed`."""
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    sides = shards[0].withColumn("block", numbers(blocks[1])), blocks[0].withColumn("shard", numbers(shards[1]))
    # Tiles are small but take long, so they get partitions of their own; Spark would join some by their size.
    keys, partitions = ["length", "shard", "block"], min(shards[1] * blocks[1], MAX_PARTITIONS)
    tiles = sides[0].repartition(partitions, *keys).join(sides[1].repartition(partitions, *keys), keys)

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch["shard_data"], batch["block_data"]):
                yield search(pickle.loads(shard.as_py()), pickle.loads(block.as_py()))

    return tiles.select("shard_data", "block_data").mapInArrow(search_tiles, schema)


def best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for each query, ties to the smaller ``vec_id``, numbered by ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
