"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.tables import checkpoint


def components(links: DataFrame) -> DataFrame:
    """The smallest id in each linked ``node``'s component, as ``component``. ``links`` has ``a`` and ``b``.

    In each round every node tells its neighbours the smallest id it is linked to, and they link to that instead.
    Distances shrink to a fraction each time, and the rounds end when each node is linked to its smallest only. No
    node's neighbours are ever gathered: minima are aggregated before the shuffle, and joins may split a hub.
    """
    edges, before = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = checkpoint(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        told = both.join(smallest, "a").select(F.inline(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))))
        edges = checkpoint(told.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")).where("a <> b").distinct())
