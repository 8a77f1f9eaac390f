"""Removing one tenant from every table by following references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.schemas import OWNERS, REFERENCES


def cleared(df: DataFrame, column: str, removed: DataFrame) -> DataFrame:
    """``df`` with ``column`` NULL where it names one of the ``removed`` ids."""
    gone = removed.select(F.col("id").alias("_gone"))
    joined = df.join(gone, F.col(column) == F.col("_gone"), "left")
    return joined.withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).select(*df.columns)


def tenant_purge(tables: dict[str, DataFrame], domain: str) -> dict[str, DataFrame]:
    """New versions of ``tables`` without the tenant whose ``domain`` equals ``domain`` exactly.

    Rows go with their owner: branches with the tenant, orders with the branch, items with the order. Where rows that
    stay name a removed one, such as a branch of another tenant served by a removed plant, the reference becomes NULL.
    Audit rows stay, with the user cleared. Tables missing from ``tables`` are skipped. An unknown domain removes
    nothing.
    """
    removed = {"companies": tables["companies"].where(F.col("domain") == domain).select("id")}
    out = {"companies": tables["companies"].join(removed["companies"], "id", "left_anti")}
    for name, owners in OWNERS.items():
        if name not in tables or name == "companies":
            continue
        owners = {column: removed[owner] for column, owner in owners.items() if owner in removed}
        named = [ids.withColumnRenamed("id", column) for column, ids in owners.items()]
        if "id" in tables[name].columns and named:
            lost = [tables[name].join(ids, ids.columns[0], "left_semi").select("id") for ids in named]
            removed[name] = reduce(DataFrame.unionByName, lost).distinct()
        kept = reduce(lambda df, ids: df.join(ids, ids.columns[0], "left_anti"), named, tables[name])
        for column, target in REFERENCES.get(name, {}).items():
            if target in removed:
                kept = cleared(kept, column, removed[target])
        out[name] = kept.select(*tables[name].columns)
    return out


def purge_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows per table before and after a purge."""
    rows = lambda tables, kind: [df.select(F.lit(name).alias("table"), F.lit(kind).alias("kind")) for name, df in tables.items()]
    counts = reduce(DataFrame.unionByName, rows(before, "before") + rows(after, "after")).groupBy("table")
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    return counts.agg(
        count("before").alias("rows_before"), count("after").alias("rows_after"), (count("before") - count("after")).alias("removed")
    )
