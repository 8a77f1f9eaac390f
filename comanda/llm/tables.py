"""Readers of the corpus tables, and the shared folder in which jobs keep intermediate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.session import materialize


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table in the folder that ``spark.checkpoint.dir`` names, and read it from there.

    Later jobs then neither recompute it nor depend on the executors that made it. Unlike ``DataFrame.checkpoint``,
    this gives the optimizer the true size; loops would otherwise multiply its estimates without end. A session without
    that setting gets an error, as no folder of its own is sure to be shared.
    """
    return materialize(df, "corpus")
