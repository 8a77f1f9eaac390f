"""Typed readers for the stored tables.

Every table lives as Parquet under one folder, one file or directory per
table (``<base>/<name>.parquet``). Reads always use the declared schema from
:mod:`comanda.schemas`; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, base).restaurants``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def table_scan(
    spark: SparkSession, base: str, name: str, company_id: int | None = None, restaurant_id: int | None = None
) -> DataFrame:
    """Read a table, optionally for one tenant or one restaurant.

    The filters reach the Parquet scan as pushed predicates.
    """
    df = read_table(spark, base, name)
    if company_id is not None and "company_id" in df.columns:
        df = df.where(df.company_id == company_id)
    if restaurant_id is not None and "restaurant_id" in df.columns:
        df = df.where(df.restaurant_id == restaurant_id)
    return df
