"""Joins against dimension tables with a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (tenants, branches, plants, users, catalogs, name mappings)
# scale with the number of tenants, not with sales. Up to this many rows a
# dimension is shipped whole to every executor; above it the join falls back
# to a shuffle join planned by Spark.
BROADCAST_MAX_ROWS = 1_000_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    large table, and it proves the bound rather than trusting estimates.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
