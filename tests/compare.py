"""Compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "companies", "production_plants", "restaurants", "app_users", "product_groups", "products",
    "pos_product_mappings", "nps_questions", "pos_export_lines", "nps_responses", "requisitions",
    "requisition_items",
)


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "date") and hasattr(v, "hour"):
        return v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row, float_cols):
    key = []
    for i, v in enumerate(row):
        if v is None:
            key.append((0, 0.0, ""))
        elif i in float_cols and isinstance(v, (int, float)):
            key.append((1, round(float(v), 6), ""))
        else:
            key.append((2, 0.0, str(v)))
    return tuple(key)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results (empty when they agree), ignoring row order."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    a, b = _rows(spark_pdf), _rows(duck_pdf)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    float_cols = {
        i for i, c in enumerate(spark_pdf.columns)
        if any(isinstance(r[i], float) for r in a[:50] + b[:50])
    }
    a.sort(key=lambda r: _sort_key(r, float_cols))
    b.sort(key=lambda r: _sort_key(r, float_cols))
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{spark_pdf.columns[i]}: {x} vs {y} in {ra}")
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{spark_pdf.columns[i]}: {x} vs {y} in {ra}")
            elif x != y:
                problems.append(f"{spark_pdf.columns[i]}: {x!r} vs {y!r} in {ra}")
        if len(problems) > 10:
            break
    return problems


def rows_of(spark, name: str, rows: list[dict]):
    """A table with its declared schema from rows that name only the columns a test needs."""
    from comanda.schemas import TABLES

    schema = TABLES[name]
    return spark.createDataFrame([tuple(row.get(column) for column in schema.fieldNames()) for row in rows], schema)


def write_tables(spark, folder, **tables: list[dict]) -> str:
    """Store tables under ``folder``; returns it as the base folder for reports and jobs."""
    for name, rows in tables.items():
        rows_of(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
