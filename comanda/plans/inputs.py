"""The shared inputs of the sales reports, derived from the stored tables.

``sales`` is the cleaned sales table (every surviving till line), ``mapped``
adds display names and categories, ``timed`` keeps the lines whose opening
time parses and adds weekday and hour. Report jobs that produce many tables
materialize ``mapped`` once (see :func:`comanda.session.materialize`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.times import parse_open_time, weekday_monday0
from comanda.session import materialize
from comanda.operators.ingest import pos_ingest
from comanda.operators.mapping import apply_product_mapping
from comanda.sources.tables import Tables


def sales(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pos_ingest(t.pos_export_lines, t.restaurants)


def mapped(spark: SparkSession, base: str) -> DataFrame:
    return apply_product_mapping(sales(spark, base), Tables(spark, base).pos_product_mappings)


def with_times(lines: DataFrame) -> DataFrame:
    """Lines with a readable opening time, plus ``opened_at``, ``weekday`` and ``hour``."""
    # A generator over a zero-or-one element array drops unreadable lines and
    # evaluates the parse once (a filter would be pushed below and repeat it).
    parsed = F.explode(F.array_compact(F.array(parse_open_time(F.col("date_open")))))
    return lines.withColumn("opened_at", parsed).withColumns(
        {"weekday": weekday_monday0(F.col("opened_at")), "hour": F.hour("opened_at")}
    )


def timed(spark: SparkSession, base: str) -> DataFrame:
    return with_times(mapped(spark, base))


def shared_mapped(spark: SparkSession, base: str) -> DataFrame:
    """``mapped`` written once to the checkpoint folder, for reports that read it from several branches.

    Catalyst prunes each branch of a plan differently, so identical upstream
    work is not shared between them; writing the input once replaces one
    ingestion shuffle per branch with a single write and cheap scans.
    """
    return materialize(mapped(spark, base), "mapped")


def shared_timed(spark: SparkSession, base: str) -> DataFrame:
    """``timed`` written once to the checkpoint folder (see :func:`shared_mapped`)."""
    return materialize(timed(spark, base), "timed")
