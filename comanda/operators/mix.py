"""Menu mix and menu engineering: units, revenue, categories and quadrants.

All operators take ``by``, the scope columns: ``("company_id",)`` reports per
tenant, ``("company_id", "restaurant_id")`` per branch. Thresholds compare
exact decimals, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.numbers import sale_units

TENANT = ("company_id",)
BRANCH = ("company_id", "restaurant_id")

STAR, WORKHORSE, PUZZLE, UNDERPERFORMER = "Star", "Workhorse", "Puzzle", "Underperformer"


def product_mix(mapped: DataFrame, by=TENANT) -> DataFrame:
    """Units, revenue and revenue share per display name, with its first line's category.

    Units: quantity truncated toward zero, 0 counting as 1. ``pct_revenue`` is
    0 when the scope's total revenue is <= 0. ``first_id`` (the name's
    smallest line id) breaks ties downstream.
    """
    by = list(by)
    agg = mapped.groupBy(*by, "name").agg(
        F.sum(sale_units(F.col("quantity"))).alias("qty"),
        F.sum("price_with_tax").alias("revenue"),
        F.min_by("category", "id").alias("category"),
        F.min("id").alias("first_id"),
    )
    total = F.sum("revenue").over(Window.partitionBy(*by))
    pct = F.when(total > 0, F.col("revenue").cast("double") * 100.0 / total.cast("double")).otherwise(F.lit(0.0))
    return agg.withColumn("pct_revenue", pct).select(
        *by, "name", "category", "qty", "revenue", "pct_revenue", "first_id"
    )


def category_mix(mapped: DataFrame, by=TENANT) -> DataFrame:
    """Units and revenue per category, each line under its own category."""
    return mapped.groupBy(*by, "category").agg(
        F.sum(sale_units(F.col("quantity"))).alias("qty"),
        F.sum("price_with_tax").alias("revenue"),
    )


def menu_quadrants(mix: DataFrame, by=TENANT) -> DataFrame:
    """Star / Workhorse / Puzzle / Underperformer against the scope's plain means.

    A value equal to the mean counts as high; the comparison is
    ``value * n >= sum`` in exact arithmetic.
    """
    w = Window.partitionBy(*by)
    n = F.count(F.lit(1)).over(w).cast("decimal(20,0)")
    high_rev = F.col("revenue") * n >= F.sum("revenue").over(w)
    high_qty = F.col("qty").cast("decimal(38,0)") * n >= F.sum(F.col("qty").cast("decimal(38,0)")).over(w)
    cls = (
        F.when(high_rev & high_qty, STAR)
        .when(high_qty, WORKHORSE)
        .when(high_rev, PUZZLE)
        .otherwise(UNDERPERFORMER)
    )
    return mix.withColumn("classification", cls)


def quadrant_summary(quadrants: DataFrame, by=TENANT) -> DataFrame:
    """Revenue, units and products per quadrant plus an overall row (classification NULL).

    ``golden_share`` = Stars' revenue as a whole percent of all revenue,
    halves away from zero; 0 when total revenue is <= 0.
    """
    by = list(by)
    rows = (
        quadrants.rollup(*by, "classification")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("qty").alias("qty"),
            F.count(F.lit(1)).alias("products"),
            F.sum(F.when(F.col("classification") == STAR, F.col("revenue"))).alias("_star"),
            *[F.grouping(c).alias(f"_g_{c}") for c in by],
        )
        .where(" and ".join(f"_g_{c} = 0" for c in by))
    )
    w = Window.partitionBy(*by)
    total = F.max(F.when(F.col("classification").isNull(), F.col("revenue"))).over(w)
    star = F.max(F.when(F.col("classification").isNull(), F.coalesce(F.col("_star"), F.lit(0)))).over(w)
    share = F.when(total > 0, F.round(star * 100 / total, 0)).otherwise(F.lit(0)).cast("int")
    return rows.select(
        *by,
        "classification",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "qty",
        "products",
        share.alias("golden_share"),
    )


def quadrant_category_revenue(quadrants: DataFrame, by=TENANT) -> DataFrame:
    """Revenue per category inside each quadrant, using each product's first-line category."""
    by = list(by)
    return (
        quadrants.groupBy(*by, "classification", "category")
        .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
        .orderBy(*by, "classification", F.col("revenue").desc(), "category")
    )


def product_ranking(quadrants: DataFrame, by=TENANT) -> DataFrame:
    """Revenue rank overall and within the product's quadrant; ties to the earliest line."""
    by = list(by)
    order = [F.col("revenue").desc(), F.col("first_id")]
    return quadrants.select(
        *by,
        "name",
        "classification",
        "revenue",
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("rank"),
        F.row_number().over(Window.partitionBy(*by, "classification").orderBy(*order)).alias("class_rank"),
    )
