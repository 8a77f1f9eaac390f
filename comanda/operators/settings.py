"""Tenant settings: resolution (tenant, then global, then built-in) and bulk upserts.

The settings table holds ``company_id`` (NULL for the global level),
``setting_key`` and ``setting_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.joins import bounded
from comanda.store import Store

# Built-in defaults used when neither the tenant nor the global level gives a value.
BUILT_IN_DEFAULTS = {"eta_days": "2", "default_language": "en"}


def resolve_settings(companies: DataFrame, settings: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Effective value of every key in ``defaults`` for every tenant.

    A tenant row hides the global row even when its value is '', and '' then
    means the built-in default; without a tenant row the global value applies,
    with '' or absence meaning the default.
    """
    defaults = dict(BUILT_IN_DEFAULTS if defaults is None else defaults)
    keys = companies.select(
        F.col("id").alias("company_id"),
        F.explode(F.create_map(*[x for k, v in defaults.items() for x in (F.lit(k), F.lit(v))])).alias(
            "setting_key", "_default"
        ),
    )
    own = settings.where(F.col("company_id").isNotNull()).select(
        "company_id", "setting_key", F.col("setting_value").alias("_own"), F.lit(True).alias("_has_own")
    )
    glob = settings.where(F.col("company_id").isNull()).groupBy("setting_key").agg(
        F.first("setting_value").alias("_global")
    )
    joined = keys.join(own, ["company_id", "setting_key"], "left").join(bounded(glob), "setting_key", "left")
    value = F.when(
        F.col("_has_own").isNotNull(),
        F.when(F.coalesce(F.col("_own"), F.lit("")) == "", F.col("_default")).otherwise(F.col("_own")),
    ).otherwise(
        F.when(F.coalesce(F.col("_global"), F.lit("")) == "", F.col("_default")).otherwise(F.col("_global"))
    )
    return joined.select("company_id", "setting_key", value.alias("value"))


def settings_from_columns(changes: DataFrame, keys: list) -> DataFrame:
    """Turn a wide change table (``company_id`` plus one nullable column per key) into long rows."""
    return changes.unpivot(["company_id", *[c for c in ("seq",) if c in changes.columns]], keys, "setting_key",
                           "setting_value")


def settings_upsert(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``(company_id?, setting_key, setting_value?[, seq])`` changes; NULL values change nothing.

    A change replaces the row with the same tenant (NULL matching NULL) and key,
    or adds one; with several changes to one key the last ``seq`` wins.
    """
    real = changes.where(F.col("setting_value").isNotNull())
    if "seq" in real.columns:
        w = Window.partitionBy("company_id", "setting_key").orderBy(F.col("seq").desc())
        real = real.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "seq")
    real = real.select("company_id", "setting_key", "setting_value")
    keys = real.select(F.col("company_id").alias("_c"), F.col("setting_key").alias("_k"))
    untouched = settings.join(
        keys, F.col("company_id").eqNullSafe(F.col("_c")) & (F.col("setting_key") == F.col("_k")), "left_anti"
    )
    return untouched.select("company_id", "setting_key", "setting_value").unionByName(real)


def write_settings_snapshot(settings: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Apply ``changes`` and publish the new ``system_settings`` in the store at ``output``."""
    store = Store(settings.sparkSession, output)
    store.publish(replaced={"system_settings": settings_upsert(settings, changes)})
    return store.read("system_settings")
