"""Till ingestion and menu reports over the stored tables under ``base``.

Each function takes ``(spark, base)``: the session and the folder holding the
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import audit as au
from comanda.operators import forecast as fc
from comanda.operators import ingest as ing
from comanda.operators import mapping as mp
from comanda.operators import mix as mx
from comanda.plans import inputs
from comanda.session import materialize
from comanda.sources.tables import Tables
from comanda.store import Store


def pos_clean_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ing.pos_clean_lines(t.pos_export_lines, t.restaurants)


def pos_normalize_amounts(spark: SparkSession, base: str) -> DataFrame:
    return ing.pos_normalize_amounts(Tables(spark, base).pos_export_lines)


def pos_ingest(spark: SparkSession, base: str) -> DataFrame:
    return inputs.sales(spark, base)


def pos_parse_times(spark: SparkSession, base: str) -> DataFrame:
    return inputs.with_times(inputs.sales(spark, base)).select(
        "id", "company_id", "restaurant_id", "opened_at", "weekday", "hour"
    )


def pos_upload_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ing.upload_summary(t.pos_export_lines, t.restaurants)


def pos_clean_unit_priced(spark: SparkSession, base: str) -> DataFrame:
    return ing.unit_priced_lines(Tables(spark, base).pos_export_lines)


def apply_product_mapping(spark: SparkSession, base: str) -> DataFrame:
    return inputs.mapped(spark, base)


def mapping_worklist(spark: SparkSession, base: str) -> DataFrame:
    return mp.mapping_worklist(inputs.sales(spark, base), Tables(spark, base).pos_product_mappings)


def product_mix(spark: SparkSession, base: str) -> DataFrame:
    return mx.product_mix(inputs.mapped(spark, base)).drop("first_id")


def category_mix(spark: SparkSession, base: str) -> DataFrame:
    return mx.category_mix(inputs.mapped(spark, base))


def _quadrants(spark, base, by=mx.TENANT):
    return mx.menu_quadrants(mx.product_mix(inputs.mapped(spark, base), by), by)


def menu_quadrants(spark: SparkSession, base: str) -> DataFrame:
    return _quadrants(spark, base).drop("first_id")


def quadrant_summary(spark: SparkSession, base: str) -> DataFrame:
    return mx.quadrant_summary(_quadrants(spark, base))


def quadrant_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    return mx.quadrant_category_revenue(_quadrants(spark, base))


def product_ranking(spark: SparkSession, base: str) -> DataFrame:
    return mx.product_ranking(_quadrants(spark, base))


def menu_engineering_report(spark: SparkSession, base: str) -> DataFrame:
    """Quadrants per restaurant: each branch against its own means."""
    return _quadrants(spark, base, mx.BRANCH).drop("first_id")


def alias_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Sold names that are other spellings of a product, with the alias that would unite them."""
    return mp.alias_suggestions(inputs.sales(spark, base), Tables(spark, base).pos_product_mappings)


def pos_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every issue of every raw till line, with the offending text."""
    return ing.quarantined_lines(Tables(spark, base).pos_export_lines)


def run_pos_quarantine(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Job: publish ``quarantined_lines`` and ``quarantine_counts``, the lines per upload and issue, in the store at
    ``output``; returns the counts."""
    store, lines = Store(spark, output), materialize(pos_quarantine(spark, base), "quarantine")
    counts = lines.groupBy("upload_id", "issue").agg(F.count("*").alias("lines"))
    store.publish(replaced={"quarantined_lines": lines, "quarantine_counts": counts})
    return store.read("quarantine_counts")


def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each restaurant's forecast for the latest four weeks, made from what came before them, and its actual sales."""
    return fc.backtest(materialize(fc.daily_sales(inputs.timed(spark, base)), "daily-sales"))


def run_sales_forecast(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Job: publish ``sales_forecast``, the four weeks after the latest date, in the store at ``output``; returns it."""
    daily, store = materialize(fc.daily_sales(inputs.timed(spark, base)), "daily-sales"), Store(spark, output)
    latest = daily.agg(F.max("date")).first()[0]
    if latest is None:
        raise ValueError("there are no sales to forecast from")
    store.publish(replaced={"sales_forecast": fc.forecast(daily, latest + dt.timedelta(1))})
    return store.read("sales_forecast")


def write_menu_engineering_report(spark: SparkSession, base: str, output: str) -> None:
    """Publish the per-branch quadrants as ``menu_engineering`` in the store at ``output``."""
    Store(spark, output).publish(replaced={"menu_engineering": menu_engineering_report(spark, base)})


def apply_uploads(store: Store, raw: DataFrame, restaurants: DataFrame, run: str | None = None) -> int:
    """Merge raw till uploads into the stored table ``pos_sales``; returns the number of lines that were new.

    Only the branches that the uploads belong to are read and written again. Lines that arrive twice count once, also
    in another run, and a ``run`` that was published before does nothing. A table written in between cuts the lineage.
    """
    if run and store.has_run(run):
        return 0
    lines = materialize(ing.upload_lines(raw, restaurants), "uploads")
    branches = [r.restaurant_id for r in lines.select("restaurant_id").distinct().collect()]
    current = store.read("pos_sales", branches)
    # Hardly any line arrives twice, and ids alone tell: only then are whole lines compared.
    ids = lines.select("id").unionByName(current.select("id"))
    repeated = not ids.groupBy("id").count().where("count > 1").isEmpty()
    fresh = materialize(ing.unseen_lines(current, lines), "new-lines") if repeated else lines
    imported = fresh.count()
    if imported:
        store.publish(run, parted={"pos_sales": (ing.merge_uploads(current, fresh), "restaurant_id")})
    return imported


def run_pos_ingest(spark: SparkSession, base: str, output: str) -> int:
    """Job: bring the sales table in the store at ``output`` up to date with all uploads under ``base``.

    Repeating it changes nothing, and uploads that came since are merged in. Returns the number of stored lines; read
    them with ``Store(spark, output).read("pos_sales")``.
    """
    store, tables = Store(spark, output), Tables(spark, base)
    apply_uploads(store, tables.pos_export_lines, tables.restaurants)
    return store.read("pos_sales").count()


def run_replace_tickets(spark: SparkSession, snapshot: DataFrame, batch_raw: DataFrame, base: str, output: str) -> int:
    """Job: merge a batch of raw uploads into a sales snapshot and publish the result in the store at ``output``.

    ``snapshot`` is a sales table from anywhere; ``batch_raw`` holds raw till lines of the new uploads. Returns the
    number of batch lines imported (kept lines of the batch that survive within it).
    """
    batch = materialize(ing.upload_lines(batch_raw, Tables(spark, base).restaurants), "uploads")
    Store(spark, output).publish(parted={"pos_sales": (ing.replace_tickets(snapshot, batch), "restaurant_id")})
    return ing.surviving_lines(batch).count()


def run_mapping_upsert(spark: SparkSession, base: str, changes: DataFrame, output: str, run: str, at=None) -> DataFrame:
    """Job: apply mapping edits to the store at ``output``, which starts from the mappings under ``base``.

    Publishes ``pos_product_mappings`` and one audit row per tenant with changes. ``run`` names the batch of edits: a
    batch that was published before changes nothing. Returns the batch's audit rows.
    """
    store = Store(spark, output)
    if not store.has_run(run):
        current = store.read("pos_product_mappings", default=Tables(spark, base).pos_product_mappings)
        per_tenant = changes.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
        when = F.current_timestamp() if at is None else F.lit(at)
        audit = au.audit_rows(
            per_tenant, au.event_id(run, "company_id"), F.lit(None), "Update Sales Mappings", "POSProductMapping", F.lit(None),
            F.format_string("Updated %d product mappings.", F.col("n")), when,
        )
        store.publish(run, replaced={"pos_product_mappings": mp.mapping_upsert(current, changes, at)}, appended={"audit_logs": audit})
    return store.read("audit_logs", [run])


def restaurant_scope(df: DataFrame, restaurant_id: int | None) -> DataFrame:
    """Optional single-branch filter for any of the reports above."""
    return df if restaurant_id is None else df.where(F.col("restaurant_id") == restaurant_id)
