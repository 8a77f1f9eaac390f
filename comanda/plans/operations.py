"""Supply ledger, master data, catalog and audit views over the stored tables under ``base``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import audit as au
from comanda.operators import catalog as ct
from comanda.operators import ingest as ing
from comanda.operators import masterdata as md
from comanda.operators import supply as sp
from comanda.sources.tables import Tables


def requisition_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sp.requisition_summary(t.requisitions, t.requisition_items, t.app_users)


def requisition_history(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its restaurant, tenant, actors and items, newest first (the all-tenants view)."""
    t = Tables(spark, base)
    return sp.requisition_history(
        t.requisitions, t.requisition_items, t.restaurants, t.companies, t.app_users, t.products
    )


def pending_requirements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sp.pending_requirements(t.requisitions, t.requisition_items, t.restaurants, t.app_users, t.products)


def shipments_to_receive(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sp.shipments_to_receive(t.requisitions, t.requisition_items, t.app_users, t.products)


def order_sheet(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sp.order_sheet(t.requisitions, t.requisition_items, t.restaurants, t.app_users, t.products)


def draft_lines_clean(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sp.draft_lines(t.requisitions, t.requisition_items)


def empty_drafts(spark: SparkSession, base: str) -> DataFrame:
    """Draft orders with no line left to send once non-positive requirements are dropped."""
    t = Tables(spark, base)
    return sp.empty_drafts(t.requisitions, t.requisition_items)


def restaurant_directory(spark: SparkSession, base: str) -> DataFrame:
    """Restaurants with their production plant's name (NULL when none or unknown)."""
    t = Tables(spark, base)
    return md.restaurant_directory(t.restaurants, t.production_plants).select(
        "id", "name", "location", "is_active", "company_id", "production_plant_id", "plant_name"
    )


def plant_restaurant_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return md.plant_restaurant_counts(t.production_plants, t.restaurants)


def company_overview(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return md.company_overview(t.companies, t.restaurants, t.app_users)


def org_directory(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return md.org_directory(t.app_users, t.companies, t.restaurants, t.production_plants)


def scope_rows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return md.scope_rows(t.app_users, t.restaurants)


def master_data_violations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return md.master_data_violations(t.companies, t.production_plants, t.restaurants, t.app_users, t.products)


def active_catalog(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ct.active_catalog(t.products, t.product_groups)


def audit_append(spark: SparkSession, base: str) -> DataFrame:
    """The audit rows of every till upload (what appending them to an empty log adds)."""
    t = Tables(spark, base)
    return au.upload_audit_rows(ing.upload_summary(t.pos_export_lines, t.restaurants))


def audit_recent(spark: SparkSession, base: str) -> DataFrame:
    return au.audit_recent(audit_append(spark, base), Tables(spark, base).app_users)


def run_audit_append(spark: SparkSession, base: str, audit_path: str) -> int:
    """Job: append the audit rows of all till uploads to the log at ``audit_path``; reruns add nothing."""
    return au.append_audit(spark, audit_path, audit_append(spark, base))


def order_sheet_for_day(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    """The ordering sheet of every restaurant for one day, by default the latest with an order; new orders start here."""
    t = Tables(spark, base)
    day = day or t.requisitions.agg(F.max("order_date")).first()[0] or dt.date.today()
    return sp.order_sheet_for_day(t.requisitions, t.requisition_items, t.restaurants, t.app_users, t.products, day)
