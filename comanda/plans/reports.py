"""Traffic, portfolio and market-basket reports over the stored tables under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import basket as bk
from comanda.operators import portfolio as pf
from comanda.operators import traffic as tr
from comanda.plans import inputs
from comanda.session import materialize
from comanda.store import Store

# Traffic (timed lines: mapped lines with a readable opening time).


def traffic_report(spark: SparkSession, base: str) -> DataFrame:
    return tr.traffic_grid(inputs.shared_timed(spark, base))


def branch_traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """The 168-cell traffic grid of every restaurant with timed lines (tickets are refs within the branch)."""
    return tr.traffic_grid(inputs.shared_timed(spark, base), by=("company_id", "restaurant_id"))


def heatmap_sales(spark: SparkSession, base: str) -> DataFrame:
    return tr.traffic_grid(inputs.timed(spark, base), metrics=("sales",))


def heatmap_orders(spark: SparkSession, base: str) -> DataFrame:
    return tr.traffic_grid(inputs.timed(spark, base), metrics=("orders",))


def heatmap_diners(spark: SparkSession, base: str) -> DataFrame:
    return tr.traffic_grid(inputs.timed(spark, base), metrics=("avg_diners",))


def heatmap_top_product(spark: SparkSession, base: str) -> DataFrame:
    return tr.traffic_grid(inputs.timed(spark, base), metrics=("top_product",))


def hourly_traffic_share(spark: SparkSession, base: str) -> DataFrame:
    return tr.hourly_traffic_share(inputs.timed(spark, base))


def weekday_volume(spark: SparkSession, base: str) -> DataFrame:
    return tr.weekday_volume(inputs.timed(spark, base))


def ticket_rollup(spark: SparkSession, base: str) -> DataFrame:
    return tr.ticket_rollup(inputs.timed(spark, base))


def traffic_kpis(spark: SparkSession, base: str) -> DataFrame:
    timed = inputs.shared_timed(spark, base)
    return tr.traffic_kpis(timed, tr.ticket_rollup(timed))


def hourly_ticket_profile(spark: SparkSession, base: str) -> DataFrame:
    return tr.hourly_ticket_profile(tr.ticket_rollup(inputs.timed(spark, base)))


def hourly_metric_profile(spark: SparkSession, base: str) -> DataFrame:
    grid = tr.traffic_grid(inputs.timed(spark, base), metrics=("sales", "orders", "avg_diners"))
    return tr.hourly_metric_profile(grid)


def heatmap_margins(spark: SparkSession, base: str) -> DataFrame:
    return tr.heatmap_margins(heatmap_sales(spark, base))


def heatmap_intensity(spark: SparkSession, base: str) -> DataFrame:
    return tr.heatmap_intensity(heatmap_sales(spark, base))


def traffic_kpis_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Traffic figures of every restaurant and, as scope 'total', of every tenant; tickets belong to their restaurant."""
    timed = inputs.shared_timed(spark, base)
    tickets = tr.ticket_rollup(timed, bk.BRANCH)
    branches = tr.traffic_kpis(timed, tickets, bk.BRANCH).withColumn("scope", F.col("restaurant_id").cast("string"))
    tenants = tr.traffic_kpis(timed, tickets).withColumn("scope", F.lit("total"))
    columns = ["company_id", "scope", "total_sales", "total_orders", "avg_ticket", "avg_diners", "peak_hour"]
    return branches.select(*columns).unionByName(tenants.select(*columns))


def hourly_ticket_profile_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Mean ticket and ticket count for each hour in which a restaurant's tickets open."""
    profile = tr.hourly_ticket_profile(tr.ticket_rollup(inputs.timed(spark, base), bk.BRANCH), bk.BRANCH)
    return profile.select("restaurant_id", "hour", "company_id", "avg_ticket", "orders", "r")


def write_traffic_report(spark: SparkSession, base: str, output: str) -> None:
    """Job: publish the grid, the tenant KPI table and the hourly ticket profile in the store at ``output``."""
    timed = inputs.shared_timed(spark, base)
    tickets = tr.ticket_rollup(timed)
    tables = {"traffic_grid": tr.traffic_grid(timed), "traffic_kpis": tr.traffic_kpis(timed, tickets)}
    Store(spark, output).publish(replaced={**tables, "hourly_ticket_profile": tr.hourly_ticket_profile(tickets)})


# Portfolio (mapped lines, all dates), per tenant and per restaurant.


def branch_kpis(spark: SparkSession, base: str) -> DataFrame:
    return pf.branch_kpis(inputs.mapped(spark, base))


def pareto_top(spark: SparkSession, base: str) -> DataFrame:
    return pf.pareto_top(pf.key_totals(inputs.mapped(spark, base)))


def anchor_products(spark: SparkSession, base: str) -> DataFrame:
    return pf.anchor_products(pf.key_totals(inputs.mapped(spark, base)))


def abc_revenue(spark: SparkSession, base: str) -> DataFrame:
    return pf.abc_classes(pf.key_totals(inputs.mapped(spark, base)), "revenue")


def abc_quantity(spark: SparkSession, base: str) -> DataFrame:
    return pf.abc_classes(pf.key_totals(inputs.mapped(spark, base)), "quantity")


def abc_shortlist(spark: SparkSession, base: str) -> DataFrame:
    return pf.abc_shortlist(abc_revenue(spark, base))


def pair_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Pairs per tenant and restaurant; the tickets' key sets are written once and read by every branch."""
    return pf.pair_counts(materialize(pf.branch_tickets(inputs.mapped(spark, base)), "ticket-keys"))


# Market basket (mapped lines with a non-blank ticket, all dates).


def _items(spark, base, by=bk.TENANT):
    """Basket items, written once: every basket report reads them from several branches."""
    return materialize(bk.basket_items(inputs.mapped(spark, base), by), "basket-items")


def product_basket_frequency(spark: SparkSession, base: str) -> DataFrame:
    return bk.product_basket_frequency(_items(spark, base))


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    return bk.basket_size_distribution(_items(spark, base))


def association_pairs(spark: SparkSession, base: str) -> DataFrame:
    return bk.association_pairs(_items(spark, base))


def basket_kpis(spark: SparkSession, base: str) -> DataFrame:
    items = _items(spark, base)
    return bk.basket_kpis(bk.basket_size_distribution(items), bk.association_pairs(items))


def cross_sell(spark: SparkSession, base: str) -> DataFrame:
    return bk.cross_sell(association_pairs(spark, base))


def top_pairings(spark: SparkSession, base: str) -> DataFrame:
    return bk.top_pairings(association_pairs(spark, base))


def branch_basket_report(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs bought together more than chance, computed for every restaurant on its own."""
    return bk.association_pairs(_items(spark, base, bk.BRANCH), by=bk.BRANCH)


def run_branch_basket_report(spark: SparkSession, base: str, output: str) -> None:
    """Job: publish the pairs, basket sizes, basket counts per product and total baskets of every restaurant."""
    items = _items(spark, base, bk.BRANCH)
    tables = {
        "branch_pairs": bk.association_pairs(items, by=bk.BRANCH),
        "branch_basket_sizes": bk.basket_size_distribution(items, bk.BRANCH),
        "branch_product_baskets": bk.product_basket_frequency(items, bk.BRANCH).drop("first_id"),
        "branch_baskets": bk.basket_counts(items, bk.BRANCH),
    }
    Store(spark, output).publish(replaced=tables)
