"""Whole report jobs: portfolio documents, JSON export, the nightly refresh and the offline
branch comparison.

Jobs that write many tables materialize their shared input once under the
cluster's checkpoint folder, so every report reads the same computed lines and
a lost executor never replays the ingestion shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.operators import basket as bk
from comanda.operators import ingest as ing
from comanda.operators import mix as mx
from comanda.operators import portfolio as pf
from comanda.operators import surveys as sv
from comanda.operators import traffic as tr
from comanda.plans import inputs
from comanda.session import checkpoint_root, materialize
from comanda.sources.tables import Tables
from comanda.store import Store

SCOPE = ["company_id", "scope"]
#: Product pairs on one page of a portfolio report.
PAGE_PAIRS = 1_000


def portfolio_sections(mapped: DataFrame) -> dict[str, DataFrame]:
    """The sections of the portfolio report, each keyed by ``(company_id, scope)``.

    The per-key totals feed five sections, so they are written once (they are
    small: one row per scope and product).
    """
    totals = materialize(pf.key_totals(mapped), "key-totals")
    abc_rev = pf.abc_classes(totals, "revenue")
    return {
        "kpis": pf.branch_kpis(mapped),
        "pareto": pf.pareto_top(totals),
        "anchors": pf.anchor_products(totals),
        "abc_revenue": abc_rev,
        "abc_quantity": pf.abc_classes(totals, "quantity"),
        "shortlist": pf.abc_shortlist(abc_rev),
        "pairs": pf.pair_counts(materialize(pf.branch_tickets(mapped), "ticket-keys")),
    }


def _nest(df: DataFrame, name: str, order: list, keys=SCOPE) -> DataFrame:
    """One row per scope with the section's rows as an array ordered by ``order``."""
    fields = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.struct(*fields).alias("row"))
    return df.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(ordered)), lambda x: x["row"]).alias(name)
    )


def portfolio_documents(sections: dict[str, DataFrame]) -> DataFrame:
    """The report of each ``(company_id, scope)`` as page 0, and its pairs on as many further pages as they need.

    Pairs grow with the square of the products sold, so no row and no task ever holds all of a scope's. A hash deals
    them to pages of about :data:`PAGE_PAIRS`; within a page the most frequent come first.
    """
    kpis = sections["kpis"].select(*SCOPE, F.struct("orders", "avg_ticket", "avg_diners").alias("kpis"))
    parts = [
        _nest(sections["pareto"], "pareto", ["rank"]),
        _nest(sections["anchors"], "anchors", ["rank"]),
        _nest(sections["abc_revenue"], "abc_revenue", ["rank"]),
        _nest(sections["abc_quantity"], "abc_quantity", ["rank"]),
        _nest(sections["shortlist"], "shortlist", ["abc", "position"]),
    ]
    doc = kpis.withColumn("page", F.lit(0))
    for p in parts:
        doc = doc.join(p, SCOPE, "left")
    pairs = materialize(sections["pairs"], "pairs")
    pages = pairs.groupBy(*SCOPE).agg(F.ceil(F.count("*") / PAGE_PAIRS).alias("_pages"))
    dealt = pairs.join(pages, SCOPE).withColumn("page", (F.pmod(F.xxhash64("p1", "p2"), "_pages") + 1).cast("int")).drop("_pages")
    return doc.unionByName(_nest(dealt.withColumn("_neg", -F.col("count")), "pairs", ["_neg", "p1", "p2"], [*SCOPE, "page"]), True)


def abc_report(spark: SparkSession, base: str) -> DataFrame:
    """The portfolio report of every tenant and restaurant as nested rows; see :func:`portfolio_documents`."""
    lines = materialize(inputs.mapped(spark, base).select(*pf.LINE_COLUMNS), "portfolio-lines")
    return portfolio_documents(portfolio_sections(lines))


def report_json_export(spark: SparkSession, base: str) -> DataFrame:
    """``(company_id, scope, page, json)``: every page of the portfolio reports as one JSON document."""
    doc = abc_report(spark, base)
    return doc.select(*SCOPE, "page", F.to_json(F.struct(*doc.columns)).alias("json"))


def write_report_json(spark: SparkSession, base: str, output: str) -> None:
    """Write the JSON documents as text files, one per line, partitioned by tenant, to the new folder ``output``."""
    documents = report_json_export(spark, base).select("company_id", "json")
    documents.write.mode("errorifexists").partitionBy("company_id").text(output)


def run_analytics_refresh(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Nightly job: recompute every traffic, mix, portfolio, basket and survey table in the store at ``output``.

    All tables become current together, so dashboards never mix two nights. Returns ``(table, path, rows)``.
    """
    t = Tables(spark, base)
    mapped = materialize(inputs.mapped(spark, base), "mapped")
    # Several tables are made from each of these, so each is computed once.
    timed = materialize(inputs.with_times(mapped).drop("date_open", "opened_at", "product_name", "category"), "timed")
    tickets = materialize(tr.ticket_rollup(timed), "tickets")
    mix = materialize(mx.product_mix(mapped), "product-mix")
    quadrants = materialize(mx.menu_quadrants(mix), "quadrants")
    items = materialize(bk.basket_items(mapped), "basket-items")
    pairs = materialize(bk.association_pairs(items), "association-pairs")
    sizes = materialize(bk.basket_size_distribution(items), "basket-sizes")
    scores = materialize(sv.response_scores(t.nps_responses, t.nps_questions, t.restaurants), "response-scores")
    grid = materialize(tr.traffic_grid(timed), "traffic-grid")
    tables = {
        "traffic_grid": grid,
        "branch_traffic_grid": tr.traffic_grid(timed, mx.BRANCH),
        "heatmap_margins": tr.heatmap_margins(grid),
        "heatmap_intensity": tr.heatmap_intensity(grid),
        "hourly_metric_profile": tr.hourly_metric_profile(grid),
        "traffic_kpis": tr.traffic_kpis(timed, tickets),
        "hourly_ticket_profile": tr.hourly_ticket_profile(tickets),
        "hourly_traffic_share": tr.hourly_traffic_share(timed),
        "weekday_volume": tr.weekday_volume(timed),
        "product_mix": mix.drop("first_id"),
        "category_mix": mx.category_mix(mapped),
        "menu_quadrants": quadrants.drop("first_id"),
        "quadrant_summary": mx.quadrant_summary(quadrants),
        "quadrant_category_revenue": mx.quadrant_category_revenue(quadrants),
        "product_ranking": mx.product_ranking(quadrants),
        "menu_engineering": mx.menu_quadrants(mx.product_mix(mapped, mx.BRANCH), mx.BRANCH).drop("first_id"),
        "product_basket_frequency": bk.product_basket_frequency(items),
        "basket_size_distribution": sizes,
        "association_pairs": pairs,
        "basket_kpis": bk.basket_kpis(sizes, pairs),
        "cross_sell": bk.cross_sell(pairs),
        "top_pairings": bk.top_pairings(pairs),
        "response_scores": scores,
        "nps_summary": sv.nps_summary(scores),
        "nps_report": sv.nps_by_scope(scores),
        "survey_answer_matrix": sv.answer_matrix(t.nps_responses, t.nps_questions, t.restaurants),
        **{f"portfolio_{k}": v for k, v in portfolio_sections(mapped).items()},
    }
    store = Store(spark, output)
    store.publish(replaced=tables)
    rows = [(name, store.paths(name)[0], store.read(name).count()) for name in tables]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def analytics_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the nightly refresh into a fresh folder under the checkpoint root; returns the manifest."""
    return run_analytics_refresh(spark, base, f"{checkpoint_root(spark)}/analytics-{uuid.uuid4().hex}")


# Offline branch comparison over unit-priced exports.


def branch_portfolio_sections(lines: DataFrame) -> dict[str, DataFrame]:
    """KPIs, Pareto top 6, anchors (top 3 by quantity) and rank-based classes for 'total' and each branch."""
    revenue = pf.unit_priced_scopes(lines)
    quantity = pf.unit_priced_quantities(lines)
    w_rev = Window.partitionBy("scope")
    rank_rev = F.row_number().over(w_rev.orderBy(F.col("revenue").desc(), "name"))
    rank_qty = F.row_number().over(w_rev.orderBy(F.col("quantity").desc(), "name"))
    return {
        "kpis": pf.unit_priced_kpis(lines),
        "pareto": revenue.withColumn("rank", rank_rev).where("rank <= 6"),
        "anchors": quantity.withColumn("rank", rank_qty).where("rank <= 3"),
        "portfolio": pf.rank_classes(revenue),
    }


def branch_portfolio_report(lines: DataFrame) -> DataFrame:
    """One nested row per scope ('total' and each branch) from unit-priced branch lines.

    Every section needs the cleaned lines, so they are written once.
    """
    s = branch_portfolio_sections(materialize(lines.drop("line_id"), "branch-lines"))
    keys = ["scope"]
    doc = s["kpis"].select("scope", F.struct("orders", "avg_ticket", "avg_diners").alias("kpis"))
    for name, order in (("pareto", ["rank"]), ("anchors", ["rank"]), ("portfolio", ["rank"])):
        doc = doc.join(_nest(s[name], name, order, keys), keys, "left")
    return doc


def abc_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank-position classes over the unit-priced cleaning of every raw till line."""
    lines = ing.unit_priced_lines(Tables(spark, base).pos_export_lines)
    return pf.rank_classes(pf.unit_priced_scopes(lines))
