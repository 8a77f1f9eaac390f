"""Every report with reference SQL agrees with DuckDB over the sf0.01 tables."""

import pytest

from compare import diff, duck_connection
from comanda.plans import jobs, operations, operations_sql, reports, reports_sql, sales, sales_sql, surveys, surveys_sql

CASES = {
    sales.pos_ingest: sales_sql.POS_INGEST,
    sales.pos_clean_lines: sales_sql.POS_CLEAN_LINES,
    sales.pos_normalize_amounts: sales_sql.POS_NORMALIZE_AMOUNTS,
    sales.pos_parse_times: sales_sql.POS_PARSE_TIMES,
    sales.pos_upload_summary: sales_sql.POS_UPLOAD_SUMMARY,
    sales.apply_product_mapping: sales_sql.APPLY_PRODUCT_MAPPING,
    sales.mapping_worklist: sales_sql.MAPPING_WORKLIST,
    sales.product_mix: sales_sql.PRODUCT_MIX,
    sales.category_mix: sales_sql.CATEGORY_MIX,
    sales.menu_quadrants: sales_sql.MENU_QUADRANTS,
    sales.quadrant_summary: sales_sql.QUADRANT_SUMMARY,
    sales.quadrant_category_revenue: sales_sql.QUADRANT_CATEGORY_REVENUE,
    sales.product_ranking: sales_sql.PRODUCT_RANKING,
    sales.menu_engineering_report: sales_sql.MENU_ENGINEERING_REPORT,
    sales.pos_clean_unit_priced: operations_sql.POS_CLEAN_UNIT_PRICED,
    reports.traffic_report: reports_sql.TRAFFIC_REPORT,
    reports.heatmap_sales: reports_sql.HEATMAP_SALES,
    reports.heatmap_orders: reports_sql.HEATMAP_ORDERS,
    reports.heatmap_diners: reports_sql.HEATMAP_DINERS,
    reports.heatmap_top_product: reports_sql.HEATMAP_TOP_PRODUCT,
    reports.hourly_traffic_share: reports_sql.HOURLY_TRAFFIC_SHARE,
    reports.weekday_volume: reports_sql.WEEKDAY_VOLUME,
    reports.ticket_rollup: reports_sql.TICKET_ROLLUP,
    reports.traffic_kpis: reports_sql.TRAFFIC_KPIS,
    reports.hourly_ticket_profile: reports_sql.HOURLY_TICKET_PROFILE,
    reports.hourly_metric_profile: reports_sql.HOURLY_METRIC_PROFILE,
    reports.heatmap_margins: reports_sql.HEATMAP_MARGINS,
    reports.heatmap_intensity: reports_sql.HEATMAP_INTENSITY,
    reports.branch_kpis: reports_sql.BRANCH_KPIS,
    reports.pareto_top: reports_sql.PARETO_TOP,
    reports.anchor_products: reports_sql.ANCHOR_PRODUCTS,
    reports.abc_revenue: reports_sql.ABC_REVENUE,
    reports.abc_quantity: reports_sql.ABC_QUANTITY,
    reports.abc_shortlist: reports_sql.ABC_SHORTLIST,
    reports.pair_cooccurrence: reports_sql.PAIR_COOCCURRENCE,
    reports.product_basket_frequency: reports_sql.PRODUCT_BASKET_FREQUENCY,
    reports.basket_size_distribution: reports_sql.BASKET_SIZE_DISTRIBUTION,
    reports.association_pairs: reports_sql.ASSOCIATION_PAIRS,
    reports.basket_kpis: reports_sql.BASKET_KPIS,
    reports.cross_sell: reports_sql.CROSS_SELL,
    reports.top_pairings: reports_sql.TOP_PAIRINGS,
    surveys.survey_ingest: surveys_sql.SURVEY_INGEST,
    surveys.response_scores: surveys_sql.RESPONSE_SCORES,
    surveys.nps_summary: surveys_sql.NPS_SUMMARY,
    surveys.nps_report: surveys_sql.NPS_REPORT,
    operations.requisition_summary: operations_sql.REQUISITION_SUMMARY,
    operations.order_sheet: operations_sql.ORDER_SHEET,
    operations.pending_requirements: operations_sql.PENDING_REQUIREMENTS,
    operations.requisition_history: operations_sql.REQUISITION_HISTORY,
    operations.shipments_to_receive: operations_sql.SHIPMENTS_TO_RECEIVE,
    operations.draft_lines_clean: operations_sql.DRAFT_LINES_CLEAN,
    operations.plant_restaurant_counts: operations_sql.PLANT_RESTAURANT_COUNTS,
    operations.restaurant_directory: operations_sql.RESTAURANT_DIRECTORY,
    operations.empty_drafts: operations_sql.EMPTY_DRAFTS,
    operations.company_overview: operations_sql.COMPANY_OVERVIEW,
    operations.org_directory: operations_sql.ORG_DIRECTORY,
    operations.scope_rows: operations_sql.SCOPE_ROWS,
    operations.master_data_violations: operations_sql.MASTER_DATA_VIOLATIONS,
    operations.active_catalog: operations_sql.ACTIVE_CATALOG,
    operations.audit_append: operations_sql.AUDIT_APPEND,
    operations.audit_recent: operations_sql.AUDIT_RECENT,
    jobs.abc_by_rank: operations_sql.ABC_BY_RANK,
}


@pytest.fixture(scope="module")
def tables(data_dir):
    base = f"{data_dir}/sf0.01"
    return base, duck_connection(base)


@pytest.mark.parametrize("query", list(CASES), ids=lambda f: f.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    base, con = tables
    assert diff(query(spark, base).toPandas(), con.sql(CASES[query]).df()) == []


ODD_CASES = [sales.pos_ingest, sales.pos_upload_summary, sales.pos_parse_times, sales.mapping_worklist,
             sales.product_mix, reports.traffic_report, reports.abc_revenue, reports.association_pairs,
             surveys.response_scores, surveys.nps_report, operations.audit_append, operations.order_sheet]


@pytest.fixture(scope="module")
def odd_tables(data_dir):
    base = f"{data_dir}/odd"
    return base, duck_connection(base)


@pytest.mark.parametrize("query", ODD_CASES, ids=lambda f: f.__name__)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_tables, query):
    base, con = odd_tables
    assert diff(query(spark, base).toPandas(), con.sql(CASES[query]).df()) == []
