"""Job entry points over the stored tables: what they publish, and reruns."""

import tempfile

from comanda.plans import jobs, reports, sales, surveys


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_nightly_tables_equal_the_reports(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    written = jobs.run_analytics_refresh(spark, base, f"{_scratch()}/nightly").collect()
    rows = {r.table: r.rows for r in written}
    expected = {
        "traffic_grid": reports.traffic_report, "branch_traffic_grid": reports.branch_traffic_report, "heatmap_margins": reports.heatmap_margins,
        "heatmap_intensity": reports.heatmap_intensity, "hourly_metric_profile": reports.hourly_metric_profile, "menu_quadrants": sales.menu_quadrants,
        "quadrant_category_revenue": sales.quadrant_category_revenue, "association_pairs": reports.association_pairs,
        "response_scores": surveys.response_scores, "nps_summary": surveys.nps_summary, "nps_report": surveys.nps_report,
        "portfolio_pairs": reports.pair_cooccurrence,
    }
    for name, report in expected.items():
        wanted = report(spark, base)
        table = spark.read.parquet(next(r.path for r in written if r.table == name))
        assert rows[name] == wanted.count() > 0, name
        if name in ("heatmap_intensity", "quadrant_category_revenue", "nps_summary", "portfolio_pairs"):
            assert table.select(*wanted.columns).exceptAll(wanted).isEmpty(), name


def test_long_lists_of_pairs_are_split_into_pages(spark, data_dir, monkeypatch):
    monkeypatch.setattr(jobs, "PAGE_PAIRS", 20)
    base = f"{data_dir}/sf0.001"
    report = jobs.abc_report(spark, base).select("company_id", "scope", "page", "kpis", "pairs").collect()
    pairs = [(r.company_id, r.scope, p.p1, p.p2, p["count"]) for r in report for p in r.pairs or []]
    assert sorted(map(str, pairs)) == sorted(str(tuple(r)) for r in reports.pair_cooccurrence(spark, base).select("company_id", "scope", "p1", "p2", "count").collect())
    assert max(len(r.pairs or []) for r in report) < 60 and max(r.page for r in report) > 5
    assert all((r.page == 0) == (r.kpis is not None) == (r.pairs is None) for r in report)


def test_audit_append_adds_nothing_on_rerun(spark, data_dir):
    from comanda.plans import operations

    base = f"{data_dir}/sf0.001"
    log = f"{_scratch()}/audit_logs"
    first = operations.run_audit_append(spark, base, log)
    second = operations.run_audit_append(spark, base, log)
    assert first == operations.audit_append(spark, base).count()
    assert second == 0
    assert spark.read.parquet(log).count() == first


def test_ledger_jobs_write_snapshots_rejects_and_audit(spark, data_dir):
    from pyspark.sql import functions as F

    from comanda.operators import settings as st
    from comanda.plans import supply_cycle
    from comanda.sources.tables import Tables

    base = f"{data_dir}/sf0.01"
    t = Tables(spark, base)
    root = _scratch()
    submits = t.requisitions.select(
        F.col("id").alias("seq"), "restaurant_id", "order_date", F.lit(7).cast("long").alias("user_id"),
        F.lit("sent").alias("restaurant_notes"),
    )
    eta = st.resolve_settings(t.companies, spark.createDataFrame([], "company_id bigint, setting_key string, "
                                                                     "setting_value string"))
    ledger = supply_cycle.Ledger(spark, base, f"{root}/ledger")
    results = ledger.submit("first", lambda requisitions, items: submits, eta)
    accepted = results.where("accepted").count()
    assert ledger.store.read("audit_logs").count() == accepted > 0
    assert ledger.store.read("rejects").count() == results.count() - accepted
    assert ledger.requisitions.count() == t.requisitions.count()
    assert ledger.requisitions.where("status = 'Draft'").count() == t.requisitions.where("status = 'Draft'").count() - accepted


def test_branch_comparison_reads_the_exports_once(spark, tmp_path):
    from comanda.operators.ingest import unit_priced_lines
    from comanda.plans.jobs import branch_portfolio_report

    (tmp_path / "lines.csv").write_text("1,7,A,pan,2,1,10\n2,7,A,té,1,1,5\n")
    schema = "line_id long, branch long, order_ref string, product_name string, quantity string, diners string, price_with_tax string"
    report = branch_portfolio_report(unit_priced_lines(spark.read.schema(schema).csv(str(tmp_path)), "branch"))
    assert sorted((r.scope, r.kpis.orders, r.kpis.avg_ticket, r.pareto[0].name) for r in report.collect()) == [
        ("7", 1, 25.0, "Pan"), ("total", 1, 25.0, "Pan")]
    assert " csv" not in report._jdf.queryExecution().optimizedPlan().toString()
