"""Physical plans: no Python in the hot path, pushed filters, pruned columns, no single-partition windows."""

import pytest

from comanda.plans import reports, sales, surveys
from comanda.sources.tables import table_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [sales.pos_ingest, sales.menu_quadrants, reports.traffic_report, reports.abc_revenue, reports.association_pairs,
     reports.pair_cooccurrence, surveys.survey_answer_matrix, surveys.nps_report],
    ids=lambda f: f.__name__,
)
def test_no_python_udfs_and_no_single_partition(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_scan_filters_are_pushed_and_columns_pruned(spark, data_dir):
    df = table_scan(spark, f"{data_dir}/sf0.001", "pos_product_mappings", company_id=2).select("product_name")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(company_id), EqualTo(company_id,2)]" in plan
    assert "ReadSchema: struct<company_id:bigint,product_name:string>" in plan


def test_sales_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(reports.weekday_volume(spark, f"{data_dir}/sf0.001"))
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]
