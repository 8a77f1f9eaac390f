"""Invariants over the sf0.001 tables: shares, dense grids, roll-ups, tenant isolation, idempotent merges."""

import pytest
from pyspark.sql import functions as F

from comanda.operators import mapping as mp
from comanda.operators import mix as mx
from comanda.operators import portfolio as pf
from comanda.operators import traffic as tr
from comanda.plans import inputs, reports, sales


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def mapped(spark, base):
    return inputs.mapped(spark, base).cache()


def test_shares_sum_to_100(spark, base, mapped):
    share = tr.hourly_traffic_share(inputs.with_times(mapped)).groupBy("company_id").agg(F.sum("pct").alias("s"))
    assert all(abs(r.s - 100) < 1e-9 for r in share.collect())
    mix = mx.product_mix(mapped).groupBy("company_id").agg(F.sum("pct_revenue").alias("s"))
    assert all(abs(r.s - 100) < 1e-9 for r in mix.collect())


def test_grids_are_dense(spark, base, mapped):
    grid = tr.traffic_grid(inputs.with_times(mapped))
    counts = {r.company_id: r["count"] for r in grid.groupBy("company_id").count().collect()}
    assert counts and set(counts.values()) == {168}
    branch = tr.traffic_grid(inputs.with_times(mapped), by=("company_id", "restaurant_id"))
    assert {r["count"] for r in branch.groupBy("restaurant_id").count().collect()} == {168}


def test_branch_revenue_adds_up_to_the_tenant(spark, base, mapped):
    tenant = {r.company_id: r.revenue for r in mx.product_mix(mapped).groupBy("company_id")
              .agg(F.sum("revenue").alias("revenue")).collect()}
    branches = {r.company_id: r.revenue for r in mx.product_mix(mapped, mx.BRANCH).groupBy("company_id")
                .agg(F.sum("revenue").alias("revenue")).collect()}
    assert tenant == branches
    totals = pf.key_totals(mapped)
    by_scope = totals.groupBy("company_id", F.col("scope") == "total").agg(F.sum("revenue").alias("r")).collect()
    pairs = {}
    for r in by_scope:
        pairs.setdefault(r.company_id, set()).add(r.r)
    assert all(len(v) == 1 for v in pairs.values())


def test_one_tenant_never_changes_another(spark, base, mapped):
    tenants = [r.company_id for r in mapped.select("company_id").distinct().collect()]
    one = tenants[0]
    alone = mx.menu_quadrants(mx.product_mix(mapped.where(F.col("company_id") == one)))
    together = mx.menu_quadrants(mx.product_mix(mapped)).where(F.col("company_id") == one)
    assert sorted(alone.collect()) == sorted(together.collect())


def test_results_survive_repartition(spark, base, mapped):
    a = sorted(pf.abc_classes(pf.key_totals(mapped)).collect())
    b = sorted(pf.abc_classes(pf.key_totals(mapped.repartition(7, "id"))).collect())
    assert a == b


def test_mapping_upsert_is_idempotent(spark, base):
    from comanda.sources.tables import Tables

    mappings = Tables(spark, base).pos_product_mappings
    work = mp.mapping_worklist(sales.pos_ingest(spark, base), mappings).limit(20)
    changes = work.select(
        "company_id", "product_name", F.lit(None).cast("string").alias("alternative_name"),
        F.lit("Platos").alias("category_name"), F.lit(False).alias("is_ignored"),
        F.monotonically_increasing_id().alias("seq"),
    )
    once = mp.mapping_upsert(mappings, changes)
    twice = mp.mapping_upsert(once, changes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_heatmap_total_equals_timed_revenue(spark, base):
    grid = reports.heatmap_sales(spark, base).groupBy("company_id").agg(F.sum("sales").alias("s"))
    timed = inputs.timed(spark, base).groupBy("company_id").agg(F.sum("price_with_tax").alias("s"))
    assert sorted(grid.collect()) == sorted(timed.collect())
