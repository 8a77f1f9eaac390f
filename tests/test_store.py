"""Jobs that change stored tables: what they publish, and what happens when they are repeated or interrupted."""

import datetime as dt
from decimal import Decimal

import pytest
from compare import rows_of, write_tables
from pyspark.sql import functions as F

from comanda.operators.purge import tenant_purge
from comanda.plans import sales, supply_cycle
from comanda.streaming import ingest as streams

DAY = dt.date(2026, 3, 2)


def line(line_id, upload, ref, product="Soup", price="10", branch=1, hour=0):
    """A made-up till line; later hours are later uploads."""
    at = dt.datetime(2026, 1, 1, hour)
    return {"line_id": line_id, "upload_id": upload, "restaurant_id": branch, "source_file": "x.csv", "uploaded_at": at, "line_no": 1,
            "order_ref": ref, "product_name": product, "quantity": "1", "price_with_tax": price}


@pytest.fixture
def base(spark, tmp_path):
    return write_tables(spark, tmp_path / "base", restaurants=[{"id": k, "company_id": 9, "production_plant_id": 5} for k in (1, 2, 3)])


def stored(store, name="pos_sales"):
    return sorted(r.id for r in store.read(name).collect())


def test_an_upload_streamed_twice_counts_once(spark, base, tmp_path):
    upload = rows_of(spark, "pos_export_lines", [line(1, 1, "T1"), line(2, 1, "")])
    for delivery in ("a", "b"):
        upload.write.parquet(f"{tmp_path}/landing/{delivery}")
        streams.start_pos_ingest(spark, f"{tmp_path}/landing/*", base, f"{tmp_path}/sales", f"{tmp_path}/progress").awaitTermination()
    assert sorted(r.id for r in streams.current_sales(spark, f"{tmp_path}/sales").collect()) == [1, 2]


def test_a_day_of_orders_ends_in_the_ledger(spark, base, tmp_path):
    orders = [{"id": 1, "restaurant_id": 1, "order_date": DAY, "status": "Draft"}, {"id": 2, "restaurant_id": 2, "order_date": DAY, "status": "Closed"}]
    items = [{"id": 1, "order_id": 1, "product_id": 7, "current_inventory": Decimal(0), "required_quantity": Decimal(3)}]
    write_tables(spark, base, requisitions=orders, requisition_items=items)
    eta = spark.createDataFrame([(9, "eta_days", "2")], "company_id long, setting_key string, value string")
    wanted = "array<struct<product_id:bigint,current_inventory:decimal(10,2),required_quantity:decimal(10,2)>>"
    product = lambda k, n: [(k, Decimal(1), Decimal(n))]
    drafts = spark.createDataFrame(
        [(1, 1, DAY, 20, product(8, 4)), (2, 2, DAY, 20, product(8, 1)), (3, 3, DAY, 20, product(8, 6))],
        f"seq long, restaurant_id long, order_date date, user_id long, items {wanted}")
    submits = drafts.select("seq", "restaurant_id", "order_date", "user_id", F.lit("please").alias("restaurant_notes"))

    def shipments(requisitions, lines):
        moved = lines.groupBy("order_id").agg(F.collect_list(F.struct(F.col("id").alias("order_item_id"), F.lit(5).cast("decimal(10,2)").alias("shipped_quantity"))).alias("items"))
        sent = requisitions.where("status = 'Submitted'").select(F.col("id").alias("order_id"), F.col("restaurant_id").alias("seq"))
        plant = F.when(F.col("seq") == 1, 5).otherwise(6).cast("long").alias("plant_id")  # plant 6 serves none of them
        return sent.join(moved, "order_id").select("seq", "order_id", plant, F.lit(30).cast("long").alias("user_id"), F.lit("").alias("production_notes"), "items")

    def receipts(requisitions, lines):
        got = lines.where("shipped_quantity > 0").groupBy("order_id").agg(F.collect_list(F.struct(F.col("id").alias("order_item_id"), (F.col("shipped_quantity") - 1).alias("received_quantity"))).alias("items"))
        return got.select(F.col("order_id").alias("seq"), "order_id", F.lit(1).cast("long").alias("restaurant_id"), F.lit(20).cast("long").alias("user_id"), F.lit("").alias("receiving_notes"), "items")

    ledger = supply_cycle.Ledger(spark, base, f"{tmp_path}/ledger")

    def cycle(ship):
        return supply_cycle.run_cycle(ledger, "monday", eta, lambda r, i: drafts, lambda r, i: submits, ship, receipts)

    def lost(requisitions, lines):
        raise ConnectionError("made-up interruption")

    with pytest.raises(ConnectionError):
        cycle(lost)
    assert {r.id: r.status for r in ledger.requisitions.collect()} == {1: "Submitted", 2: "Closed", 3: "Submitted"}
    for _ in range(2):  # go on where it stopped, then once more, which changes nothing
        outcome = {(r.step, r.seq): (r.order_id, r.accepted, r.status) for r in cycle(shipments).collect()}
    assert outcome == {
        ("draft", 1): (1, True, "Draft"), ("draft", 2): (2, False, "Closed"), ("draft", 3): (3, True, "Draft"),
        ("submit", 1): (1, True, "Submitted"), ("submit", 2): (2, False, "Closed"), ("submit", 3): (3, True, "Submitted"),
        ("ship", 1): (1, True, "Shipped"), ("ship", 3): (3, False, "Submitted"), ("receive", 1): (1, True, "Closed"),
    }
    assert {(r.id, r.status, r.delivery_date, r.received_by_id) for r in ledger.requisitions.collect()} == {
        (1, "Closed", dt.date(2026, 3, 4), 20), (2, "Closed", None, None), (3, "Submitted", dt.date(2026, 3, 4), None)}
    assert {(r.order_id, r.product_id, r.required_quantity, r.shipped_quantity, r.received_quantity) for r in ledger.items.collect()} == {
        (1, 8, 4, 5, 4), (3, 8, 6, None, None)}
    assert {(r.step, r.seq, r.reason) for r in ledger.store.read("rejects").collect()} == {
        ("draft", 2, "order is Closed"), ("submit", 2, "wrong status"), ("ship", 3, "not the plant's restaurant")}
    log = ledger.store.read("audit_logs").collect()
    assert sorted((r.action, r.entity_id, r.user_id, r.details) for r in log) == [
        ("Receive Order", 1, 20, "Received order 1"), ("Save Draft", 1, 20, "Saved draft for 2026-03-02"), ("Save Draft", 3, 20, "Saved draft for 2026-03-02"),
        ("Send Order", 1, 20, "Sent order to production for 2026-03-02 with ETA 2026-03-04"),
        ("Send Order", 3, 20, "Sent order to production for 2026-03-02 with ETA 2026-03-04"), ("Ship Order", 1, 30, "Shipped order 1")]
    assert len({r.id for r in log}) == 6


def test_purge_leaves_no_reference_to_the_tenant(spark):
    rows = {
        "companies": [{"id": 1, "domain": "gone"}, {"id": 2, "domain": "stays"}],
        "production_plants": [{"id": 1, "company_id": 1}, {"id": 2, "company_id": 2}],
        "restaurants": [{"id": 1, "company_id": 1, "production_plant_id": 1}, {"id": 2, "company_id": 2, "production_plant_id": 1}, {"id": 3, "company_id": 2, "production_plant_id": 2}],
        "app_users": [{"id": 1, "company_id": 1}, {"id": 2, "company_id": 2, "restaurant_id": 1}, {"id": 3}],
        "products": [{"id": 1, "company_id": 1}, {"id": 2, "company_id": 2}],
        "requisitions": [{"id": 1, "restaurant_id": 1}, {"id": 2, "restaurant_id": 2, "submitted_by_id": 2, "shipped_by_id": 1}],
        "requisition_items": [{"id": 1, "order_id": 1, "product_id": 2}, {"id": 2, "order_id": 2, "product_id": 1}, {"id": 3, "order_id": 2, "product_id": 2}],
        "pos_export_lines": [{"line_id": 1, "restaurant_id": 1}, {"line_id": 2, "restaurant_id": 2, "uploaded_by": 1}],
        "audit_logs": [{"id": 1, "user_id": 1}, {"id": 2, "user_id": 2}, {"id": 3}],
    }
    left = tenant_purge({name: rows_of(spark, name, table) for name, table in rows.items()}, "gone")
    values = lambda name, *columns: sorted(tuple(r) for r in left[name].select(*columns).collect())
    assert {name: df.count() for name, df in left.items()} == {
        "companies": 1, "production_plants": 1, "restaurants": 2, "app_users": 2, "products": 1, "requisitions": 1, "requisition_items": 2,
        "pos_export_lines": 1, "audit_logs": 3}
    assert values("restaurants", "id", F.coalesce("production_plant_id", F.lit(0))) == [(2, 0), (3, 2)]
    assert values("app_users", "id", F.coalesce("restaurant_id", F.lit(0))) == [(2, 0), (3, 0)]
    assert values("requisitions", "id", "submitted_by_id", "shipped_by_id") == [(2, 2, None)]
    assert values("requisition_items", "id", F.coalesce("product_id", F.lit(0))) == [(2, 0), (3, 2)]
    assert values("pos_export_lines", "line_id", "uploaded_by") == [(2, None)]
    assert values("audit_logs", "id", F.coalesce("user_id", F.lit(0))) == [(1, 0), (2, 2), (3, 0)]
