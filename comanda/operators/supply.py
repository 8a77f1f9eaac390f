"""The restaurant-to-plant requisition ledger: views, delivery dates and bulk transitions.

A requisition (order) moves Draft -> Submitted -> Shipped -> Closed. The
transitions are bulk functions from a ledger snapshot and a table of commands
to a new snapshot plus a table of rejected commands with a reason. An order is
looked up by ``(restaurant_id, order_date)``; when several match, the one with
the smallest id. Within one batch the first valid command per order wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.ids import dense_ids, max_id
from comanda.functions.joins import bounded
from comanda.functions.times import add_business_days

DRAFT, SUBMITTED, SHIPPED, CLOSED = "Draft", "Submitted", "Shipped", "Closed"


def _usernames(users: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return bounded(users.select(F.col("id").alias(id_col), F.col("username").alias(name_col)))


def requisition_summary(requisitions: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """One row per order with its item count, actors and notes; newest first."""
    counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("total_items"))
    out = (
        requisitions.withColumnRenamed("id", "order_id")
        .join(counts, "order_id", "left")
        .join(_usernames(users, "submitted_by_id", "submitted_by"), "submitted_by_id", "left")
        .join(_usernames(users, "shipped_by_id", "shipped_by"), "shipped_by_id", "left")
        .join(_usernames(users, "received_by_id", "received_by"), "received_by_id", "left")
    )
    return out.select(
        "order_id", "restaurant_id", "order_date", "status",
        F.coalesce("total_items", F.lit(0)).cast("long").alias("total_items"),
        "delivery_date", "submitted_by", "shipped_by", "received_by", "restaurant_notes",
    ).orderBy(F.col("order_date").desc(), F.col("order_id").desc())


def _item_list(rows: DataFrame, key: str, fields: list) -> DataFrame:
    """Nest items per ``key`` as an array ordered by item id (orders without items get [])."""
    item = F.when(F.col("item_id").isNotNull(), F.struct(*fields))
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("items"))


def pending_requirements(
    requisitions: DataFrame, items: DataFrame, restaurants: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Per plant: its restaurants' Submitted orders with the items whose requirement is > 0."""
    rest = restaurants.where(F.col("production_plant_id").isNotNull()).select(
        F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("production_plant_id").alias("plant_id"),
    )
    orders = requisitions.where(F.col("status") == SUBMITTED).join(bounded(rest), "restaurant_id")
    prod = products.select(
        F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name"), "unit_measure"
    )
    needed = (
        items.where(F.col("required_quantity") > 0)
        .join(bounded(prod), "product_id", "left")
        .select(
            "order_id", F.col("id").alias("item_id"), "sku", "product_name", "unit_measure",
            "required_quantity", "current_inventory",
        )
    )
    nested = _item_list(
        needed, "order_id",
        ["item_id", "sku", "product_name", "unit_measure", "required_quantity", "current_inventory"],
    )
    return (
        orders.join(nested, F.col("id") == F.col("order_id"))
        .join(_usernames(users, "submitted_by_id", "submitted_by"), "submitted_by_id", "left")
        .select(
            "plant_id", "order_id", "restaurant_id", "restaurant_name", "order_date", "restaurant_notes",
            "submitted_by", "items",
        )
    )


def shipments_to_receive(
    requisitions: DataFrame, items: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Shipped orders with all their items and shipped quantities (NULL as 0)."""
    shipped = requisitions.where(F.col("status") == SHIPPED)
    prod = products.select(F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name"))
    rows = (
        shipped.select(F.col("id").alias("order_id"))
        .join(items.withColumnRenamed("id", "item_id"), "order_id", "left")
        .join(bounded(prod), "product_id", "left")
        .withColumn("shipped_quantity", F.coalesce("shipped_quantity", F.lit(0).cast("decimal(10,2)")))
    )
    nested = _item_list(rows, "order_id", ["item_id", "product_id", "sku", "product_name", "shipped_quantity"])
    return (
        shipped.withColumnRenamed("id", "order_id")
        .join(nested, "order_id")
        .join(_usernames(users, "shipped_by_id", "shipped_by"), "shipped_by_id", "left")
        .select("order_id", "restaurant_id", "order_date", "production_notes", "shipped_by", "items")
    )


def requisition_history(
    requisitions: DataFrame,
    items: DataFrame,
    restaurants: DataFrame,
    companies: DataFrame,
    users: DataFrame,
    products: DataFrame,
    company_id: int | None = None,
    restaurant_id: int | None = None,
    plant_id: int | None = None,
    order_date=None,
    hide_drafts: bool = False,
) -> DataFrame:
    """Orders with restaurant, tenant, actor names and nested items; newest first.

    The optional filters give the role views: a tenant's orders
    (``company_id``), a branch's (``restaurant_id``), a plant's restaurants
    (``plant_id``, usually with ``hide_drafts``) or everything. A missing
    restaurant shows as 'Unknown'; NULL shipped and received quantities are 0;
    orders without items keep an empty list.
    """
    rest = restaurants.select(
        F.col("id").alias("restaurant_id"), F.col("name").alias("_rname"), F.col("company_id").alias("company_id"),
        F.col("production_plant_id").alias("_plant"),
    )
    orders = requisitions.join(bounded(rest), "restaurant_id", "left")
    if company_id is not None:
        orders = orders.where(F.col("company_id") == company_id)
    if restaurant_id is not None:
        orders = orders.where(F.col("restaurant_id") == restaurant_id)
    if plant_id is not None:
        orders = orders.where(F.col("_plant") == plant_id)
    if order_date is not None:
        orders = orders.where(F.col("order_date") == F.lit(order_date).cast("date"))
    if hide_drafts:
        orders = orders.where(F.col("status") != DRAFT)
    zero = F.lit(0).cast("decimal(10,2)")
    prod = products.select(
        F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name"), "unit_measure"
    )
    rows = (
        items.withColumnRenamed("id", "item_id")
        .join(bounded(prod), "product_id", "left")
        .withColumns({
            "shipped_quantity": F.coalesce("shipped_quantity", zero),
            "received_quantity": F.coalesce("received_quantity", zero),
        })
    )
    nested = _item_list(rows, "order_id", [
        "item_id", "product_id", "sku", "product_name", "unit_measure", "current_inventory",
        "required_quantity", "shipped_quantity", "received_quantity",
    ])
    comp = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    empty = F.array().cast(nested.schema["items"].dataType)
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(nested, "order_id", "left")
        .join(bounded(comp), "company_id", "left")
        .join(_usernames(users, "submitted_by_id", "submitted_by"), "submitted_by_id", "left")
        .join(_usernames(users, "shipped_by_id", "shipped_by"), "shipped_by_id", "left")
        .join(_usernames(users, "received_by_id", "received_by"), "received_by_id", "left")
        .select(
            "order_id", "order_date", "delivery_date", "status", "restaurant_id",
            F.coalesce("_rname", F.lit("Unknown")).alias("restaurant_name"), "company_id", "company_name",
            "submitted_by", "shipped_by", "received_by", "restaurant_notes", "production_notes", "receiving_notes",
            F.coalesce("items", empty).alias("items"),
        )
        .orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    )


def lookup_orders(requisitions: DataFrame) -> DataFrame:
    """The order found for each ``(restaurant_id, order_date)``: the smallest id."""
    return requisitions.groupBy("restaurant_id", "order_date").agg(
        F.min_by(F.struct(*[c for c in requisitions.columns]), "id").alias("o")
    ).select("o.*")


def _overlaid(orders: DataFrame, items: DataFrame, restaurants: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """The active catalog of each order's tenant, with what the order says about every product.

    ``orders`` has ``restaurant_id``, ``order_date``, ``order_id`` (NULL where there is none yet), ``status`` and
    ``delivery_date``. Of an order's items for one product the latest counts.
    """
    rest = restaurants.select(F.col("id").alias("restaurant_id"), "company_id")
    active = products.where(F.col("is_active")).select(
        "company_id", F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name"), "group_id"
    )
    last_item = items.groupBy("order_id", "product_id").agg(
        F.max_by(F.struct("current_inventory", "required_quantity", "edited_by_id"), "id").alias("i")
    )
    return (
        orders.join(bounded(rest), "restaurant_id")
        .join(bounded(active), "company_id")
        .join(last_item, ["order_id", "product_id"], "left")
        .join(_usernames(users, "_editor", "edited_by"), F.col("i.edited_by_id") == F.col("_editor"), "left")
        .select(
            "restaurant_id", "order_date", "product_id", "sku", "product_name", "group_id",
            F.col("i.current_inventory").alias("current_inventory"),
            F.col("i.required_quantity").alias("required_quantity"),
            "edited_by", "status", "delivery_date",
        )
    )


def _sheet_orders(requisitions: DataFrame) -> DataFrame:
    return lookup_orders(requisitions).select("restaurant_id", "order_date", F.col("id").alias("order_id"), "status", "delivery_date")


def order_sheet(
    requisitions: DataFrame,
    items: DataFrame,
    restaurants: DataFrame,
    users: DataFrame,
    products: DataFrame,
    group_id: int | None = None,
    required_only: bool = False,
) -> DataFrame:
    """For each ordered restaurant-day, the tenant's active catalog overlaid with that day's order.

    ``group_id`` narrows the sheet to one product group; ``required_only`` keeps
    the lines with a positive requirement, as the sheet's filter does.
    """
    if group_id is not None:
        products = products.where(F.col("group_id") == group_id)
    out = _overlaid(_sheet_orders(requisitions), items, restaurants, users, products)
    return out.where(F.col("required_quantity") > 0) if required_only else out


def order_sheet_for_day(
    requisitions: DataFrame, items: DataFrame, restaurants: DataFrame, users: DataFrame, products: DataFrame, day: dt.date
) -> DataFrame:
    """The ordering sheet of every restaurant for one day, also where no order exists yet (status 'None')."""
    on_day = requisitions.where(F.col("order_date") == F.lit(day))
    found = _sheet_orders(on_day).drop("order_date")
    orders = restaurants.select(F.col("id").alias("restaurant_id"), F.lit(day).alias("order_date")).join(found, "restaurant_id", "left")
    orders = orders.withColumn("status", F.when(F.col("order_id").isNull(), "None").otherwise(F.col("status")))
    ordered = items.join(on_day.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    sheet = _overlaid(orders, ordered, restaurants, users, products)
    return sheet.withColumn("editable", F.col("status").isin(DRAFT, "None")).select(
        "restaurant_id", "product_id", "order_date", "sku", "product_name", "group_id", "current_inventory", "required_quantity",
        "edited_by", "status", "editable", "delivery_date",
    )


def draft_lines(requisitions: DataFrame, items: DataFrame) -> DataFrame:
    """Items of Draft orders prepared for sending: NULL numbers as 0, required > 0 kept,
    zero stock flagged per line and per order."""
    drafts = requisitions.where(F.col("status") == DRAFT).select(F.col("id").alias("order_id"))
    zero = F.lit(0).cast("decimal(10,2)")
    lines = (
        items.join(drafts, "order_id", "left_semi")
        .select(
            F.col("id").alias("item_id"), "order_id", "product_id",
            F.coalesce("current_inventory", zero).alias("current_inventory"),
            F.coalesce("required_quantity", zero).alias("required_quantity"),
        )
        .where(F.col("required_quantity") > 0)
        .withColumn("zero_stock", F.col("current_inventory") == 0)
    )
    return lines.withColumn("any_zero_stock", F.max("zero_stock").over(Window.partitionBy("order_id")))


def empty_drafts(requisitions: DataFrame, items: DataFrame) -> DataFrame:
    """Draft orders with no line left to send: rejected with a reason."""
    kept = draft_lines(requisitions, items).select("order_id")
    return (
        requisitions.where(F.col("status") == DRAFT)
        .select(F.col("id").alias("order_id"), "restaurant_id", "order_date")
        .join(kept, "order_id", "left_anti")
        .withColumn("reason", F.lit("no line with a positive requirement"))
    )


def delivery_eta(requisitions: DataFrame, restaurants: DataFrame, settings: DataFrame) -> DataFrame:
    """Delivery date of every order: its tenant's ``eta_days`` Monday-Friday days after the order date.

    ``settings`` is the resolved table (``company_id, setting_key, value``).
    """
    eta = settings.where(F.col("setting_key") == "eta_days").select(
        "company_id", F.col("value").try_cast("int").alias("eta_days")
    )
    rest = restaurants.select(F.col("id").alias("restaurant_id"), "company_id")
    return (
        requisitions.join(bounded(rest), "restaurant_id", "left")
        .join(bounded(eta), "company_id", "left")
        .select(
            F.col("id").alias("order_id"), "order_date", "eta_days",
            add_business_days(F.col("order_date"), F.col("eta_days")).alias("delivery_date"),
        )
    )


# Bulk transitions.


def _first_valid(commands: DataFrame, valid) -> DataFrame:
    """Mark each command accepted when ``valid`` holds and no earlier valid command targets its order."""
    flagged = commands.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    first = F.row_number().over(Window.partitionBy("order_id", "_valid").orderBy("seq"))
    return flagged.withColumn("accepted", F.col("_valid") & (first == 1))


def _reason(unknown, wrong_status, other=None, other_text=""):
    r = F.when(unknown, F.lit("unknown order")).when(wrong_status, F.lit("wrong status"))
    if other is not None:
        r = r.when(other, F.lit(other_text))
    return r.otherwise(F.lit("already handled in this batch"))


def _apply_header(requisitions: DataFrame, accepted: DataFrame, updates: dict) -> DataFrame:
    """New requisitions snapshot: accepted orders get ``updates`` (column -> expression over ``c.*``)."""
    acc = accepted.select(F.col("order_id").alias("_oid"), *[F.col(c).alias(f"_c_{c}") for c in accepted.columns
                                                             if c != "order_id"])
    joined = requisitions.join(acc, F.col("id") == F.col("_oid"), "left")
    hit = F.col("_oid").isNotNull()
    cols = []
    for c in requisitions.columns:
        if c in updates:
            cols.append(F.when(hit, updates[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _status_after(commands: DataFrame, new_requisitions: DataFrame) -> DataFrame:
    st = new_requisitions.select(F.col("id").alias("order_id"), F.col("status").alias("_after"))
    return commands.join(st, "order_id", "left").select(
        "seq", "order_id", "accepted", F.col("_after").alias("status")
    )


def requisitions_submit(
    requisitions: DataFrame, commands: DataFrame, eta: DataFrame, restaurants: DataFrame, at=None
):
    """Draft -> Submitted. ``commands``: seq, restaurant_id, order_date, user_id, restaurant_notes.

    Returns ``(results, new_requisitions, rejects)``; ``eta`` is the resolved
    settings table used for the delivery date.
    """
    orders = lookup_orders(requisitions).select("restaurant_id", "order_date", F.col("id").alias("order_id"),
                                                F.col("status").alias("_status"))
    cmd = commands.join(orders, ["restaurant_id", "order_date"], "left")
    judged = _first_valid(cmd, F.col("_status") == DRAFT)
    due = delivery_eta(requisitions, restaurants, eta).select("order_id", F.col("delivery_date").alias("_due"))
    accepted = judged.where("accepted").join(due, "order_id", "left").select(
        "order_id", "user_id", "restaurant_notes", "_due"
    )
    now = F.current_timestamp().cast("timestamp_ntz") if at is None else F.lit(at).cast("timestamp_ntz")
    new = _apply_header(
        requisitions, accepted,
        {
            "status": F.lit(SUBMITTED),
            "delivery_date": F.col("_c__due"),
            "submitted_by_id": F.col("_c_user_id"),
            "restaurant_notes": F.col("_c_restaurant_notes"),
            "updated_at": now,
        },
    )
    rejects = judged.where(~F.col("accepted")).select(
        "seq", "order_id", "restaurant_id", "order_date",
        _reason(F.col("order_id").isNull(), F.col("_status") != DRAFT).alias("reason"),
    )
    return _status_after(judged, new), new, rejects


def _apply_item_quantities(items: DataFrame, accepted: DataFrame, column: str) -> DataFrame:
    """Set ``column`` for the items the accepted commands mention (last repeat wins; unknown ids ignored)."""
    mentioned = accepted.select("order_id", F.posexplode("items").alias("_pos", "it")).select(
        "order_id", F.col("it.order_item_id").alias("_item"), F.col("_pos"), F.col(f"it.{column}").alias("_q")
    )
    last = mentioned.groupBy("order_id", "_item").agg(F.max_by("_q", "_pos").alias("_q"))
    joined = items.join(
        last, (items["id"] == last["_item"]) & (items["order_id"] == last["order_id"]), "left"
    ).drop(last["order_id"])
    return joined.select(
        *[F.when(F.col("_item").isNotNull(), F.col("_q")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
          for c in items.columns]
    )


def requisitions_ship(
    requisitions: DataFrame, items: DataFrame, restaurants: DataFrame, commands: DataFrame, at=None
):
    """Submitted -> Shipped for the acting plant's own restaurants.

    ``commands``: seq, order_id, plant_id, user_id, production_notes,
    items array<struct<order_item_id, shipped_quantity>>. Returns
    ``(results, new_requisitions, new_items, rejects)``.
    """
    rest = restaurants.select(F.col("id").alias("_rid"), F.col("production_plant_id").alias("_plant"))
    orders = requisitions.select(F.col("id").alias("order_id"), F.col("status").alias("_status"),
                                 F.col("restaurant_id").alias("_rid")).join(bounded(rest), "_rid", "left")
    cmd = commands.join(orders, "order_id", "left")
    own = F.col("_plant").isNotNull() & (F.col("_plant") == F.col("plant_id"))
    judged = _first_valid(cmd, (F.col("_status") == SUBMITTED) & own)
    accepted = judged.where("accepted").select("order_id", "user_id", "production_notes", "items")
    now = F.current_timestamp().cast("timestamp_ntz") if at is None else F.lit(at).cast("timestamp_ntz")
    new = _apply_header(
        requisitions, accepted.drop("items"),
        {"status": F.lit(SHIPPED), "shipped_by_id": F.col("_c_user_id"),
         "production_notes": F.col("_c_production_notes"), "updated_at": now},
    )
    new_items = _apply_item_quantities(items, accepted, "shipped_quantity")
    rejects = judged.where(~F.col("accepted")).select(
        "seq", "order_id", "plant_id",
        _reason(F.col("_status").isNull(), F.col("_status") != SUBMITTED, ~own, "not the plant's restaurant").alias(
            "reason"),
    )
    return _status_after(judged, new), new, new_items, rejects


def requisitions_receive(requisitions: DataFrame, items: DataFrame, commands: DataFrame, at=None):
    """Shipped -> Closed for the acting restaurant's own orders.

    ``commands``: seq, order_id, restaurant_id, user_id, receiving_notes,
    items array<struct<order_item_id, received_quantity>>. Returns
    ``(results, new_requisitions, new_items, rejects)``.
    """
    orders = requisitions.select(F.col("id").alias("order_id"), F.col("status").alias("_status"),
                                 F.col("restaurant_id").alias("_rid"))
    cmd = commands.join(orders, "order_id", "left")
    own = F.col("_rid") == F.col("restaurant_id")
    judged = _first_valid(cmd, (F.col("_status") == SHIPPED) & own)
    accepted = judged.where("accepted").select("order_id", "user_id", "receiving_notes", "items")
    now = F.current_timestamp().cast("timestamp_ntz") if at is None else F.lit(at).cast("timestamp_ntz")
    new = _apply_header(
        requisitions, accepted.drop("items"),
        {"status": F.lit(CLOSED), "received_by_id": F.col("_c_user_id"),
         "receiving_notes": F.col("_c_receiving_notes"), "updated_at": now},
    )
    new_items = _apply_item_quantities(items, accepted, "received_quantity")
    rejects = judged.where(~F.col("accepted")).select(
        "seq", "order_id", "restaurant_id",
        _reason(F.col("_status").isNull(), F.col("_status") != SHIPPED, ~own, "not the restaurant's order").alias(
            "reason"),
    )
    return _status_after(judged, new), new, new_items, rejects


def draft_replace(requisitions: DataFrame, items: DataFrame, drafts: DataFrame, at=None):
    """Save drafts: create the restaurant-day order as Draft, or replace all items of an existing Draft.

    ``drafts``: seq, restaurant_id, order_date, user_id,
    items array<struct<product_id, current_inventory, required_quantity>>.
    The last draft per restaurant-day wins; orders past Draft are rejected.
    Returns ``(outcomes, new_requisitions, new_items, rejects)``.
    """
    w = Window.partitionBy("restaurant_id", "order_date").orderBy(F.col("seq").desc())
    last = drafts.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
    orders = lookup_orders(requisitions).select(
        "restaurant_id", "order_date", F.col("id").alias("order_id"), F.col("status").alias("_status")
    )
    judged = last.join(orders, ["restaurant_id", "order_date"], "left").withColumn(
        "outcome",
        F.when(F.col("order_id").isNull(), F.lit("created"))
        .when(F.col("_status") == DRAFT, F.lit("replaced"))
        .otherwise(F.lit("rejected")),
    )
    now = F.current_timestamp().cast("timestamp_ntz") if at is None else F.lit(at).cast("timestamp_ntz")
    created = dense_ids(
        judged.where(F.col("outcome") == "created"), "restaurant_id", ["order_date"],
        max_id(requisitions), name="new_id",
    )
    new_headers = created.select(
        F.col("new_id").alias("id"), "restaurant_id", "order_date",
        F.lit(None).cast("date").alias("delivery_date"), F.lit(DRAFT).alias("status"),
        *[F.lit(None).cast("string").alias(c) for c in ("restaurant_notes", "production_notes", "receiving_notes")],
        now.alias("created_at"), now.alias("updated_at"),
        *[F.lit(None).cast("long").alias(c) for c in ("submitted_by_id", "shipped_by_id", "received_by_id")],
    )
    new_requisitions = requisitions.unionByName(new_headers)
    saved = judged.where(F.col("outcome") == "replaced").select("restaurant_id", "order_id", "user_id", "items").unionByName(
        created.select("restaurant_id", F.col("new_id").alias("order_id"), "user_id", "items")
    )
    lines = saved.select("restaurant_id", "order_id", "user_id", F.posexplode("items").alias("_pos", "it"))
    lines = dense_ids(lines, "restaurant_id", ["order_id", "_pos"], max_id(items), name="id")
    new_lines = lines.select(
        "id", "order_id", F.col("it.product_id").alias("product_id"),
        F.col("it.current_inventory").cast("decimal(10,2)").alias("current_inventory"),
        F.col("it.required_quantity").cast("decimal(10,2)").alias("required_quantity"),
        F.lit(None).cast("decimal(10,2)").alias("shipped_quantity"),
        F.lit(None).cast("decimal(10,2)").alias("received_quantity"),
        F.col("user_id").alias("edited_by_id"),
    )
    replaced = judged.where(F.col("outcome") == "replaced").select("order_id")
    new_items = items.join(replaced, "order_id", "left_anti").select(*items.columns).unionByName(new_lines)
    outcomes = judged.select(
        "restaurant_id", "order_date", "outcome", F.size("items").cast("int").alias("item_count")
    )
    rejects = judged.where(F.col("outcome") == "rejected").select(
        "seq", "restaurant_id", "order_date", "order_id",
        F.concat(F.lit("order is "), F.col("_status")).alias("reason"),
    )
    return outcomes, new_requisitions, new_items, rejects
