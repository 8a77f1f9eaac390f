"""The supply ledger as a stored state: batches of drafts, submissions, shipments and receipts.

A ledger is a store with the tables ``requisitions`` and ``requisition_items`` as they are now, and with the ``outcomes``,
``rejects`` and ``audit_logs`` of every batch so far. It starts from the stored tables. Each batch has a name, and its
changes become visible together. After an interruption the same call with the same names goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import audit as au
from comanda.operators import supply as sp
from comanda.session import materialize
from comanda.sources.tables import Tables
from comanda.store import Store

OUTCOMES = ("step", "seq", "order_id", "accepted", "status")
REJECTS = ("step", "seq", "order_id", "reason")

#: The audit action of each step, and the text about an accepted command.
EVENTS = {
    "draft": ("Save Draft", "concat('Saved draft for ', order_date)"),
    "submit": ("Send Order", "concat('Sent order to production for ', order_date, ' with ETA ', delivery_date)"),
    "ship": ("Ship Order", "concat('Shipped order ', order_id)"),
    "receive": ("Receive Order", "concat('Received order ', order_id)"),
}


class Ledger:
    """The ledger at ``output``; ``base`` holds the restaurants, and the orders that a new ledger starts from."""

    def __init__(self, spark: SparkSession, base: str, output: str):
        self.tables = Tables(spark, base)
        self.store = Store(spark, output)

    @property
    def requisitions(self) -> DataFrame:
        return self.store.read("requisitions", default=self.tables.requisitions)

    @property
    def items(self) -> DataFrame:
        return self.store.read("requisition_items", default=self.tables.requisition_items)

    def publish(self, run: str, step: str, commands: DataFrame, results: DataFrame, rejects: DataFrame, at, **tables) -> None:
        """Make a batch's result current: new tables, a row per command, the rejects, and an audit row per accepted one."""
        results = materialize(results, f"{step}-outcomes")
        action, details = EVENTS[step]
        orders = tables["requisitions"].select(F.col("id").alias("order_id"), "order_date", "delivery_date")
        accepted = results.where("accepted").join(commands.select("seq", "user_id"), "seq").join(orders, "order_id")
        when = F.current_timestamp() if at is None else F.lit(at)
        audit = au.audit_rows(accepted, au.event_id(run, "seq"), F.col("user_id"), action, "Order", F.col("order_id"), F.expr(details), when)
        named = lambda df, columns: df.withColumn("step", F.lit(step)).select(*columns)
        appended = {"outcomes": named(results, OUTCOMES), "rejects": named(rejects, REJECTS), "audit_logs": audit}
        self.store.publish(run, replaced=tables, appended=appended)

    def apply(self, run: str, step: str, commands: Callable[[DataFrame, DataFrame], DataFrame], change: Callable, at=None) -> DataFrame:
        """One batch, unless ``run`` was published before; returns its outcomes.

        ``commands`` derives the batch from the current orders and items. ``change`` takes orders, items and commands
        and gives results, rejects and the new tables.
        """
        if not self.store.has_run(run):
            batch = materialize(commands(self.requisitions, self.items), f"{step}-commands")
            results, rejects, tables = change(self.requisitions, self.items, batch)
            self.publish(run, step, batch, results, rejects, at, **tables)
        return self.store.read("outcomes", [run])

    def save_drafts(self, run: str, drafts: Callable, at=None) -> DataFrame:
        """Save a batch of drafts: create orders, or replace the items of drafts; see :func:`supply.draft_replace`."""

        def change(requisitions: DataFrame, items: DataFrame, batch: DataFrame) -> tuple:
            outcomes, orders, lines, rejects = sp.draft_replace(requisitions, items, batch, at)
            tables = {"requisitions": materialize(orders, "draft-orders"), "requisition_items": lines}
            keys = ["restaurant_id", "order_date"]
            last = batch.groupBy(*keys).agg(F.max("seq").alias("seq"))
            saved = sp.lookup_orders(tables["requisitions"]).select(*keys, F.col("id").alias("order_id"), "status")
            accepted = (F.col("outcome") != "rejected").alias("accepted")
            return outcomes.join(last, keys).join(saved, keys).select("seq", "order_id", accepted, "status"), rejects, tables

        return self.apply(run, "draft", drafts, change, at)

    def submit(self, run: str, commands: Callable, settings: DataFrame, at=None) -> DataFrame:
        """Send drafts to production; ``settings`` give each tenant's days until delivery."""

        def change(requisitions: DataFrame, items: DataFrame, batch: DataFrame) -> tuple:
            results, orders, rejects = sp.requisitions_submit(requisitions, batch, settings, self.tables.restaurants, at)
            return results, rejects, {"requisitions": orders}

        return self.apply(run, "submit", commands, change, at)

    def ship(self, run: str, commands: Callable, at=None) -> DataFrame:
        """Ship submitted orders."""

        def change(requisitions: DataFrame, items: DataFrame, batch: DataFrame) -> tuple:
            results, orders, lines, rejects = sp.requisitions_ship(requisitions, items, self.tables.restaurants, batch, at)
            return results, rejects, {"requisitions": orders, "requisition_items": lines}

        return self.apply(run, "ship", commands, change, at)

    def receive(self, run: str, commands: Callable, at=None) -> DataFrame:
        """Receive shipped orders and close them."""

        def change(requisitions: DataFrame, items: DataFrame, batch: DataFrame) -> tuple:
            results, orders, lines, rejects = sp.requisitions_receive(requisitions, items, batch, at)
            return results, rejects, {"requisitions": orders, "requisition_items": lines}

        return self.apply(run, "receive", commands, change, at)


def run_cycle(ledger: Ledger, run: str, settings: DataFrame, drafts: Callable, submits: Callable, shipments: Callable,
              receipts: Callable, at=None) -> DataFrame:
    """A day's cycle: each of the four batches is derived from the ledger as the one before left it.

    Returns the outcome of every command of the day: ``step``, ``seq``, ``order_id``, ``accepted`` and the order's
    ``status`` after that step.
    """
    steps = [
        ledger.save_drafts(f"{run}/draft", drafts, at),
        ledger.submit(f"{run}/submit", submits, settings, at),
        ledger.ship(f"{run}/ship", shipments, at),
        ledger.receive(f"{run}/receive", receipts, at),
    ]
    return steps[0].unionByName(steps[1]).unionByName(steps[2]).unionByName(steps[3])
