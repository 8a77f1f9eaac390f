"""Jobs over all stored tables of the tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.operators.purge import purge_summary, tenant_purge
from comanda.schemas import OWNERS
from comanda.sources.tables import Tables
from comanda.store import Store


def run_tenant_purge(spark: SparkSession, base: str, domain: str, output: str, names: tuple[str, ...]) -> DataFrame:
    """Remove the tenant with this ``domain`` from the tables ``names`` under ``base``.

    The new tables become current together in the store at ``output``. Returns ``table``, ``rows_before``,
    ``rows_after`` and ``removed``.
    """
    if unknown := set(names) - set(OWNERS):
        raise ValueError(f"tables without declared owners: {sorted(unknown)}")
    tables, store = Tables(spark, base), Store(spark, output)
    before = {name: getattr(tables, name) for name in names}
    store.publish(replaced=tenant_purge(before, domain))
    return purge_summary(before, {name: store.read(name) for name in names})
